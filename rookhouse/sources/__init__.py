"""Table sources and sinks: landing files, the store, and relational databases."""
