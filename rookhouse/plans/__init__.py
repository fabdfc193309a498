"""Multi-step jobs that write multiple tables and can be restarted at any point."""
