"""Ingestion of the roster and landed API responses into the six raw tables."""
