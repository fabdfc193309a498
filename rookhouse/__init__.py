"""Rookhouse: a Spark warehouse for tracking online chess players.

Landed API responses are merged into raw tables (``ingest``), parsed into games, move timelines,
profiles and online sessions (``models``), validated (``quality``) and analysed (``analytics``,
``learning``), in batches (``plans``) or continuously (``streaming``). Each of those packages has a
``jobs`` module whose functions take a SparkSession and a data directory; the underlying
transformations are plain functions that take DataFrames and return a DataFrame.
"""

__version__ = "0.2.0"
