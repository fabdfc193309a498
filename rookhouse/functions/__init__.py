"""Builders for scalar Spark SQL expressions.

Every function takes and returns SQL expression strings, so they can be composed and passed to
``selectExpr``, ``where``, ``functions.expr`` or ``spark.sql``. A string also needs only one JVM call,
whereas a ``Column`` needs about a dozen per node, which adds seconds to the larger models.
The expressions use only built-in functions and are independent of the session time zone and ANSI mode.
"""
