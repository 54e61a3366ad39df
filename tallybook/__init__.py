"""Incremental sportsbook reporting on Spark: marts, payments, data quality and cutover checks."""

__version__ = "0.1.0"
