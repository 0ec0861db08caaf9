"""Sinks: CSV, ORC and Parquet writers with Spark's save modes."""
