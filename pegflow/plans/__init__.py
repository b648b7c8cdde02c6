"""Queries over a source: each takes ``(spark, source)`` and returns a DataFrame."""
