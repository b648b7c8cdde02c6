"""Restartable batch jobs that persist their results.

Each job takes a ``target`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
