"""Structured Streaming jobs that incrementally update output tables.

Ledger rows can arrive days late and must still be counted, so no job uses a watermark. Running aggregates, whose
state is no larger than their output, use Spark's state store. State that grows with the ledger (every event, hash
or receipt seen) is stored in date-partitioned tables, and each micro-batch reads only the partitions it needs.

Each job stores its checkpoint next to its tables in ``target`` and resumes when rerun with the same target.
"""
