"""Storage layer: declared schemas, raw tables, stored tables, file I/O and scratch space."""
