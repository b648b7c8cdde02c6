"""DataFrame-to-DataFrame transformations, independent of where the ledger is stored.

Most are lazy. A few eagerly run a small job to choose a query plan, such as finding a block range or checking a
join key for duplicates.
"""
