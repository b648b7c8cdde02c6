"""Graph algorithms for the payment network, implemented as joins and aggregations over an edge table.

Each edge goes from ``wallet`` to ``other``. Algorithms run until convergence and materialize each iteration in the
shared checkpoint directory, so losing an executor only requires recomputing part of one iteration.
"""
