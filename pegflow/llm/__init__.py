"""Text corpus preprocessing for LLM training: filtering, scanning, deduplication, scoring and tokenization.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, even if its ID is null or duplicated. Empty input produces empty output.
- Other columns pass through, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
