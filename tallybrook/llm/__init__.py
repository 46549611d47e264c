"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless an operator
documents otherwise, edge cases are handled as follows.

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Invalid UTF-8 bytes are read as U+FFFD. Unmodified texts keep their original bytes.
- A null or duplicate ``doc_id`` is treated as a regular value. Reports have one row per input row.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored, whatever their names. Operators that return documents preserve them.

Results are computed from tables in the shared directory, ``spark.checkpoint.dir``, so they survive
the loss of any executor.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
