"""Text corpus preprocessing for language models: filtering, deduplication and tokenisation.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they all follow these rules:

* Each input row produces one output row: duplicates are kept and empty input gives empty output.
* Null text is treated as an empty string. A null ``doc_id`` is passed through like any other value.
* Texts are never truncated, regardless of length.
* Other columns are never read. If an operator passes them through, an output column overwrites
  any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
