"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null text is
treated as empty, each input row is a separate document even if its ID is null or duplicated, other columns are never
read, and empty input produces empty output. Texts are never truncated.

Nothing else in the library imports this package. Its task code is pickled by value, so executors need NumPy, PyArrow,
xxhash and tokenizers installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
