"""Python helpers that run inside Spark tasks, each on a single page or a block of bounded size.

They are pickled by value and shipped with the task, so the library need not be installed on the executors. As a
result, they may import only the standard library, NumPy, PyArrow and each other.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of narrow rows a Python task may hold in memory at once.
ROWS_PER_TASK = 250_000
