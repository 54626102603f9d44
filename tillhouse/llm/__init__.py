"""Text corpus preprocessing for language model training. Nothing else in the library imports this.

Operators take a DataFrame of documents with at least ``doc_id`` (bigint) and ``text``. Those that
add columns replace any input column of the same name; the others ignore columns they do not need.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
