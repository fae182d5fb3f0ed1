"""Operators for preparing language-model training data: archives, deduplication, filtering, packing.

Each module holds one operator as DataFrame functions, and one job function of (spark, data_dir)
that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent with their code, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
