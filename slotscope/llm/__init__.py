"""Operators that prepare text corpora for language-model training.

Functions that run inside tasks travel to the executors by value, so a cluster
needs no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
