"""Prepare a text corpus for language model training: filtering, deduplication, mixing, packing and sharding.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need dependencies such as numpy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
