"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and search."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
