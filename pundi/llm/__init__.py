"""Preparation of training text at cluster scale: filtering, deduplication, scoring, mixing and packing."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
