"""Reusable DataFrame transformations, independent of storage paths and pipeline runs."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
