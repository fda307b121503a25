"""Operators that turn web pages and raw documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
