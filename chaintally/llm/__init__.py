"""Operators that prepare text corpora for language model training. See this package's README.md for a list."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
