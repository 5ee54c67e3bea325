"""Spark jobs for the lifecycle of a news classifier, from raw articles to model monitoring."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors need only
# NumPy, pandas and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
