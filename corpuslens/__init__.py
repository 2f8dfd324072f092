"""Compare text across sources with Spark: word counts, topics, event maps and divergences."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors need NumPy, pandas and Arrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
