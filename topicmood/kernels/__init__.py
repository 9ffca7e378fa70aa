"""NumPy kernels that run inside Spark tasks, each on a chunk of data of bounded size."""

import sys

from pyspark import cloudpickle

# Pickle this code by value so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
