"""Process, validate, publish and analyse long-format regional statistics with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
