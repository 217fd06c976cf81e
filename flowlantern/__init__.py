"""Network-flow cleaning, attack detection and traffic monitoring on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
