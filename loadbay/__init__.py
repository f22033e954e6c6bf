"""File-based ETL on Spark: load dumps and text files, report on them, and deliver the results."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few task-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
