"""Spark jobs for price ticks, spot quotes and hourly snapshots."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle UDFs by value, so executors need only this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
