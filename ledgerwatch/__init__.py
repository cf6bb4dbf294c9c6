"""Wallet transaction monitoring on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.2.0"
