"""Spark pipelines that turn raw quote, news and forum post feeds into live tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the few helpers that run in Python workers are serialized
# with their tasks and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
