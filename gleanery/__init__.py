"""Spark jobs that turn scraped web pages, API responses and files into tables and models."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
