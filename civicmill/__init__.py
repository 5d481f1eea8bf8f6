"""Spark jobs that turn collected public-policy records into reports and text corpora."""

import sys

from pyspark import cloudpickle

# Pickle the few per-document helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
