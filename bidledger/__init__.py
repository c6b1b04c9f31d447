"""Spark jobs that ingest, curate, audit and report on public-procurement exports."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
