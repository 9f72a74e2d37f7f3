"""Spark jobs that clean labelled HTTP requests, train attack detectors and evaluate them."""

import sys

from pyspark import cloudpickle

# Pickle by value so the batch helpers are serialised with each task. Executors then need
# NumPy and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
