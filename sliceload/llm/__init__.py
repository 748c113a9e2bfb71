"""Prepare text corpora for LLM training. The rest of the library does not depend on this."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
