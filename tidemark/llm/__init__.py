"""Operators that prepare text and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Functions run by executors travel with their code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
