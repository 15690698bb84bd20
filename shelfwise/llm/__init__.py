"""Text and embedding preprocessing for language model training: filtering, deduplication, mixing and encoding."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need its dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
