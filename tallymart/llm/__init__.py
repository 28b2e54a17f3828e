"""Text corpus preparation for language-model training: cleaning, deduplication, scoring, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
