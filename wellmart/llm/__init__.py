"""Preparing text for language-model training: cleaning, deduplication, mixing, packing.

Every operator takes DataFrames and column names and returns DataFrames; the
functions of ``jobs`` apply them to a folder of tables. Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, which need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
