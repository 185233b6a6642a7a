"""Operators that turn a corpus of documents into training data for language models.

Every operator takes and returns DataFrames. Operators that add columns overwrite input columns of
the same name and preserve all others. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
