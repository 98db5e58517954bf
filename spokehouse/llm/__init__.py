"""Operators that turn a text corpus into training data for language models; see README.md in this folder.

Reports read only the columns they specify and ignore all others. Filters preserve the input columns regardless of
their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
