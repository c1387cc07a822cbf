"""Operators that turn a raw text corpus into training data for language models.

This package depends on the library's shared helpers. Nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Serialize the array kernels with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
