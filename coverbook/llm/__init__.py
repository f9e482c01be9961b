"""Prepare a text corpus for training language models: filter, deduplicate, mix and shard it.

Every operator processes texts of any length without truncation and returns empty output for empty
input. Its docstring defines how it handles nulls, ties, duplicate rows and column name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle the vectorized kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
