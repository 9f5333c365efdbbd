"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator, and :mod:`tillstream.llm.jobs` applies them to the tables of a
dataset. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
