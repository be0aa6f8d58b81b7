"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Operators that judge documents return their input rows with result columns added. A result column replaces an input
column of the same name, and every other column passes through untouched.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
