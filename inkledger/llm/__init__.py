"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Each operator preserves its input columns and adds its own, overwriting any input column with the same name.
Statistics are computed eagerly when the operator is called and are stored in the session's shared directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
