"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. ``jobs`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
