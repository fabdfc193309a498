"""Text corpus preparation for language model training.

Each module implements one DataFrame transformation, and ``jobs`` applies them to the tables in
a data directory. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
