"""Operators for preparing text corpora: extraction, quality, duplicates, secrets, formatting and packing.

Functions of these modules travel to executors by value, so the library need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
