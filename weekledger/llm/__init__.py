"""Text corpus preparation for LLM training: scoring, deduplication, mixing and packing.

Each operator is a DataFrame transformation in its own module, and `plans` applies them to the
tables in an input directory. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
