"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with its own
parameters, and a job of signature ``(spark, path)`` that runs it with production
parameters over the tables stored under ``path``.

Operators read only the columns they are told to (an id and a text), so other columns
may have any name.  The id can be any type, a struct of the whole row included.
"""

import sys

from pyspark import cloudpickle

# Executors get the operators' functions with each job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
