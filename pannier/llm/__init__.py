"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and the names of the columns to use. Unless documented otherwise, it
preserves the input columns and appends its output columns, replacing any input column of the same
name. No other column names are reserved. See this package's ``README.md`` for all operators.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
