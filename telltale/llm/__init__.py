"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Its modules are imported individually, so a
missing tokenizer library affects only ``bpe``.

Unless documented otherwise, each operator returns one row per input row, treats null text as an empty
string, returns an empty DataFrame for empty input, and passes all other columns through. An input
column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
