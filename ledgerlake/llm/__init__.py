"""Operators that prepare a text corpus for training language models.

Operators take `docs`, a DataFrame with an integer `doc_id` and a string `text`. Unless documented
otherwise, they return one row per input row, including duplicates, and preserve the other columns.
Output columns overwrite input columns of the same name. Null text is treated as empty, and an empty
input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
