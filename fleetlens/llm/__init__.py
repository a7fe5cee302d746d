"""Operators that prepare text and vectors for training language models.

Spark partitions, shuffles and joins the data; NumPy and Arrow process bounded batches inside tasks.
Text operators read ``doc_id`` (a long) and ``text``, vector operators ``vec_id`` and ``embedding``.
Rows that share an id are assumed to be exact duplicates.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
