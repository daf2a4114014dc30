"""Prepare text corpora for language-model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``; some also need ``lang`` and
``source``. Unless documented otherwise, an operator preserves all input rows and columns and
appends its output columns, replacing any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
