"""Prepare text corpora for language-model training: extract, filter, deduplicate and pack.

Operators read ``doc_id`` and ``text`` from documents, and ``page_id``, ``url`` and ``html`` from
pages. Columns added by an operator overwrite any input columns with the same names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
