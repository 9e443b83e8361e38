"""Prepare text corpora for language model training: filter, deduplicate, decontaminate, score and tokenize.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- Null text is treated as empty. Texts are never truncated.
- Reports have one row per input row, so duplicates are preserved and empty input produces empty output.
- A null ``doc_id`` is kept and sorts last. Rows that share an id are each evaluated on their own text.
- Other columns never affect the result, regardless of their names. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
