"""Prepare a text corpus for language-model training: filter, deduplicate, mix and tokenize.

The operators share three conventions. Null text is treated as an empty string. Rows with the same
``doc_id`` and text are duplicates of one document, while rows that share only a ``doc_id``, even a
null one, are different documents. Extra columns are passed through or dropped, as documented by
each operator, and an input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
