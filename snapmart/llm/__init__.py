"""Prepare a text corpus for training a language model: filter, deduplicate, mix and encode it.

All operators take a DataFrame of documents with an integer `doc_id` and a `text` column:

- Extra columns are ignored regardless of name, and row filters preserve them.
- Text is never truncated.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
