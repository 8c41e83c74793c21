"""Operators that turn raw text and embeddings into training data for language models.

All operators follow these conventions:

- Words are delimited by ASCII whitespace, unless an operator documents otherwise.
- `doc_id` identifies a text: rows with the same `doc_id` are duplicates and get the same result.
- Extra input columns pass through. Output columns overwrite existing columns of the same name.
- Empty input yields empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
