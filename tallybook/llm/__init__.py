"""Text corpus preparation for language model training: deduplication, filtering, scoring and mixing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and return it with result columns added.
Unless documented otherwise:

- Each input row appears exactly once in the output. Other columns pass through unchanged, except that a result column
  replaces an existing column of the same name in place.
- Null text is treated as an empty string.
- Documents are keyed by id and text together. Rows that match on both are the same document and get the same result;
  different texts with the same id, including a null id, are different documents.
- "Earlier" means a lower ``doc_id``. Null ids sort first, and a hash of the text breaks ties.
- Empty input produces empty output.
"""

from pyspark import cloudpickle

import tallybook

# Pickle the package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(tallybook)
