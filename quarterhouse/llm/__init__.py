"""Prepare text corpora for language model training: filter, deduplicate, scan, score and pack.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`, and
follows these rules unless its docstring says otherwise:

- It returns each input row with result columns added. These overwrite input columns of the same
  name. All other columns pass through unchanged, including nulls.
- Null text is treated as an empty string. Text is never truncated.
- IDs may be null or duplicated. Rows with the same ID and text get the same result.
- Empty input returns an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
