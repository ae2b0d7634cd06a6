"""Operators that turn a text corpus into training data for language models.

All operators handle edge cases the same way:

- Null text is treated as an empty string, and long texts are never truncated.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text. Only the token store keeps
  duplicates, because a mix upsamples documents intentionally.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
