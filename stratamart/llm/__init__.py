"""Prepare a text corpus for language-model training: filtering, deduplication, mixing, sharding and token files.

Operators take a DataFrame with `doc_id`, `text` and any additional columns. They all follow the same contract:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- `doc_id` may be null or duplicated. Each row gets its own result.
- An output column replaces any input column of the same name. No other column names are reserved.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
