"""Text preprocessing for language model training: scoring, filtering, deduplication and mixing.

Each operator's docstring describes its edge cases. Except for search, spelling groups and the URL
filter, all operators take documents with an integer ``doc_id`` and a ``text`` column, return the
same rows with result columns added, and follow this contract:

- Each input row produces one output row, so empty input produces empty output.
- Null text is treated as an empty string. Texts are never truncated.
- IDs may be null or duplicated. Rows with the same ID and text get the same results.
- Other columns pass through, unless overwritten by a result column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
