"""Text preprocessing for LLM training: filtering, deduplication, tokenisation and search.

Text operators take a DataFrame with a long ``doc_id`` and a string ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

* Null text is treated as empty, and text is never truncated, whatever its length.
* An empty input produces an empty result with the usual schema.
* Extra columns are never read, whether or not they contain nulls. An extra column is overwritten
  if it has the same name as an output column.
* Row-wise operators return every row, including duplicates and rows with a null ID.
* Operators that compare documents need unique IDs. Rows that share a ``doc_id`` count as one
  document, represented by the row with the maximum ``text`` value. Rows with a null ID are
  excluded from comparison and returned unchanged. Ties are broken by the smallest ID.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
