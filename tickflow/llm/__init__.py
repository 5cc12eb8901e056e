"""Text corpus preprocessing for language-model training.

Operators take documents with an integer `doc_id` and a `text`, and share these conventions:

* Null text is treated as empty. Texts are never truncated, regardless of length.
* Every input row produces one output row, even if its id is null or the row is repeated. Repeated
  rows are treated like any other duplicate. Empty input produces empty output.
* Other columns pass through, except that one with the same name as a result column is overwritten.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
