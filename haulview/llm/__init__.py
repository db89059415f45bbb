"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they
all handle edge cases the same way:

- Null text is treated as an empty string. Nulls in the ID or any other column are passed through.
- Text is never truncated, regardless of length.
- Duplicate rows each produce their own output, and empty input produces empty output.
- Extra columns are never read. Any that share a name with an output column are overwritten.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
