"""Text corpus preparation for language-model training.

Operators take a table with ``doc_id`` and ``text``. Those that compute metrics return only ``doc_id`` and their own
columns, while those that filter or rewrite preserve the input columns, so extra columns may have any name.
Long texts are never truncated, and an empty table produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
