"""Text corpus preparation for language-model training: cleaning, scoring, mixing and sharding.

Operators take a DataFrame of documents (`doc_id`, `text`) or pages (`page_id`, `url`, `html`).
Reporting operators read only these columns. Filtering operators preserve all input columns,
regardless of their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
