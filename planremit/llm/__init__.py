"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise, they ignore other
columns, treat null text as empty and return a result for every input row, including duplicates and
rows with a null id. Invalid UTF-8 bytes are replaced. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
