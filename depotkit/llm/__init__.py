"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need numpy, pyarrow, pandas, xxhash and tokenizers installed, but not depotkit.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
