"""LLM data preparation: archives, extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its operators read only the columns they
explicitly reference, so extra columns have no effect regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
