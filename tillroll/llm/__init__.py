"""Text preprocessing for LLM training: filtering, deduplication, mixing, formatting and tokenisation.

The operators take and return DataFrames. Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import tillroll

# Pickle task functions by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(tillroll)
