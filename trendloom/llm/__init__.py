"""Prepare text corpora for training: filtering, deduplication, mixing and sharding.

Every operator takes a DataFrame and returns its rows with additional columns. An input column with
the same name as a result column is replaced; all others pass through, regardless of name.
Empty input produces an empty result. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
