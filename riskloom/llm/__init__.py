"""Prepare text corpora for LLM training: extract, filter, deduplicate, mix and shard.

Every operator returns its input rows with additional columns. A result column overwrites any
input column of the same name; all other columns pass through regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
