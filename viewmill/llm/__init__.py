"""LLM training data preparation: extract, filter, deduplicate, search, mix, tokenise and shard.

Each operator is a DataFrame transformation in its own module. ``queries`` applies the operators
to the tables in a data directory. Nothing else in viewmill depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this code with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
