"""Operators that turn a crawled corpus into training data for language models.

They take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Other columns pass through, unless
an output column of the same name overwrites them. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
