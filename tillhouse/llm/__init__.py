"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator and describes its method; `queries` applies them to a folder of tables. Nothing
else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
