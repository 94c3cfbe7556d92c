"""Operators for preparing language-model training data: scoring, mixing, packing, de-duplication, screening.

Each module holds one operator with a general interface and, at its end, the named job that
applies it to a folder of tables.  Texts are always read whole; a NULL text counts as empty.
"""

import sys

from pyspark import cloudpickle

# Python workers receive the functions of this package with the task, so a cluster needs no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
