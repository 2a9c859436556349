"""Preparing text corpora for training language models.

Every module holds one operator on DataFrames; ``queries`` applies them to the
stored tables. Nothing else in the package imports this one.
"""

import sys

from pyspark import cloudpickle

# Python workers get the helpers of this package with the task, so they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
