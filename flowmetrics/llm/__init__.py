"""Operators that prepare text corpora for training language models.

Functions that run in Spark's Python workers travel with their tasks, so
executors need numpy and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
