"""Operators that prepare text corpora for training language models.

Functions of this package that run inside Spark's Python workers travel with
the task, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
