"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents (or web captures);
``jobs`` applies them to the tables of a folder. Functions that run inside
tasks are shipped with each task, so executors need the third-party libraries
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
