"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``tweetlake.llm.jobs`` applies them to a folder of tables.  Nothing else in
the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
