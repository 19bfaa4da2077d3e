"""Operators that prepare documents, pages and embeddings for training language models.

Some of them run Python functions in Spark tasks.  Spark sends those functions
by value, so executors need numpy, pyarrow and the tokenizer libraries, but no
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
