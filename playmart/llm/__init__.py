"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its functions are pickled by value, so
executors need numpy, pyarrow, regex and zstandard installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
