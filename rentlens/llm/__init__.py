"""Operators for preparing text corpora for language-model training.

Nothing outside this subpackage imports it. ``queries`` holds the jobs over
the stored tables, the other modules the operators they call.
"""

import sys

from pyspark import cloudpickle

# Tasks get the functions of this subpackage by value: executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
