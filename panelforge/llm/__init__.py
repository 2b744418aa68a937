"""Operators that turn a corpus of documents into training data for language
models: counting and packing tokens, filtering, de-duplicating,
decontaminating, mixing, secret scans, chat formatting and exact search."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their job, so that executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
