"""Text corpus preparation for language-model training.

The operators filter, deduplicate, redact, tokenise, pack and search. Text operators take a
DataFrame with the columns ``doc_id`` and ``text``; ``queries`` applies each to a data folder.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
