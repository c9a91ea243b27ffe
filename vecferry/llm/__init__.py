"""Prepare text for language model training: filtering, deduplication, scanning and mixing.

Operators read the columns listed in their docstrings, usually an integer ``doc_id`` and
``text``, and ignore all other columns regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
