"""Corpus preprocessing for language model training: filtering, deduplication, scoring, tokenisation and packing.

Document tables have an integer ``doc_id`` and a ``text`` column. Nothing else in Starcast depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need Starcast installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
