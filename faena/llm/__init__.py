"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a table of documents: exact and near
duplicates, personal data, token counts, quality, toxicity, sharding,
benchmark decontamination, BPE encoding and n-gram scoring.  ``queries``
applies them to the tables of one folder.

Functions that run in Python workers are shipped with the job, so executors
need numpy and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
