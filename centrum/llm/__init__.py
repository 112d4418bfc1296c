"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names and returns a DataFrame:

- ``chat``             conversations to marked-up text with loss flags
- ``toxicity``         toxicity scores from boosted trees over dense features
- ``quality``          quality scores from an additive model with interactions
- ``exact``            exact duplicates by length, prefix hash, full hash
- ``simhash``          near duplicates by fingerprint distance
- ``repeats``          repeated byte strings by prefix-free parsing
- ``passages``         repeated word windows by difference-cover anchors
- ``decontamination``  benchmark passages found by latent semantic search
- ``packing``          token sequences of one fixed length
- ``warc``             web archives read through a record index

``jobs`` holds the jobs over a folder of tables. Functions that run inside
tasks are shipped with the task, so executors need only the third-party
libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
