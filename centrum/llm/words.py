"""Words of whole texts as flat Arrow arrays, for kernels that work on many texts at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship these functions by value, so that executors need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every ASCII character but digits and small letters ends a word; all others belong to one.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Most bytes of text split at once; a single longer text is split alone.
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` of about ``SLICE_BYTES``, each with its first row."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + SLICE_BYTES, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, A-Z as small letters, and the row that each stands in.

    A null text has no words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), SEPARATORS)
    words = pc.list_flatten(lists)
    # A text that starts or ends with a separator gives an empty string there.
    real = pc.greater(pc.binary_length(words), 0)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return words.filter(real), rows[real.to_numpy(zero_copy_only=False)]
