"""Arrow helpers shared by the text operators: slicing columns and splitting words.

A word is a maximal run of characters other than space and the control
characters U+0009 to U+000D; nothing else is stripped or folded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one numpy step holds at a time; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string column, each at most ``limit`` bytes unless it is one text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def as_list(column: pa.Array) -> list:
    """The column's values as Python objects, faster than ``to_pylist`` for strings."""
    return column.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a string column in order, and the offsets at which each text's words start.

    Text ``i`` owns ``words[offsets[i]:offsets[i + 1]]``; NULL has no words.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    return words.filter(filled), kept[bounds]


def by_slices(function, texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """``function`` over the column slice by slice; its arrays joined into one of type ``kind``."""
    parts = [made if isinstance(made := function(part), pa.Array) else pa.array(made, kind) for part in slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)
