"""Words of whole Arrow text columns, found without a Python loop over texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A-Z, keeps a-z, 0-9 and every byte of a non-ASCII letter, and
#: turns all other ASCII characters into spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)
#: Lower-cases A-Z and keeps everything else.
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """The column in consecutive parts of about ``max_bytes``, one text at least.

    A batch may hold thousands of long texts; working in parts bounds what a
    task keeps in memory besides the batch itself.  What a part needed goes back
    to the system, as Python workers live on and wait beside the busy ones.
    """
    if len(texts) == 0:
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield texts.slice(start, end - start)
        pa.default_memory_pool().release_unused()
        start = end


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """Each text with its bytes replaced by ``table``, which must map ASCII to ASCII."""
    texts = pa.concat_arrays([texts.cast(pa.string())])
    if texts.offset:
        texts = pa.concat_arrays([texts, pa.array([], pa.string())])
    valid, offsets, data = texts.buffers()
    data = b"" if data is None else data.to_pybytes()
    return pa.StringArray.from_buffers(
        len(texts), offsets, pa.py_buffer(data.translate(table)), valid, texts.null_count, texts.offset
    )


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words of a column in order, and how many each text has.

    Words are what white space separates after ``table`` was applied.  A null
    text has no words.
    """
    parts = pc.ascii_split_whitespace(translated(texts, table))
    flat, owner = parts.flatten(), pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)
    some = pc.greater(pc.binary_length(flat), 0)
    counts = np.bincount(owner[some.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return flat.filter(some), counts.astype(np.int64)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start+1, ... start+length-1 of every run, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def sums_by_run(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each run of ``counts[i]`` consecutive values; 0 for an empty run."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
