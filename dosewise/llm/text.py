"""Words, shingles and byte ranges of whole Arrow text columns with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

WORD_SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 8 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(batches, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds at most ``max_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and the bounds of each (null: empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case; other letters stay as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary array over adjoining byte ranges."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def split_words(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words between ASCII white space, the bounds of each text's words, and where each word begins."""
    is_space = np.zeros(256, bool)
    is_space[list(WORD_SPACES)] = True
    inside = ~is_space[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    offsets = np.append(np.cumsum(inside)[at] - 1, np.count_nonzero(inside)) if len(at) else np.zeros(1, np.int64)
    return binary_array(data[inside], offsets), np.searchsorted(at, bounds), at


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    return hashes[coded.indices.to_numpy()]


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts and the bounds of each text's words."""
    data, bounds = text_bytes(texts)
    words, word_bounds, _ = split_words(lower_ascii(data) if lower else data, bounds)
    return hash_words(words), word_bounds


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _MULTIPLIER
        out += hashes[k : k + n]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, bounds = word_hashes(texts)
    runs = run_hashes(hashes, size)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(runs[start : end - size + 1]))
        else:
            sets.append(run_hashes(hashes[start:end], end - start) if end > start else runs[:0])
    return sets
