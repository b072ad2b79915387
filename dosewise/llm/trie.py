"""Compact sorted n-gram levels in files that tasks map into memory."""

from __future__ import annotations

import io
import uuid
from functools import lru_cache

import numpy as np
import pyarrow.fs as pafs

#: Steps of a stored log10 probability.
STEP = 1 / 4096


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Log10 probabilities as 16-bit codes, down to about 1e-16."""
    logs = -np.log10(np.maximum(probabilities, 1e-300))
    return np.minimum(np.rint(logs / STEP), 65535).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    """Probabilities from their codes."""
    return 10.0 ** (codes * -STEP)


def search(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value is among those from ``low`` to ``high``, which are sorted; -1 if it isn't there."""
    found = np.full(len(wanted), -1)
    asked = np.flatnonzero(low < high)
    low, end, wanted = low[asked].copy(), high[asked], wanted[asked]
    size = end - low
    while len(size) and size.max() > 0:
        half = size >> 1
        middle = np.minimum(low + half, len(values) - 1)
        right = (size > 0) & (values[middle] < wanted)
        low = np.where(right, low + half + 1, low)
        size = np.where(right, size - half - 1, half)
    hit = low < end
    hit[hit] = values[low[hit]] == wanted[hit]
    found[asked[hit]] = low[hit]
    return found


class EliasFano:
    """A monotone sequence: upper bits in unary, lower bits plain, any element read by itself."""

    def __init__(self, upper: np.ndarray, ones: np.ndarray, lower: np.ndarray) -> None:
        self.upper, self.ones, self.lower = upper, ones, lower
        self.bits = 8 * lower.dtype.itemsize if len(lower) else 0

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        n, top = len(values), int(values[-1])
        bits = min((0, 8, 16), key=lambda b: (top >> b) + n * b)
        places = (values >> bits) + np.arange(n)
        unary = np.zeros(-(-(int(places[-1]) + 1) // 64) * 64, np.uint8)
        unary[places] = 1
        upper = np.packbits(unary, bitorder="little").view(np.uint64)
        ones = np.cumsum(np.bitwise_count(upper), dtype=np.int64)
        lower = (values & ((1 << bits) - 1)).astype(f"u{bits // 8}") if bits else np.zeros(0, np.uint8)
        return cls(upper, ones, lower)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, index, side="right")
        bits, rank = self.upper[word], index - np.where(word, self.ones[np.maximum(word, 1) - 1], 0)
        place = word * 64
        for half in (32, 16, 8, 4, 2, 1):
            low = bits & np.uint64((1 << half) - 1)
            count = np.bitwise_count(low).astype(np.int64)
            beyond = rank >= count
            place += half * beyond
            rank = rank - count * beyond
            bits = np.where(beyond, bits >> np.uint64(half), low)
        upper = place - index
        return upper << self.bits | self.lower[index] if self.bits else upper


class SortedHashes:
    """Sorted hashes of 48 bits: their lower bytes plain, and for each value of the upper bits where its hashes begin."""

    ARRAYS = ("range", "bytes", "upper", "ones", "lower")

    def __init__(self, span: np.ndarray, plain: np.ndarray, *pointers: np.ndarray) -> None:
        self.first, self.groups, self.width = (int(x) for x in span)
        self.plain = plain.reshape(-1, self.width)
        self.begin = EliasFano(*pointers)

    @staticmethod
    def encode(hashes: np.ndarray) -> list[np.ndarray]:
        """The arrays that hold the hashes, which lie in the upper 48 bits."""
        values = (hashes >> np.uint64(16)).astype(np.int64)
        low, high = (int(values[0]), int(values[-1])) if len(values) else (0, 0)
        width = min((2, 3, 4), key=lambda w: 8 * w * len(values) + (high >> 8 * w) - (low >> 8 * w))
        first, last = low >> 8 * width, high >> 8 * width
        begin = EliasFano.encode(np.searchsorted(values >> 8 * width, np.arange(first, last + 2)))
        plain = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width]
        return [np.array([first, last - first + 1, width]), plain.ravel(), begin.upper, begin.ones, begin.lower]

    def __len__(self) -> int:
        return len(self.plain)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The lower bytes of the hashes as numbers."""
        value = self.plain[index, 0].astype(np.int64)
        for k in range(1, self.width):
            value |= self.plain[index, k].astype(np.int64) << 8 * k
        return value

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number, -1 if it isn't there."""
        values = (hashes >> np.uint64(16)).astype(np.int64)
        group = (values >> 8 * self.width) - self.first
        inside = (group >= 0) & (group < self.groups) & (len(self) > 0)
        group = np.where(inside, group, 0)
        low, high = self.begin[group], np.where(inside, self.begin[group + 1], 0)
        return search(self, low, high, values & ((1 << 8 * self.width) - 1))


class Level:
    """Contexts with their successors: one part of one n-gram order.

    contexts: sorted hashes; counts: tokens that follow each, or nothing; rest:
    codes of the probability left to shorter contexts; first: where each
    context's successors begin; words: 32-bit hashes, sorted within a context;
    codes: their discounted probabilities. Contexts that occur once may stand
    apart, as single, with the word that follows in single_words.
    """

    ARRAYS = (
        *(f"contexts_{a}" for a in SortedHashes.ARRAYS), "counts", "rest", "upper", "ones", "lower", "words", "codes",
        *(f"single_{a}" for a in SortedHashes.ARRAYS), "single_words",
    )

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.__dict__.update(arrays)
        self.first = EliasFano(self.upper, self.ones, self.lower)
        self.contexts, self.single = (SortedHashes(*(arrays[f"{name}_{a}"] for a in SortedHashes.ARRAYS)) for name in ("contexts", "single"))

    @staticmethod
    def write(folder: str, contexts, counts, rest, first, words, codes, single_contexts, single_words) -> str:
        """Store a level part in a new file; returns the file's name."""
        pointers = EliasFano.encode(first)
        if len(counts):
            counts = counts.astype(np.min_scalar_type(counts.max()))
        pointers = (pointers.upper, pointers.ones, pointers.lower)
        arrays = (*SortedHashes.encode(contexts), counts, rest, *pointers, words, codes, *SortedHashes.encode(single_contexts), single_words)
        name = f"{uuid.uuid4().hex}.ngrams"
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}") as out:
            head = ";".join(f"{a.dtype.str},{len(a)}" for a in arrays).encode().ljust(504)
            out.write(len(arrays).to_bytes(8, "little") + head)
            for a in arrays:
                out.write(a.tobytes() + bytes(-a.nbytes % 8))
        return name

    @staticmethod
    @lru_cache(maxsize=4096)
    def open(folder: str, name: str) -> "Level":
        """Map a level part; where the store isn't a mounted file system, read it."""
        store, root = pafs.FileSystem.from_uri(folder)
        if isinstance(store, pafs.LocalFileSystem):
            data = np.memmap(f"{root}/{name}", np.uint8, "r")
        else:
            with store.open_input_file(f"{root}/{name}") as source:
                data = np.frombuffer(io.BytesIO(source.read()).getbuffer(), np.uint8)
        arrays, at = {}, 512
        for key, text in zip(Level.ARRAYS, bytes(data[8:512]).decode().strip().split(";")):
            kind, length = text.split(",")
            size = int(length) * np.dtype(kind).itemsize
            arrays[key] = data[at : at + size].view(kind)
            at += size + -size % 8
        return Level(arrays)

    def successors(self, low: np.ndarray, high: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Probability of each word among the successors from ``low`` to ``high``, 0 if it isn't one."""
        at = search(self.words, low, high, words)
        return np.where(at >= 0, restore(self.codes[at]), 0.0) if len(self.codes) else np.zeros(len(words))
