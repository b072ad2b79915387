"""Token ids of whole text columns from a tokenizer file.

A byte-pair tokenizer splits a text into pieces before it merges, and the cuts
made here always fall between two such pieces. Each distinct chunk between
cuts is encoded once per worker, so the ids equal those of the whole text at a
fraction of the time.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from dosewise.llm.text import binary_array, text_bytes

#: Chunks kept per worker and tokenizer; beyond this the cache starts anew.
MAX_CHUNKS = 1_000_000
CHUNKS_AT_ONCE = 4096

#: No-break, narrow, wide and line separator characters in UTF-8.
WIDE_SPACES = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"

_encoders: dict[tuple[str, str], "ChunkEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` or in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str, separator: str = "\n") -> "ChunkEncoder":
    """This worker's encoder for a tokenizer file."""
    if (path, separator) not in _encoders:
        _encoders[path, separator] = ChunkEncoder(path, separator)
    return _encoders[path, separator]


class ChunkEncoder:
    """Encodes Arrow text columns with a cache of chunk ids.

    ``separator`` is a text that always gives one id of its own between two
    chunks: a line end where the tokenizer keeps white space, else a digit
    between spaces.
    """

    def __init__(self, path: str, separator: str = "\n") -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = separator
        self.separator_id = self.tokenizer.encode(f"a{separator}a", add_special_tokens=False).ids[1]
        own = re.escape(separator.strip())
        self.alone = re.compile(rb"<\||\S\s|^\s+$|^[^\S ]|^ \s|" + WIDE_SPACES + (b"|" + own.encode() if own else b""))
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros((1 << 14) + 1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the bounds of each text's ids."""
        data, bounds = text_bytes(texts)
        cuts = chunk_starts(data, bounds)
        if not len(cuts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        coded = binary_array(data, np.append(cuts, len(data))).dictionary_encode()
        numbers = self._numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        starts = self.starts[numbers]
        sizes = self.starts[numbers + 1] - starts
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(cuts, bounds)]

    def _numbers(self, chunks: list[bytes]) -> np.ndarray:
        if len(self.known) > MAX_CHUNKS:
            self.clear()
        known = self.known
        missing = [c for c in chunks if c not in known]
        alone = self.alone.search
        odd = [c for c in missing if alone(c)]
        if odd:
            found = [np.array(self._ids(c.decode("utf-8", "replace")), np.uint32) for c in odd]
            self._add(odd, np.concatenate(found), np.array([len(x) for x in found]))
            missing = [c for c in missing if c not in known]
        for k in range(0, len(missing), CHUNKS_AT_ONCE):
            part = missing[k : k + CHUNKS_AT_ONCE]
            ids = np.array(self._ids(self.separator.encode().join(part).decode("utf-8", "replace")), np.uint32)
            between = np.flatnonzero(ids == self.separator_id)
            if len(between) != len(part) - 1:
                raise ValueError(f"{self.separator!r} doesn't keep chunks apart in this tokenizer")
            ends = np.append(between, len(ids))
            self._add(part, np.delete(ids, between), np.diff(ends, prepend=-1) - 1)
        return np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _add(self, chunks: list[bytes], flat: np.ndarray, sizes: np.ndarray) -> None:
        n, used = len(self.known), int(self.starts[len(self.known)])
        while used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(chunks) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.ids[used : used + len(flat)] = flat
        self.starts[n + 1 : n + 1 + len(chunks)] = used + np.cumsum(sizes)
        self.known.update(zip(chunks, range(n, n + len(chunks))))


def chunk_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where chunks begin: at texts, at the last white space before visible text, at a mark after a letter.

    A space stays with what follows it, a line end is a chunk of its own.
    Bytes that may begin other white space (no-break and wide spaces) never
    count as visible. Where special tokens may occur, marks don't cut.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    visible, letter, mark = np.zeros((3, 256), bool)
    visible[0x21:0x7F] = visible[0xC3:0xE1] = visible[0xE4:0xF5] = True
    letter[0x41:0x5B] = letter[0x61:0x7B] = True
    mark[0x21:0x30] = mark[0x3A:0x41] = mark[0x5B:0x61] = mark[0x7B:0x7F] = True
    before_text = np.append(visible[data[1:]], False)
    before_text[last] = False
    line = (data == 10) & before_text
    cut = (data == 32) & before_text | line
    cut[1:] |= line[:-1]
    if not np.any((data[:-1] == 0x3C) & (data[1:] == 0x7C)):
        cut[1:] |= letter[data[:-1]] & mark[data[1:]]
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(cut)
