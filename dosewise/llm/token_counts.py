"""Count the tokens of texts under a vocabulary of pieces, without building them.

An Aho-Corasick automaton lists the vocabulary pieces in a chunk of text by
where they end. For each end one way there is kept, with its number of pieces:

* in a unigram vocabulary the one with the best total score, of equal ones
  that with the longest last piece;
* in a byte-pair vocabulary the one that merging gives. Its last piece is the
  only one that merging leaves apart from the piece before it, so looking at
  two neighbours at a time is enough.

A character that no piece covers becomes as many tokens as it has bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.text import binary_array, slices, text_bytes
from dosewise.llm.tokens import tokenizer_path
from dosewise.session import ship_package

UNKNOWN_PENALTY = 10.0
MAX_CHUNKS = 2_000_000
MAX_NEIGHBOURS = 2_000_000

_counters: dict[tuple[str, bool], "PieceCounter"] = {}


def counter(path: str, merges: bool) -> "PieceCounter":
    """This worker's counter for a model file."""
    if (path, merges) not in _counters:
        _counters[path, merges] = (MergedPieceCounter if merges else PieceCounter)(read_pieces(path))
    return _counters[path, merges]


def read_pieces(path: str) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece model with their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    plain = (k for k in numbers if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k)))
    return {model.id_to_piece(k): model.get_score(k) for k in plain}


class PieceCounter:
    """Counts the pieces of the best segmentation."""

    def __init__(self, pieces: dict[str, float]) -> None:
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.known: dict[bytes, int] = {}

    def count(self, text: str) -> int:
        """Tokens of a text whose spaces are already marks."""
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for at, piece in self.pieces.iter(text):  # the longest first
            ending[at].append(piece)
        scores, counts = [0.0], [0]
        for at, pieces in enumerate(ending):
            best, most, alone = -math.inf, 0, True
            for length, score in pieces:
                total = scores[at + 1 - length] + score
                alone &= length > 1
                if total > best:
                    best, most = total, counts[at + 1 - length] + 1
            # Without a piece of its own, a character may go in bytes.
            if alone and scores[at] + self.unknown > best:
                best, most = scores[at] + self.unknown, counts[at] + len(text[at].encode())
            scores.append(best)
            counts.append(most)
        return counts[-1]

    def count_column(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each whole text; each distinct chunk is counted once per worker."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        # No piece runs on from text into a space, so chunks begin where spaces do.
        cut = np.append(True, (data[1:] == 32) & (data[:-1] != 32))
        cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        starts = np.flatnonzero(cut)
        coded = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        chunks, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy()
        # A text's first chunk gets a mark before it.
        opening = np.searchsorted(starts, bounds[:-1][bounds[:-1] < bounds[1:]])
        first = [b" " + chunks[c] for c in codes[opening]]
        if len(self.known) > MAX_CHUNKS:
            self.known.clear()
        counts = np.append(self._counts(chunks)[codes], 0)
        counts[opening] = self._counts(first)
        sums = np.append(0, np.cumsum(counts))
        ends = np.searchsorted(starts, bounds)
        return sums[ends[1:]] - sums[ends[:-1]]

    def _counts(self, chunks: list[bytes]) -> np.ndarray:
        known = self.known
        for c in chunks:
            if c not in known:
                known[c] = self.count(c.decode("utf-8", "replace").replace(" ", "▁"))
        return np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks))


class MergedPieceCounter(PieceCounter):
    """Counts the pieces that byte-pair merging gives, best score first."""

    def __init__(self, pieces: dict[str, float]) -> None:
        super().__init__(pieces)
        self.scores = pieces
        self.apart: dict[tuple[str, str], bool] = {}

    def count(self, text: str) -> int:
        """Tokens of a text whose spaces are already marks."""
        ending: list[list[int]] = [[] for _ in text]
        for at, (length, _) in self.pieces.iter(text):
            ending[at].append(length)
        last, counts = [""], [0]
        for at, lengths in enumerate(ending):
            if 1 not in lengths:
                lengths.append(1)
            for length in lengths:
                start = at + 1 - length
                piece = text[start : at + 1]
                if self.stay_apart(last[start], piece):
                    break
            else:
                raise ValueError(f"no piece of the vocabulary can end {text[: at + 1]!r}")
            last.append(piece)
            counts.append(counts[start] + (1 if piece in self.scores else len(piece.encode())))
        return counts[-1]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters gives these two again."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > MAX_NEIGHBOURS:
                self.apart.clear()
            known = self.apart[left, right] = self.merged(left + right) == [p for p in (left, right) if p]
        return known

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the neighbours with the best score until none are left."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]


def token_counts(docs: DataFrame, model: str, merges: bool = False) -> DataFrame:
    """Rows (doc_id, n_tokens) of all whole texts; missing and empty ones have no tokens.

    ``merges`` says that the model is a byte-pair one, not a unigram one.
    Repeated rows stay, other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_column = counter(model, merges).count_column
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(count_column(part.column("text")))], names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of all documents."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path("piece_bpe_32k.model"), merges=True)
