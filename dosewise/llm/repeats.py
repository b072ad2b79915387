"""Remove passages that repeat across documents, by runs of sentences and of shorter pieces.

A sentence ends with a word that ends in a full stop, exclamation or question
mark, or at a line end. Longer sentences are split into pieces where the words
around a place say so, so that two copies of a passage have the same pieces
even if they begin and end within a sentence. Runs of several sentences and
longer runs of pieces are hashed; of equal runs anywhere, the first in order of
doc_id and position stays, and the pieces that any other one covers go.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dosewise.llm.stored import stored
from dosewise.llm.text import hash_words, lower_ascii, mix, slices, split_words, text_bytes
from dosewise.session import ship_package

SPAN_SENTENCES = 2
SPAN_WORDS = 12
#: So many words in a row hold a place where a piece begins.
PIECE_WORDS = 8
#: Runs of pieces have so many words at least. Any 50 words in a row hold a complete run: up to 14 words
#: before its first piece, 27 in the run, and 9 whose pieces may depend on what follows.
PIECES_WORDS = 20
_BASE = 0x9E3779B97F4A7C15


class Parts(NamedTuple):
    """Words of all texts: hashes, first bytes, bounds of each text's words, and the first words of sentences and pieces."""

    hashes: np.ndarray
    at: np.ndarray
    word_bounds: np.ndarray
    sentences: np.ndarray
    pieces: np.ndarray


def split_texts(texts: pa.Array) -> Parts:
    """Split all texts into words, sentences and pieces; each sentence begins a piece."""
    data, bounds = text_bytes(texts)
    words, word_bounds, at = split_words(lower_ascii(data), bounds)
    n = len(words)
    if not n:
        return Parts(np.zeros(0, np.uint64), at, word_bounds, *np.zeros((2, 0), np.int64))
    _, offsets, letters = words.buffers()
    last_bytes = np.frombuffer(letters, np.uint8)[np.frombuffer(offsets, np.int32)[1 : n + 1] - 1]
    lines = np.cumsum(data == 10)[at]
    starts = np.ones(n, bool)
    starts[1:] = np.isin(last_bytes[:-1], list(b".!?")) | (lines[1:] > lines[:-1])
    starts[word_bounds[:-1][word_bounds[:-1] < n]] = True
    hashes = hash_words(words)
    return Parts(hashes, at, word_bounds, np.flatnonzero(starts), np.flatnonzero(starts | piece_starts(hashes, starts)))


def piece_starts(hashes: np.ndarray, sentence_starts: np.ndarray) -> np.ndarray:
    """Whether a word has the smallest hash, taken with the next word's, of some ``PIECE_WORDS`` words in a row of a sentence."""
    chosen = np.zeros(len(hashes), bool)
    n = len(hashes) - PIECE_WORDS + 1
    if n <= 0:
        return chosen
    pairs = mix(hashes * np.uint64(_BASE) + np.append(hashes[1:], np.uint64(0)))
    least, place = pairs[:n].copy(), np.arange(n)
    for k in range(1, PIECE_WORDS):
        lower = pairs[k : k + n] < least
        least[lower] = pairs[k : k + n][lower]
        place[lower] = np.flatnonzero(lower) + k
    sentence = np.cumsum(sentence_starts)
    chosen[place[sentence[PIECE_WORDS - 1 :] == sentence[:n]]] = True
    return chosen


def runs_of(first_words: np.ndarray, word_bounds: np.ndarray, least_parts: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest run from each part on that has so many parts and words.

    A text of fewer parts with enough words is one run.
    """
    bounds = np.searchsorted(first_words, word_bounds)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    number, edges = np.arange(len(first_words)), np.append(first_words, word_bounds[-1])
    end_of_text = bounds[owner + 1]
    end = np.maximum(number + least_parts, np.searchsorted(edges, first_words + least_words))
    whole = (number == bounds[owner]) & (word_bounds[owner + 1] - first_words >= least_words)
    end = np.where(whole, np.minimum(end, end_of_text), end)
    keep = end <= end_of_text
    return first_words[keep], edges[end[keep]]


def spans(texts: pa.Array, least_sentences: int, least_words: int) -> tuple[np.ndarray, ...]:
    """Each run's text, first piece and end in the text's pieces, and hash."""
    hashes, _, word_bounds, sentences, pieces = split_texts(texts)
    found = runs_of(sentences, word_bounds, least_sentences, least_words), runs_of(pieces, word_bounds, 2, max(least_words, PIECES_WORDS))
    both = np.unique(np.concatenate([start << 32 | end for start, end in found]))
    starts, ends = both >> 32, both & 0xFFFFFFFF
    # A run's hash is the difference of two prefix sums, scaled back to its own start.
    powers = np.full(len(hashes) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    scale_back = np.full(len(hashes) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    scale_back[0] = 1
    scale_back = np.multiply.accumulate(scale_back)
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1], dtype=np.uint64))
    run = mix((sums[ends] - sums[starts]) * scale_back[starts] + (ends - starts).astype(np.uint64))
    owner = np.searchsorted(word_bounds, starts, side="right") - 1
    first_piece = np.searchsorted(pieces, word_bounds)[owner]
    return owner, np.searchsorted(pieces, starts) - first_piece, np.searchsorted(pieces, ends) - first_piece, run


def remove_repeats(docs: DataFrame, least_sentences: int = SPAN_SENTENCES, least_words: int = SPAN_WORDS) -> DataFrame:
    """The documents without repeated passages.

    All columns stay, with ``text`` cut; n_sentences and n_removed (sentences
    that went in whole or in part) are added, in place of columns of these
    names. Passages of 50 words or more go wherever they begin and end, up to
    a few words at their edges; shorter ones if they hold a run. Repeats within one document go as
    well. Rows of one doc_id, or without one, should not occur: equal ids
    lose the same sentences, and rows without an id are left as they are.
    Missing texts stay missing. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_sentences", "n_removed")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            owner, start, end, run = spans(part.column("text"), least_sentences, least_words)
            columns = [pa.array(run.astype(np.int64)), part.column("doc_id").take(pa.array(owner)), pa.array(start, pa.int32()), pa.array(end, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["run", "doc_id", "start", "end"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, bounds = text_bytes(part.column("text"))
            _, at, word_bounds, sentences, pieces = split_texts(part.column("text"))
            sentence_bounds, piece_bounds = np.searchsorted(sentences, word_bounds), np.searchsorted(pieces, word_bounds)
            sentence = np.searchsorted(sentences, pieces, side="right")
            texts, removed = part.column("text").to_pylist(), []
            for k, ranges in enumerate(part.column("ranges").to_pylist()):
                first, last = piece_bounds[k], piece_bounds[k + 1]
                gone = np.zeros(last - first, bool)
                for r in ranges or ():
                    gone[r["start"] : r["end"]] = True
                removed.append(len(np.unique(sentence[first:last][gone])))
                if removed[-1]:
                    edges = np.append(at[pieces[first:last]], bounds[k + 1])
                    edges[0] = bounds[k]
                    kept = (data[a:b].tobytes() for a, b, g in zip(edges[:-1], edges[1:], gone) if not g)
                    texts[k] = b"".join(kept).decode("utf-8", "replace")
            part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, part.schema.field("text").type))
            counts = [pa.array(np.diff(sentence_bounds), pa.int64()), pa.array(removed, pa.int64())]
            columns = [c for c, name in zip(part.columns, part.schema.names) if name != "ranges"]
            names = [name for name in part.schema.names if name != "ranges"]
            yield pa.RecordBatch.from_arrays([*columns, *counts], names=[*names, "n_sentences", "n_removed"])

    found = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    found = stored(found.mapInArrow(find, "run bigint, doc_id bigint, start int, end int"), "spans")
    # Counting first keeps one row per run and task; the join splits runs with very many copies.
    place = F.struct("doc_id", "start")
    first = stored(found.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    later = found.join(first, "run").where(place > F.col("first"))
    ranges = stored(later.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "ranges")
    schema = StructType([*docs.schema, StructField("n_sentences", LongType()), StructField("n_removed", LongType())])
    joined = docs.join(ranges, docs["doc_id"].cast("bigint") == ranges["_id"], "left").select(*(docs[c] for c in docs.columns), "ranges")
    return joined.mapInArrow(cut, schema)


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their repeated passages removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "text", "n_sentences", "n_removed")
