"""Pack token sequences of documents into training sequences of a fixed length.

Each partition keeps a fixed number of open sequences. What remains of a
document after its whole sequences goes into the open one that it fits best;
when it fits in none, the fullest is filled up with its first tokens and
leaves. The sequences still open at the end are laid end to end, first within
a partition and then across neighbouring partitions.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.stored import stored
from dosewise.llm.text import slices
from dosewise.llm.tokens import encoder, tokenizer_path
from dosewise.session import ship_package

SEQUENCE_LENGTH = 2048
OPEN_SEQUENCES = 64
#: Partitions whose last sequences are merged together.
MERGED_PARTITIONS = 256
END_ID = 1
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids array<int>, partial boolean"
)
_ARROW = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.list_(pa.int32())), ("partial", pa.bool_())]
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class OpenSequences:
    """A bounded number of unfinished sequences."""

    def __init__(self, length: int, most: int) -> None:
        self.length, self.most = length, most
        self.room: list[tuple[int, int]] = []  # free tokens and key, tightest first
        self.pieces: dict[int, list[Piece]] = {}
        self.opened = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; yields the sequences that it completes."""
        at, total = 0, len(ids)
        while total - at >= self.length:
            yield [Piece(doc_id, at, ids[at : at + self.length], total)]
            at += self.length
        if at == total:
            return
        fits = bisect_left(self.room, (total - at, -1))
        if fits < len(self.room):
            free, key = self.room.pop(fits)
        else:
            if len(self.room) >= self.most:
                free, key = self.room.pop(0)
                yield [*self.pieces.pop(key), Piece(doc_id, at, ids[at : at + free], total)]
                at += free
            free, key = self.length, self.opened
            self.pieces[key] = []
            self.opened += 1
        self.pieces[key].append(Piece(doc_id, at, ids[at:].copy(), total))
        if free == total - at:
            yield self.pieces.pop(key)
        else:
            insort(self.room, (free - total + at, key))

    def rest(self) -> Iterator[Piece]:
        """The pieces of all sequences that are still open."""
        for _, key in self.room:
            yield from self.pieces[key]


def end_to_end(pieces: Iterable[Piece], length: int) -> Iterator[list[Piece]]:
    """Lay pieces one after the other into full sequences; the last may be partial."""
    window: list[Piece] = []
    used = 0
    for piece in pieces:
        while len(piece.ids) >= length - used:
            cut = length - used
            yield [*window, piece._replace(ids=piece.ids[:cut])]
            piece = piece._replace(start=piece.start + cut, ids=piece.ids[cut:])
            window, used = [], 0
        if len(piece.ids):
            window.append(piece)
            used += len(piece.ids)
    if window:
        yield window


def to_batches(sequences: Iterable[tuple[list[Piece], bool]], first_id: int, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Number the sequences and describe their pieces, some thousands at a time."""
    kept: list[tuple] = []
    arrays: list[np.ndarray] = []

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*((*r[:7], r[7]) for r in kept)), [*[pa.int64()] * 7, pa.bool_()])]
        bounds = np.append(0, np.cumsum([len(a) for a in arrays])).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(arrays).astype(np.int32)))
        return pa.RecordBatch.from_arrays([*columns[:7], ids, columns[7]], schema=_ARROW)

    for number, (pieces, partial) in enumerate(sequences, first_id):
        offset = 0
        for p in pieces:
            crc = zlib.crc32(np.ascontiguousarray(p.ids, "<u4"))
            kept.append((p.doc_id, p.start, len(p.ids), crc, p.doc_tokens, number, offset, partial))
            arrays.append(p.ids)
            offset += len(p.ids)
        if len(kept) >= rows:
            yield batch()
            kept.clear()
            arrays.clear()
    if kept:
        yield batch()


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = END_ID,
    length: int = SEQUENCE_LENGTH,
    most_open: int = OPEN_SEQUENCES,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack the whole texts of ``docs`` (doc_id, text); one row per piece of a document.

    Every token, the end id after each text included, lies in exactly one
    piece. A missing or empty text is its end id alone; repeated rows are
    packed as often as they occur; other columns are ignored. An empty table
    gives no rows. ``ids`` holds the tokens unless ``keep_ids`` is false.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenSequences(length, most_open)
        encode = encoder(tokenizer).encode

        def sequences() -> Iterator[tuple[list[Piece], bool]]:
            for part in slices(batches):
                ids, bounds = encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    yield from ((s, False) for s in windows.add(doc_id, ids[bounds[k] : bounds[k + 1]]))
            for s in end_to_end(windows.rest(), length):
                yield s, sum(len(p.ids) for p in s) < length

        yield from to_batches(sequences(), TaskContext.get().partitionId() << 32)

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        rows = zip(*(table.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids")))
        pieces = [Piece(d, s, np.array(i, np.uint32), n) for d, s, n, i in rows]
        # Numbers of merged sequences lie above those of all partitions.
        first = table.column("sequence_id")[0].as_py() | 1 << 62
        return pa.Table.from_batches(to_batches(((s, False) for s in end_to_end(pieces, length)), first), _ARROW)

    packed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECES)
    if not keep_ids:
        packed = packed.withColumn("ids", F.when(F.col("partial"), F.col("ids")))
    packed = stored(packed, "packed")
    merged = (
        packed.where("partial")
        .groupBy(F.shiftright(F.shiftright("sequence_id", 32), MERGED_PARTITIONS.bit_length() - 1).alias("near"))
        .applyInArrow(merge, PIECES)
    )
    result = packed.where("not partial").unionByName(merged).drop("partial")
    return result if keep_ids else result.drop("ids")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens, described piece by piece."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), keep_ids=False)
