"""Score texts with an n-gram language model learnt from the corpus.

One pass counts, for every context of one or more words, the words that
follow. The counts meet by context and become compact sorted levels in files.
Scoring tasks map the files into memory, find each context and search the next
word among its successors. A word's probability is its discounted share there
plus what the context leaves to the next shorter one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.stored import stored
from dosewise.llm.text import mix, slices, word_hashes
from dosewise.llm.trie import Level, quantise, restore
from dosewise.session import full_path, ship_package, work_dir

ORDER = 3
DISCOUNT = 0.75
TOKENS_PER_PART = 1 << 22
END = np.uint64(0x2545F4914F6CDD1D)
_SEED = np.uint64(0x9E3779B97F4A7C15)


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, with an end after each text, and where the ends are."""
    hashes, bounds = word_hashes(texts)
    return np.insert(hashes, bounds[1:], END), bounds[1:] + np.arange(len(texts))


def contexts_of(tokens: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A 48-bit hash, in the upper bits, of the ``size`` tokens before each token; ends stand before every text."""
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(tokens)) - np.repeat(starts, ends - starts + 1)
    result = np.append(END, tokens[:-1])
    for back in range(2, size + 1):
        further = np.append(np.full(back, END), tokens)[: len(tokens)]
        result = mix(result * _SEED + np.where(place < back, END, further))
    return result >> np.uint64(16) << np.uint64(16)


def planes(values: np.ndarray) -> bytes:
    """Values byte by byte, all lowest bytes first, compressed, after their number."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def from_planes(data: bytes, kind) -> np.ndarray:
    width = np.dtype(kind).itemsize
    plain = pa.decompress(data[8:], width * int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(width, -1).T).view(kind).ravel()


def counted(contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct contexts in order, successors of each, and all successors with their counts."""
    distinct, number = np.unique(contexts, return_inverse=True)
    pairs, counts = np.unique(number.astype(np.uint64) << np.uint64(32) | words, return_counts=True)
    return distinct, np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=len(distinct)), pairs.astype(np.uint32), counts


def count_successors(docs: DataFrame, folder: str, order: int, part_bits: int) -> list:
    """Count what follows each context in ``docs`` and write the levels; returns a row for each file."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            tokens = np.concatenate([t for t, _ in kept])
            shift = np.cumsum([0, *(len(t) for t, _ in kept)])
            ends = np.concatenate([e + s for (_, e), s in zip(kept, shift)])
            kept.clear()
            for size in range(1, order):
                contexts, successors, words, counts = counted(contexts_of(tokens, ends, size), tokens >> np.uint64(32))
                parts = (contexts >> np.uint64(64 - part_bits)).astype(np.int64)
                starts = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(parts))
                first = np.append(0, np.cumsum(successors))
                for a, b in zip(starts[:-1], starts[1:]):
                    own = slice(first[a], first[b])
                    data = [planes(x) for x in (np.diff(contexts[a:b], prepend=np.uint64(0)), successors[a:b].astype(np.uint32), words[own], counts[own].astype(np.uint64))]
                    columns = [pa.array([size]), pa.array([parts[a]]), *(pa.array([x], pa.binary()) for x in data)]
                    yield pa.RecordBatch.from_arrays(columns, names=["size", "part", "contexts", "successors", "words", "counts"])

        for part in slices(batches):
            kept.append(token_stream(part.column("text")))
            if sum(len(t) for t, _ in kept) > TOKENS_PER_PART:
                yield from flush()
        if kept:
            yield from flush()

    def build(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        contexts = np.concatenate([np.repeat(np.cumsum(from_planes(r["contexts"], np.uint64), dtype=np.uint64), from_planes(r["successors"], np.uint32)) for r in rows])
        words = np.concatenate([from_planes(r["words"], np.uint32) for r in rows])
        counts = np.concatenate([from_planes(r["counts"], np.uint64) for r in rows]).astype(np.int64)
        distinct, number = np.unique(contexts, return_inverse=True)
        pairs = number.astype(np.uint64) << np.uint64(32) | words
        by_pair = np.argsort(pairs)
        pairs, counts = pairs[by_pair], counts[by_pair]
        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        pairs, counts = pairs[starts], np.add.reduceat(counts, starts)
        owner = (pairs >> np.uint64(32)).astype(np.int64)
        totals = np.bincount(owner, counts, len(distinct)).astype(np.int64)
        shares = (counts - DISCOUNT) / totals[owner]
        rest = 1 - np.bincount(owner, shares, len(distinct))
        successors = np.bincount(owner, minlength=len(distinct))
        # Most longer contexts occur once, so their probabilities are known. Only the counts of single words are asked for.
        single = (totals == 1) & (rows[0]["size"] > 1)
        many, words = ~single[owner], pairs.astype(np.uint32)
        first = np.append(0, np.cumsum(successors[~single]))
        known = totals if rows[0]["size"] == 1 else totals[:0]
        name = Level.write(folder, distinct[~single], known, quantise(rest[~single]), first, words[many], quantise(shares[many]), distinct[single], words[~many])
        stats = [rows[0]["size"], rows[0]["part"], len(distinct), int(totals.sum()), int((totals == 1).sum()), int((totals == 2).sum())]
        return pa.table({k: [v] for k, v in zip(("size", "part", "contexts", "tokens", "once", "twice"), stats)} | {"file": [name]})

    packed = docs.select("text").mapInArrow(count, "size bigint, part bigint, contexts binary, successors binary, words binary, counts binary")
    files = packed.groupBy("size", "part").applyInArrow(build, "size bigint, part bigint, contexts bigint, tokens bigint, once bigint, twice bigint, file string")
    return stored(files, "levels").collect()


class Scorer:
    """Scores token streams with the levels in a folder."""

    def __init__(self, folder: str, files: list, order: int, part_bits: int) -> None:
        self.folder, self.order, self.part_bits = folder, order, part_bits
        self.files = {(f["size"], f["part"]): f["file"] for f in files}
        words = [f for f in files if f["size"] == 1]
        self.tokens, self.words, once, twice = (sum(f[k] for f in words) for k in ("tokens", "contexts", "once", "twice"))
        # The share of counts that unseen words get, from how many occur once and twice.
        self.discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.05

    def look_up(self, size: int, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair: the context's count, its rest, and the word's discounted share after it."""
        distinct, number = np.unique(contexts, return_inverse=True)
        counts, rest = np.zeros(len(distinct), np.int64), np.ones(len(distinct))
        by_context = np.argsort(number, kind="stable")
        edges = np.append(0, np.cumsum(np.bincount(number, minlength=len(distinct))))
        parts = (distinct >> np.uint64(64 - self.part_bits)).astype(np.int64)
        starts = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(parts))
        shares = np.zeros(len(words))
        for a, b in zip(starts[:-1], starts[1:]):
            if (size, int(parts[a])) not in self.files:
                continue
            level = Level.open(self.folder, self.files[size, int(parts[a])])
            at = level.contexts.find(distinct[a:b])
            there = at >= 0
            if size == 1:
                counts[a:b][there] = level.counts[at[there]]
            rest[a:b][there] = restore(level.rest[at[there]])
            low, high = np.zeros((2, b - a), np.int64)
            low[there], high[there] = level.first[at[there]], level.first[at[there] + 1]
            own = by_context[edges[a] : edges[b]]
            shares[own] = level.successors(low[number[own] - a], high[number[own] - a], words[own])
            at = level.single.find(distinct[a:b])
            rest[a:b][at >= 0] = DISCOUNT
            own = own[at[number[own] - a] >= 0]
            shares[own] = (1 - DISCOUNT) * (level.single_words[at[number[own] - a]] == words[own])
        return counts[number], rest[number], shares

    def score(self, tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's count, log10 probability by counts alone, and by the model."""
        short = (tokens >> np.uint64(32)).astype(np.uint32)
        levels = [self.look_up(size, contexts_of(tokens, ends, size), short) for size in range(1, self.order)]
        # Each token is the context of the next one, and the first one's context is an end like the last token.
        counts = np.append(levels[0][0][1:], levels[0][0][0])
        chance = np.where(counts > 0, counts - self.discount, self.discount * max(self.words, 1)) / max(self.tokens, 1)
        for _, rest, shares in levels:
            chance = shares + rest * chance
        base = np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.words + 1)))
        return counts, base, np.log10(np.maximum(chance, 1e-300))


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Learn from the documents that aren't held out, and score all of them.

    Held out are those whose CRC-32 of doc_id (as text) is divisible by 10. A
    row per document: doc_id, held_out, n_tokens (words and an end), n_known
    (tokens that occur in training), train_tokens, base_score (log10
    probability by smoothed word counts) and score (by the model). A missing
    or empty text is its end alone. Rows without doc_id train. Other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)).alias("held_out")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", held_out)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = max(1, (size // 6 // TOKENS_PER_PART).bit_length() + 1)
    folder = full_path(docs.sparkSession, work_dir(docs.sparkSession, "ngrams"))
    files = [f.asDict() for f in count_successors(docs.where("not held_out"), folder, order, part_bits)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(folder, files, order, part_bits)
        for part in slices(batches):
            tokens, ends = token_stream(part.column("text"))
            counts, base, chance = scorer.score(tokens, ends)
            starts = np.append(0, ends[:-1] + 1)
            sums = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, chance)]
            n = len(starts)
            columns = [part.column("doc_id"), part.column("held_out"), ends - starts + 1, sums[0], np.full(n, scorer.tokens), *sums[1:]]
            names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    return docs.mapInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents scored by a model learnt from nine tenths of them."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
