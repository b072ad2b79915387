"""Exact Jaccard self-join of documents on word shingles, by token-combination prefixes.

Shingles are ordered: rare ones first, then the frequent ones by count. A
document is indexed under the first of them, so many that two similar
documents must agree on one. Rare shingles are index keys by themselves.
Frequent ones fall into small classes, and only pairs of one class are keys;
the prefix grows by one shingle per class to make up for it. Documents with a
key in common are compared on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.components import components
from dosewise.llm.stored import release_shuffles, stored
from dosewise.llm.text import mix, shingle_sets, slices
from dosewise.session import ship_package

SHINGLE_WORDS = 5
PERCENT = 75
#: The most frequent shingles count as frequent, this many at most.
MOST_FREQUENT = 1 << 20
LEAST_COUNT = 4
#: Shingles of a document's own size per class of frequent shingles.
CLASS_SIZE = 8
#: Shingles counted at once in a task, and per group when counts are added up.
COUNTED_AT_ONCE = 1 << 22
KEY_BITS = 48
#: Rounds in which each document meets one other before all that is left is compared.
STAR_ROUNDS = 2
#: Keys of more documents than this are compared in chunks instead of pairs.
MOST_PAIRED = 32
CHUNK_SHINGLES = 1 << 16


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Size and 128-bit fingerprint of each document's set of shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"), words)
            sums = [[int(np.sum(f(s), dtype=np.uint64).astype(np.int64)) for s in sets] for f in (lambda s: s, lambda s: mix(s + np.uint64(1)))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(x, pa.int64()) for x in sums)],
                names=["doc_id", "n_shingles", "sum_1", "sum_2"],
            )

    return docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, sum_1 bigint, sum_2 bigint")


def pack_counts(keys: np.ndarray, counts: np.ndarray, group_bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Sorted keys with counts as rows by leading bits; gaps, byte by byte, so that they compress."""
    groups = (keys >> np.uint64(KEY_BITS - group_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(keys))):
        gaps = np.diff(keys[start:end], prepend=np.uint64(0))
        yield int(groups[start]), gaps.view(np.uint8).reshape(-1, 8).T.tobytes(), counts[start:end].astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def frequent_shingles(docs: DataFrame, words: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and their document counts, from all documents.

    Shingles are told apart by 48 bits here. Two that share them only move in
    the order, which never changes the join's result.
    """
    group_bits = min(30, max(4, (total // COUNTED_AT_ONCE).bit_length() + 2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(kept), return_counts=True)
            kept.clear()
            columns = zip(*pack_counts(keys, counts, group_bits))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], names=["part", "gaps", "counts"])

        for part in slices(batches):
            kept += [s >> np.uint64(64 - KEY_BITS) for s in shingle_sets(part.column("text"), words)]
            if sum(map(len, kept)) > COUNTED_AT_ONCE:
                yield flush()
        if sum(map(len, kept)):
            yield flush()

    def add(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(unpack(x), dtype=np.uint64) for x in table.column("gaps").to_pylist()])
        counts = np.concatenate([unpack(x) for x in table.column("counts").to_pylist()]).astype(np.int64)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sums = np.add.reduceat(counts, starts)
        often = sums >= LEAST_COUNT
        return pa.table({"key": keys[starts][often].astype(np.int64), "n": sums[often]})

    packed = docs.select("text").mapInArrow(count, "part bigint, gaps binary, counts binary")
    counted = stored(packed.groupBy("part").applyInArrow(add, "key bigint, n bigint"), "counts")
    release_shuffles(docs.sparkSession)
    sizes = counted.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, held = None, 0
    for row in sizes:
        held += row["count"]
        if held > MOST_FREQUENT:
            break
        least = 1 << row["power"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    table = counted.where(F.col("n") >= least).toArrow()
    keys, counts = table.column("key").to_numpy().astype(np.uint64), table.column("n").to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order]


def index_keys(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of one set, and for each the shingles before it in the order; ``counts`` is 0 for rare shingles.

    Of a set of n, a similar one lacks ``lost`` at most. So many rare shingles
    plus one are enough. A class with m shingles in the prefix has no common
    pair only if m - 1 of them are lacking. Where a key holds the first
    shingle that two sets share, neither shares those before it.
    """
    n = len(shingles)
    lost = n - -(-percent * n // 100)
    rare = shingles[counts == 0]
    if len(rare) > lost:
        return rare[: lost + 1], np.arange(lost + 1)
    often = np.flatnonzero(counts)
    often = shingles[often[np.lexsort((shingles[often], counts[often]))]]
    keys = [rare]
    level = n.bit_length()
    # A similar set may be of the next larger size level, but of none beyond.
    for size in (level, level + 1) if 100 * n >= percent << level else (level,):
        classes = (mix(often) % np.uint64(max(1, (1 << size) // 2 // CLASS_SIZE))).astype(np.int64)
        adds = np.ones(len(often), np.int64)
        adds[np.unique(classes, return_index=True)[1]] = 0
        end = int(np.searchsorted(np.cumsum(adds), lost + 1 - len(rare))) + 1
        by_class = np.argsort(classes[:end], kind="stable")
        group, member = classes[:end][by_class], often[:end][by_class]
        for gap in range(1, len(group)):
            same = group[gap:] == group[:-gap]
            if not same.any():
                break
            keys.append(mix(member[:-gap][same] * np.uint64(0x9E3779B97F4A7C15) + member[gap:][same] + np.uint64(size)))
    keys = np.concatenate(keys)
    return keys, np.minimum(np.arange(len(keys)), len(rare))


def postings(docs: DataFrame, words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Rows (key, doc_id, n, before): every document under each of its index keys, with the size of its set."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts = shared.value
        maybe = np.zeros(1 << 24, bool)  # by leading bits, to spare most searches
        maybe[(known >> np.uint64(KEY_BITS - 24)).astype(np.int64)] = True
        for part in slices(batches):
            sets = shingle_sets(part.column("text"), words)
            sizes = np.array([len(s) for s in sets])
            flat = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
            counts = np.zeros(len(flat), np.int64)
            if len(known):
                asked = np.flatnonzero(maybe[(flat >> np.uint64(40)).astype(np.int64)])
                short = flat[asked] >> np.uint64(64 - KEY_BITS)
                at = np.minimum(np.searchsorted(known, short), len(known) - 1)
                counts[asked] = np.where(known[at] == short, known_counts[at], 0)
            ends = np.cumsum(sizes)
            found = [index_keys(s, counts[e - len(s) : e], percent) if len(s) > 1 else (s[:0], s[:0]) for s, e in zip(sets, ends)]
            keys, before = (np.concatenate(x).astype(np.int64) for x in zip(*found))
            times = np.array([len(k) for k, _ in found], np.int64)
            columns = [keys, np.repeat(part.column("doc_id").to_numpy(), times), np.repeat(sizes, times), before]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "doc_id", "n", "before"])

    return docs.mapInArrow(index, "key bigint, doc_id bigint, n bigint, before bigint")


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(slices(batches, "text_a"), "text_b"):
            sets = [shingle_sets(part.column(c), words) for c in ("text_a", "text_b")]
            keep = []
            for x, y in zip(*sets):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = _texts_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def compare_chunks(pairs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the documents of two chunks, one for each document and other component."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                x, y = ([np.frombuffer(s, np.uint64) for s in row[f"sets_{k}"]] for k in "ab")
                sizes = np.array([len(s) for s in y])
                starts, other = np.append(0, np.cumsum(sizes)[:-1]), np.array(row["components_b"])
                tokens, number = np.unique(np.concatenate(y), return_inverse=True)
                links = []
                for doc_id, component, own in zip(row["ids_a"], row["components_a"], x):
                    held = np.zeros(len(tokens) + 1, np.int64)
                    at = np.searchsorted(tokens, own)
                    held[at[(at < len(tokens)) & (tokens[np.minimum(at, len(tokens) - 1)] == own)]] = 1
                    common = np.add.reduceat(held[number], starts)
                    similar = (100 * common >= percent * (len(own) + sizes - common)) & (other != component)
                    found = np.flatnonzero(similar)
                    _, first = np.unique(other[found], return_index=True)
                    links += [(doc_id, row["ids_b"][k]) for k in found[first]]
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def links_in_large_teams(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between components among documents under keys that very many share.

    ``members`` has key, doc_id and component. Documents that such keys connect
    form a team. Its sets travel in chunks, and pairs of chunks are compared
    as a whole, so no row is made for each pair of documents. Two chunks of
    one and the same component need no comparison.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def chunk() -> pa.RecordBatch:
            team, component, ids, sets = zip(*held)
            held.clear()
            row = {"team": [team[0]], "chunk": [min(ids)], "low": [min(component)], "high": [max(component)], "ids": [ids], "components": [component], "sets": [sets]}
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), kinds)], names=list(row))

        size = 0
        for part in slices(batches):
            rows = zip(*(part.column(c).to_pylist() for c in ("team", "component", "doc_id")), shingle_sets(part.column("text"), words))
            for team, component, doc_id, own in rows:
                if held and (team != held[0][0] or size + len(own) > CHUNK_SHINGLES):
                    yield chunk()
                    size = 0
                held.append((team, component, doc_id, own.tobytes()))
                size += len(own)
        if held:
            yield chunk()

    heads = members.groupBy("key").agg(F.min("doc_id").alias("a"))
    teams = components(members.join(heads, "key").select("a", F.col("doc_id").alias("b")))
    known = members.select("doc_id", "component").distinct().join(teams.select(F.col("id").alias("doc_id"), F.col("component").alias("team")), "doc_id")
    rows = known.join(_texts_of(texts, known), "doc_id").select("team", "component", "doc_id", "text")
    ordered = rows.repartitionByRange("team", "component", "doc_id").sortWithinPartitions("team", "component", "doc_id")
    kind = "team bigint, chunk bigint, low bigint, high bigint, ids array<bigint>, components array<bigint>, sets array<binary>"
    chunks = stored(ordered.mapInArrow(pack, kind), "chunks")
    one, two = (chunks.select("team", *(F.col(c).alias(f"{c}_{x}") for c in ("chunk", "low", "high", "ids", "components", "sets"))) for x in "ab")
    differ = "not (low_a = high_a and low_b = high_b and low_a = low_b)"
    return compare_chunks(one.join(two, "team").where("chunk_a <= chunk_b").where(differ), percent)


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group the documents that links of similar texts connect.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    reach. Texts without words, or missing, are linked with nothing, not even
    with each other. Ids must be unique; rows without one are left out, and
    columns besides doc_id and text are ignored. An empty table gives no rows.

    Equal sets are joined as one. Of the others, each first meets the smallest
    document under its keys; that joins most of a group of copies. Then all
    that are still in different groups under a common key are compared: in
    pairs under keys of few documents, in chunks under the others.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    sizes = stored(fingerprints(docs, words), "sets")
    first = sizes.where("n_shingles > 0").groupBy("n_shingles", "sum_1", "sum_2").agg(F.min("doc_id").alias("leader"))
    members = stored(
        sizes.join(first, ["n_shingles", "sum_1", "sum_2"], "left").select(
            "doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("leader")
        ),
        "members",
    )
    copies = stored(members.where("leader <> doc_id").select("doc_id"), "copies")
    leaders = docs.join(copies, "doc_id", "left_anti")
    total = members.where("leader = doc_id").agg(F.sum("n_shingles")).first()[0] or 0
    found = postings(leaders, words, percent, frequent_shingles(leaders, words, total))
    heads = found.withColumn("members", F.expr("count(*) over (partition by key)")).where("members > 1")
    shared = stored(heads.select("key", "doc_id", "n", "before"), "postings")
    release_shuffles(docs.sparkSession)
    asked = stored(shared.select("doc_id").distinct(), "asked")
    texts = stored(docs.join(asked, "doc_id"), "texts")

    # If the key has the first shingle that a pair shares, this many more can follow. A similar pair has such a key.
    most = "least(n_a - before_a, n_b - before_b)"
    near = f"100 * {most} >= {percent} * (n_a + n_b - {most})"
    tested = links = shared.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)
    grouped = shared.withColumn("component", F.col("doc_id"))
    for _ in range(STAR_ROUNDS):
        mixed = _mixed_keys(grouped)
        pairs = grouped.join(mixed, "key").where("component > head.component")
        pairs = pairs.select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b"), *(F.col(f"{x}{c}").alias(f"{c}_{y}") for x, y in (("head.", "a"), ("", "b")) for c in ("n", "before")))
        pairs = pairs.where(near).groupBy("a", "b").count().join(tested, ["a", "b"], "left_anti")
        pairs = pairs.groupBy("b").agg(F.max(F.struct("count", -F.col("a"))).alias("best")).select((-F.col("best.col2")).alias("a"), "b")
        pairs = stored(pairs, "pairs")
        tested = tested.unionByName(pairs)
        links = links.unionByName(stored(verified(pairs, texts, words, percent), "links"))
        grouped = _still_open(grouped, components(links))
        release_shuffles(docs.sparkSession)
    left = grouped.join(_mixed_keys(grouped).select("key", "members"), "key")
    one, two = (left.where(F.col("members") <= MOST_PAIRED).select("key", *(F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "n", "before", "component"))) for x in "ab")
    pairs = one.join(two, "key").where("component_a < component_b").where(near).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
    pairs = stored(pairs.distinct().join(tested, ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(stored(verified(pairs, texts, words, percent), "links"))
    large = left.where(F.col("members") > MOST_PAIRED).select("key", "doc_id", "component")
    links = links.unionByName(stored(links_in_large_teams(large, texts, words, percent), "links"))
    groups = components(links).withColumnRenamed("id", "leader")
    return members.join(groups, "leader", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "leader").alias("component_id")
    )


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts that are needed, so that a join doesn't send the others."""
    return texts.join(stored(ids.select("doc_id").distinct(), "needed"), "doc_id", "left_semi")


def _mixed_keys(grouped: DataFrame) -> DataFrame:
    """Keys with documents of several components, their number of documents and the first of these."""
    head = F.min(F.struct("component", "doc_id", "n", "before")).alias("head")
    keys = grouped.groupBy("key").agg(head, F.max("component").alias("top"), F.count("*").alias("members"))
    return keys.where("head.component < top").drop("top")


def _still_open(grouped: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with their new components, without keys whose documents are all in one by now."""
    now = grouped.drop("component").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    now = stored(now.withColumn("component", F.coalesce("component", "doc_id")), "grouped")
    return stored(now.join(_mixed_keys(now).select("key"), "key", "left_semi"), "open")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
