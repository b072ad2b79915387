"""Shards of a corpus chosen by a weighted hash tree.

The tree has regions, racks in them and shards in these, each with a weight; a
node's weight is the sum over its children. A document descends from the root:
at each level every child draws a number from the document's id and the child's
name, divided by the child's weight, and the smallest draw wins. A draw depends
on nothing but that child, so a document only moves when a draw of a node whose
weight changed wins or loses, and no document moves between other nodes.

A cluster grows by a region of its own for each new shard. No other weight
changes then, so the new shard takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.llm.stored import stored

REGIONS, RACKS, SHARDS = 4, 2, 5
#: Bytes that a stored document takes besides its text.
ROW_BYTES = 16
ROWS_PER_BLOCK = 1 << 20

#: region -> rack -> shard number -> weight
Tree = Mapping[int, Mapping[int, Mapping[int, float]]]


def even_tree(regions: int = REGIONS, racks: int = RACKS, shards: int = SHARDS) -> Tree:
    """Shards 0, 1, ... of equal weight, ``shards`` in each of ``racks`` racks of each region."""
    return {r: {k: {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)} for r in range(regions)}


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, numbered next, in a region of its own."""
    number = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, 1 + max(tree): {0: {number: weight}}}


def _smallest_draw(key: Column, level: str, children: Column) -> Column:
    """The number of the child that wins; ``children`` is an array of (node, weight)."""

    def draw(child: Column) -> Column:
        # An exponential variable with the child's weight as its rate, from 52 bits of a hash.
        part = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child.node), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((-F.log(part) / child.weight).alias("draw"), child.node.alias("node"))

    return F.array_min(F.transform(children, draw)).node


def _nodes(weights: Mapping[int, float]) -> Column:
    return F.array(*(F.struct(F.lit(n).cast("bigint").alias("node"), F.lit(float(w)).alias("weight")) for n, w in sorted(weights.items()) if w > 0))


def _children(groups: Mapping[int, Mapping[int, float]], node: Column) -> Column:
    """The children of one of several nodes, looked up by the node's number."""
    return F.element_at(F.create_map(*(c for n, own in sorted(groups.items()) for c in (F.lit(n).cast("bigint"), _nodes(own)))), node)


def with_shard(rows: DataFrame, key: Column, tree: Tree, name: str) -> DataFrame:
    """``rows`` with column ``name``, the shard that ``key`` belongs to; nodes of weight 0 get nothing."""
    racks = {r: {k: sum(shards.values()) for k, shards in own.items()} for r, own in tree.items()}
    width = 1 + max(k for own in tree.values() for k in own)
    shards = {r * width + k: weights for r, own in tree.items() for k, weights in own.items()}
    return (
        rows.withColumn("_region", _smallest_draw(key, "region", _nodes({r: sum(own.values()) for r, own in racks.items()})))
        # Racks are numbered through all regions, so that each makes its own draws.
        .withColumn("_rack", _smallest_draw(key, "rack", _children({r: {r * width + k: w for k, w in own.items()} for r, own in racks.items()}, F.col("_region"))))
        .withColumn(name, _smallest_draw(key, "shard", _children(shards, F.col("_rack"))).cast("int"))
        .drop("_region", "_rack")
    )


def place_documents(docs: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Put every document into a shard, and say where it would lie after one more shard was added.

    Returns doc_id, size (bytes of the text and 16 more), text_crc32, shard,
    slot (the place in its shard, by hashed id, without gaps) and grown_shard.
    A missing text counts as empty. Rows without an id share one shard, rows
    with equal ids too; each has its own slot. Other columns are ignored, and
    an empty table gives no rows.
    """
    tree = tree or even_tree()
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    rows = stored(with_shard(with_shard(rows, F.col("doc_id"), tree, "shard"), F.col("doc_id"), grown(tree), "grown_shard"), "placed")
    # A shard may hold very many rows, so they are numbered block by block, after the rows of the blocks before.
    blocks = 1 + rows.count() // ROWS_PER_BLOCK
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "_block").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    own = Window.partitionBy("shard", "_block").orderBy("doc_id", "text_crc32", "size")
    placed = rows.withColumn("_row", F.row_number().over(own)).join(offsets, ["shard", "_block"])
    slot = (F.col("_before") + F.col("_row") - 1).alias("slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", slot, "grown_shard")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards; ids and the number of shards alone decide."""
    placed = place_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
