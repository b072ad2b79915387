"""Connected components of links between documents, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.stored import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``low``, the smallest of u and its neighbours."""
    low = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return edges.join(low, "u")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: rows (id, component).

    ``links`` has two bigint columns ``a`` and ``b``. Neighbours are hung on
    ever smaller ids in turn: larger ones, then smaller ones, until every
    component is a star around its smallest id. Ids without links, and links
    of an id to itself or to nothing, give no rows.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("bigint"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        near = _nearest(larger)
        smaller = near.select(F.col("v").alias("u"), F.col("low").alias("v")).union(near.select("u", "low"))
        edges = stored(smaller.where("u <> v").distinct(), "edges")
