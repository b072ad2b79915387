"""Shards of documents: the law of movement, weights and slots, on made-up rows."""

from __future__ import annotations

import collections
import zlib

import pytest
from pyspark.sql import functions as F

from dosewise.llm import sharding


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(20_000).cache()


def shards_of(keys, tree):
    return {r.id: r.s for r in sharding.with_shard(keys, F.col("id"), tree, "s").collect()}


def test_a_new_shard_takes_rows_only_into_itself(keys):
    tree = sharding.even_tree()
    before = shards_of(keys, tree)
    for number in (40, 41, 42):
        tree = sharding.grown(tree)
        after = shards_of(keys, tree)
        moved = [after[k] for k in after if after[k] != before[k]]
        assert set(moved) == {number} and abs(len(moved) - 20_000 / (number + 1)) < 120
        before = after


def test_a_changed_weight_moves_rows_only_into_or_out_of_its_region(keys):
    tree = sharding.even_tree()
    heavier = {**tree, 2: {**tree[2], 1: {**tree[2][1], 27: 4.0}}}
    before, after = shards_of(keys, tree), shards_of(keys, heavier)
    inside = range(20, 30)
    assert all(after[k] in inside for k in after if after[k] != before[k])
    sizes = collections.Counter(after.values())
    assert sizes[27] > 3 * sizes[26] and set(sizes) == set(range(40))
    emptied = {**tree, 0: {**tree[0], 0: {s: 0.0 for s in range(5)}}}
    assert set(shards_of(keys, emptied).values()) == set(range(5, 40))


def test_documents_get_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 100)
    texts = {k: None if k % 50 == 0 else "é" * (k % 7) for k in range(900)}
    rows = [(k, t, "x", 1) for k, t in texts.items()] + [(7, texts[7], "x", 1)] * 5 + [(None, "a", None, None)] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string, shard int").repartition(4)
    placed = sharding.place_documents(docs).collect()
    assert len(placed) == len(rows)
    slots = collections.defaultdict(list)
    for r in placed:
        text = ("a" if r.doc_id is None else texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.place_documents(docs.limit(0)).count() == 0
