"""Find passages of benchmark items in documents with a positional inverted index.

The index lists, for each word of the items, where it occurs in the documents.
A window of an item is searched from its rarest words: their lists, each
shifted by the word's place in the item, must meet in one place of a document.
Where they do, the lists of all of the item's words decide. Everything is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.llm.stored import stored

WINDOW_WORDS = 10
RAREST_WORDS = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A to Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def item_words(items: DataFrame) -> DataFrame:
    """Rows (item, item_id, place, word, size) of all items; ``item`` tells repeated ids apart."""
    rows = items.select(F.monotonically_increasing_id().alias("item"), "item_id", words_of(F.col("text")).alias("words"))
    return rows.select("item", "item_id", F.posexplode("words").alias("place", "word"), F.size("words").alias("size"))


def build_index(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Postings (term, doc_id, position) of the given words in all documents, stored by term.

    Term 0 is the end of a text; its position is the text's number of words.
    """
    known = words.select("word", F.xxhash64("word").alias("term")).distinct()
    known = stored(known.union(known.sparkSession.createDataFrame([("", 0)], known.schema)), "vocabulary")
    tokens = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.posexplode(F.concat(words_of(F.col("text")), F.array(F.lit("")))).alias("position", "word"),
    )
    return stored(tokens.join(known, "word").select("term", "doc_id", "position").sortWithinPartitions("term"), "index")


def search_plan(index: DataFrame, words: DataFrame, window: int, rarest: int) -> DataFrame:
    """The rarest words of each window: rows (item, start, place, term)."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    tokens = words.withColumn("term", F.xxhash64("word")).join(counts, "term", "left")
    starts = F.sequence(F.greatest(F.col("place") - (window - 1), F.lit(0)), F.greatest(F.least("place", F.col("size") - window), F.lit(0)))
    by_count = Window.partitionBy("item", "start").orderBy(F.coalesce("n", F.lit(0)), "place")
    placed = tokens.withColumn("start", F.explode(starts)).withColumn("rank", F.row_number().over(by_count))
    return placed.where(F.col("rank") <= rarest).select("item", "start", "place", "term")


def meeting_places(index: DataFrame, plan: DataFrame, slack: int = 0) -> DataFrame:
    """Where all rarest words of some window meet: rows (doc_id, item, shift).

    ``shift`` is a place's distance from the item's beginning to the
    document's. With ``slack`` the words may each be off by so many places;
    shifts are then rounded down to multiples of twice that and one.
    """
    wide = 2 * slack + 1
    lists = index.join(plan.select("item", "place", "term").distinct(), "term")
    shift = (F.col("position") - F.col("place")).cast("int")
    if slack:
        # Words near each other may lie on both sides of a boundary.
        shift = F.explode(F.array_distinct(F.array(*(F.floor((shift + d) / wide) * wide for d in (-slack, slack)))).cast("array<int>"))
    seen = lists.select("doc_id", "item", shift.alias("shift"), "place").groupBy("doc_id", "item", "shift").agg(F.collect_set("place").alias("seen"))
    windows = plan.groupBy("item", "start").agg(F.collect_list("place").alias("places")).groupBy("item").agg(F.collect_set("places").alias("windows"))
    complete = F.exists("windows", lambda w: F.size(F.array_except(w, F.col("seen"))) == 0)
    return seen.join(windows, "item").where(complete).select("doc_id", "item", "shift")


def phrase_matches(index: DataFrame, words: DataFrame, window: int = WINDOW_WORDS, rarest: int = RAREST_WORDS) -> DataFrame:
    """Passages of at least ``window`` words in a row: (doc_id, item, first, last) in document words.

    An item of fewer words must occur as a whole.
    """
    met = stored(meeting_places(index, stored(search_plan(index, words, window, rarest), "plan")), "met")
    lists = index.join(stored(met.select("doc_id").distinct(), "asked"), "doc_id", "left_semi")
    needed = met.join(words.withColumn("term", F.xxhash64("word")), "item").withColumn("position", F.col("place") + F.col("shift"))
    found = needed.join(lists, ["doc_id", "position", "term"]).select("doc_id", "item", "shift", "place", "size").distinct()
    before = F.row_number().over(Window.partitionBy("doc_id", "item", "shift").orderBy("place"))
    runs = found.withColumn("run", F.col("place") - before).groupBy("doc_id", "item", "shift", "run", "size")
    runs = runs.agg(F.min("place").alias("first"), F.max("place").alias("last"))
    long_enough = F.col("last") - F.col("first") + 1 >= F.least("size", F.lit(window))
    return runs.where(long_enough).select("doc_id", "item", (F.col("first") + F.col("shift")).alias("first"), (F.col("last") + F.col("shift")).alias("last"))


def proximity_matches(index: DataFrame, words: DataFrame, slack: int, window: int = WINDOW_WORDS, rarest: int = RAREST_WORDS) -> DataFrame:
    """Documents with the rarest words of some window near each other: (doc_id, item).

    Each word may be off its place by up to ``slack`` places, in any order.
    """
    plan = search_plan(index, words, window, rarest)
    return meeting_places(index, plan, slack).select("doc_id", "item").distinct()


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document lies in passages of benchmark items.

    A row per document: doc_id, n_words, n_hit (words in passages), n_items,
    items_sha256 (of the items' ids, sorted as strings, with commas) and
    contaminated. Missing and empty texts, of documents or items, have no
    words. Rows of one doc_id share their hits; a row without doc_id has
    none. Other columns are ignored. Without items nothing is contaminated.
    """
    words = stored(item_words(items), "items")
    index = build_index(docs, words)
    matches = stored(phrase_matches(index, words), "matches")
    hit = matches.select("doc_id", F.explode(F.sequence("first", "last")).alias("position")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    ids = words.select("item", F.col("item_id").cast("string").alias("item_id")).distinct()
    named = matches.select("doc_id", "item").distinct().join(ids, "item").groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("ids"))
    found = stored(hit.join(named, "doc_id"), "found")
    ends = index.where("term = 0").select("doc_id", F.col("position").cast("bigint").alias("n_words"))
    no_ids = F.array().cast("array<string>")
    return ends.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("ids"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("ids", no_ids), ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with what they contain of the benchmark."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination(docs, items)
