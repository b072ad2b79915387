"""Quality rules for documents, learned as an ordered list of threshold conditions.

Text statistics and labels give the rules: each rule is a conjunction of
thresholds that grows until it covers hardly any good document, is pruned on
rows held back, and then removes what it covers. The rules end up as one
conditional expression over the statistics.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.stored import stored

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_RULES = 12
MOST_CONDITIONS = 3
LEAST_PRECISION = 0.8
LEAST_COVERED = 10
#: Shares of the labelled rows at which thresholds are tried.
SHARES = [0.005, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.95, 0.98, 0.995]

FEATURES = {
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "mark_share": "n_marks / n_words",
    "capital_share": "n_capitals / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct / n_words",
    "line_words": "n_words / n_lines",
}

# Every let-like transform over a one-element array binds a value once, so that
# the lambdas inside read it instead of computing it for each element.
_REPEATED = r"""
transform(array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
                          (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))), windows ->
  if(size(array_distinct(windows)) = size(windows), 0L,
    transform(array(sort_array(transform(windows, (h, i) -> struct(h, i)))), ordered ->
      aggregate(
        sort_array(transform(
          filter(ordered, (x, k) -> (k > 0 and ordered[greatest(k - 1, 0)].h = x.h)
                                 or (k < size(ordered) - 1 and ordered[least(k + 1, size(ordered) - 1)].h = x.h)),
          x -> x.i)),
        struct(0L as covered, -3 as last),
        (sum, i) -> struct(sum.covered + least(3, i - sum.last) as covered, i as last),
        sum -> sum.covered))[0]))[0]
"""
_STATISTICS = rf"""
transform(array(regexp_extract_all(body, '[^\\x20\\x09-\\x0D]+', 0)), words -> struct(
  size(words) as n_words, length(array_join(words, '')) as word_chars, size(array_distinct(words)) as n_distinct, {_REPEATED} as n_repeat_words))[0]
"""
_LINES = r"""
transform(array(filter(split(body, '\n', -1), x -> x rlike '[^\\x20\\x09-\\x0D]')), lines ->
  struct(size(lines) as n_lines, size(lines) - size(array_distinct(lines)) as n_dup_lines))[0]
"""


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and counts over its whole text.

    Words lie between ASCII white space. n_repeat_words counts the words in
    windows of three that occur again in the text, n_dup_lines the lines with
    a word that equal an earlier one. A missing or empty text counts as one
    without words. Repeated rows give repeated rows; columns besides doc_id
    and text are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("body"))
    counts = rows.select(
        "doc_id",
        F.expr(_STATISTICS).alias("w"),
        F.expr(_LINES).alias("l"),
        F.expr("regexp_count(body, '[#*$%&|<>]')").alias("n_symbols"),
        F.expr("regexp_count(body, '[!?]')").alias("n_marks"),
        F.expr(r"regexp_count(body, '\\p{Lu}')").alias("n_capitals"),
    )
    return counts.select("doc_id", *(F.col(c).cast("bigint").alias(c.split(".")[-1]) for c in (
        "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "w.n_distinct", "l.n_lines", "n_marks", "n_capitals"
    )))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")


class Condition(NamedTuple):
    """A feature lies above a threshold, or not above it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(f"coalesce(try_divide({FEATURES[self.feature].replace(' / ', ', ')}), 0D)")
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


def rejected_by(rules: list[list[Condition]]) -> Column:
    """The rules in order as one conditional expression; what none covers is kept."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(_all(c.column() for c in rule), F.lit(True)).otherwise(verdict)
    return verdict


def _all(conditions) -> Column:
    result = F.lit(True)
    for c in conditions:
        result = result & c
    return result


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Learn what sets documents of label ``quality`` 0 apart from those of 1.

    All labelled documents count, except those that the base rules already
    reject. Rows without a label are left out. Without bad documents there
    are no rules.
    """
    known = labels.where("quality is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("quality").alias("quality"))
    rows = statistics.where(~base_failed()).join(known, "doc_id")
    values = stored(
        rows.select(
            (F.col("quality") == 0).cast("int").alias("bad"),
            (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"),
            *(F.expr(f"coalesce(try_divide({x.replace(' / ', ', ')}), 0D)").alias(f) for f, x in FEATURES.items()),
        ),
        "labelled",
    )
    cuts = values.agg(*(F.percentile_approx(f, SHARES, 10000).alias(f) for f in FEATURES)).first()
    cuts = {f: sorted(set(cuts[f] or ())) for f in FEATURES}
    # A value's place among the thresholds stands for the value from here on.
    places = [sum(((F.col(f) > t).cast("int") for t in cuts[f]), F.lit(0)).alias(f) for f in FEATURES]
    left = stored(values.select("bad", "held", *places), "places")
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES:
        found: list[tuple[str, bool, int]] = []
        covered = left.where("not held")
        while len(found) < MOST_CONDITIONS:
            best = _best_condition(covered, cuts)
            if best is None:
                break
            found.append(best)
            covered = covered.where(_place(best))
        pruned = _pruned(left, found)
        if not pruned:
            break
        rules.append([Condition(f, above, cuts[f][k]) for f, above, k in pruned])
        left = left.where(~_all(map(_place, pruned)))
    return _centred(rules, values)


def _centred(rules: list[list[Condition]], values: DataFrame) -> list[list[Condition]]:
    """The same rules with each threshold halfway to the next value that occurs above it."""
    used = sorted({(c.feature, c.threshold) for rule in rules for c in rule})
    if not used:
        return rules
    above = values.agg(*(F.min(F.when(F.col(f) > t, F.col(f))) for f, t in used)).first()
    middle = {x: (x[1] + v) / 2 if v is not None else x[1] for x, v in zip(used, above)}
    return [[c._replace(threshold=middle[c.feature, c.threshold]) for c in rule] for rule in rules]


def _place(condition: tuple[str, bool, int]) -> Column:
    feature, above, k = condition
    return F.col(feature) > k if above else F.col(feature) <= k


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[str, bool, int] | None:
    """The condition with the largest gain in information about bad documents."""
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("place")) for f in FEATURES)))
    counts = rows.select("bad", pairs.alias("p")).groupBy("p.feature", "p.place").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    best, most = None, 1e-9
    for feature, thresholds in cuts.items():
        own = {r["place"]: (r["bad"], r["n"]) for r in counts if r["feature"] == feature}
        bad, n = (sum(x[k] for x in own.values()) for k in (0, 1))
        if not bad or bad == n:
            return None
        for k in range(len(thresholds)):
            below = [sum(x[j] for place, x in own.items() if place <= k) for j in (0, 1)]
            for above, (b, m) in ((False, below), (True, (bad - below[0], n - below[1]))):
                gain = b * (math.log(b / m) - math.log(bad / n)) if b else 0
                if gain > most and b >= LEAST_COVERED:
                    best, most = (feature, above, k), gain
    return best


def _pruned(rows: DataFrame, found: list[tuple[str, bool, int]]) -> list[tuple[str, bool, int]]:
    """The shortest start of the rule that does best on the rows held back; none if it isn't precise."""
    if not found:
        return []
    starts = [_all(map(_place, found[: k + 1])).cast("int") for k in range(len(found))]
    sums = rows.where("held").agg(*(F.sum(x) for c in starts for x in (c * F.col("bad"), c))).first()
    scores = [((sums[2 * k] or 0) + 1) / ((sums[2 * k + 1] or 0) + 2) for k in range(len(found))]
    best = max(range(len(found)), key=lambda k: (round(scores[k], 3), -k))
    return found[: best + 1] if scores[best] >= LEAST_PRECISION else []


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document with base_failed and kept.

    A document is kept unless the base rules or the learned rules reject it.
    An empty table gives no rows.
    """
    statistics = stored(text_statistics(docs), "statistics")
    rules = learn_rules(statistics, labels)
    return statistics.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected_by(rules))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge(docs, labels)
