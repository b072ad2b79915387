"""Stretches of text that repeat with a fixed period, by seeds on diagonals.

A stretch with period q that is three periods long overlaps its own copy, q
words on, by two periods at least. So some run of words occurs twice, q words
apart. Words are indexed by runs of a length that this overlap guarantees, one
length per class of periods; occurrences in one text at a lag of that class are
seeds. A seed grows in both directions as long as words one lag apart agree.
For each lag it is noted how far that has come, so that no stretch grows twice.

Few occurrences after each one are enough. If a run of m words comes again
within m / 2 words, it has a shorter period itself, and a stretch made only of
such runs has that period too. Some run in the stretch is therefore further
apart from its next occurrences, and the one at q < 2m is among the first
three. For periods up to 8, runs of 16 words make it the very next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.text import mix, slices, split_words, text_bytes
from dosewise.session import ship_package

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Periods up to this one are found by runs of LEAST_WORDS - SHORT_PERIOD words.
SHORT_PERIOD = 8
FOLLOWERS = 3

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, strongest struct<start: bigint, length: bigint, period: bigint>, collapsed string"


class Grams:
    """Hashes of word runs of any length, from one pass over the words."""

    def __init__(self, codes: np.ndarray) -> None:
        factor = np.full(len(codes) + 1, 0x9E3779B97F4A7C15, np.uint64)
        inverse = np.full(len(codes) + 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64)
        factor[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        terms = mix(codes.astype(np.uint64) + np.uint64(1)) * np.cumprod(factor)[:-1]
        self.sums = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))

    def at(self, starts: np.ndarray, size: int) -> np.ndarray:
        return mix((self.sums[starts + size] - self.sums[starts]) * self.inverse[starts])


def by_run(grams: Grams, starts: np.ndarray, size: int, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts in order of their run of ``size`` words and of place, and a number for each one's run and text.

    Places fill the low bits of one sorted number, hashes the rest. Two runs
    whose numbers agree by chance only make a seed that doesn't grow.
    """
    bits = np.uint64(max(1, int(starts[-1]).bit_length()))
    own = grams.at(starts, size) ^ mix(text[starts].astype(np.uint64))
    keys = np.sort(own >> bits << bits | starts.astype(np.uint64))
    return (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), keys >> bits


def seeds(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags from which stretches of all texts can grow, by lag and place."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ends = bounds[1:][text]
    grams = Grams(codes)
    found = [np.zeros((2, 0), np.int64)]

    def collect(starts: np.ndarray, size: int, low: int, high: int) -> np.ndarray:
        """Add seeds with a lag from low to below high; returns the starts of runs that occur twice in a text."""
        if len(starts) < 2:
            return starts[:0]
        places, runs = by_run(grams, starts, size, text)
        for step in range(1, FOLLOWERS + 1):
            lags = places[step:] - places[:-step]
            hit = np.flatnonzero((runs[step:] == runs[:-step]) & (lags >= low) & (lags < high))
            found.append(np.stack([places[hit], lags[hit]]))
        again = runs[1:] == runs[:-1]
        return np.sort(places[np.append(again, False) | np.append(False, again)])

    size = SHORT_PERIOD + 1
    places = np.arange(len(codes))
    twice = collect(places[places + size <= ends], size, size, 2 * size)
    # A longer run that occurs twice is made of short ones that do, so few places are left to look at.
    before = np.append(0, np.cumsum(np.bincount(twice, minlength=len(codes))))
    collect(_made_of(twice, LEAST_WORDS - SHORT_PERIOD, size, before, ends), LEAST_WORDS - SHORT_PERIOD, 1, size)
    longer = 2 * size
    while len(twice):
        twice = collect(_made_of(twice, longer, size, before, ends), longer, longer, 2 * longer)
        longer *= 2
    places, lags = np.concatenate(found, axis=1)
    order = np.lexsort((places, lags))
    return places[order], lags[order]


def _made_of(starts: np.ndarray, longer: int, size: int, before: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Those starts of ``longer`` words in one text of which every run of ``size`` words is counted in ``before``."""
    inside = starts[starts + longer <= ends[starts]]
    runs = longer - size + 1
    return inside[before[inside + runs] - before[inside] == runs]


def reach(codes: np.ndarray, start: int, lag: int, end: int, step: int) -> int:
    """The first place from ``start`` towards ``end`` (exclusive) whose word differs from the one ``lag`` further on."""
    size = 64
    while start != end:
        size = min(size, abs(end - start))
        low = start if step > 0 else start - size + 1
        differ = np.flatnonzero(codes[low : low + size] != codes[low + lag : low + lag + size])
        if len(differ):
            return low + int(differ[0] if step > 0 else differ[-1])
        start += step * size
        size *= 2
    return end


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Each text's stretches (start, length, period), by start and period; ``codes`` are the words as numbers."""
    places, lags = seeds(codes, bounds)
    first = np.append(True, (np.diff(lags) != 0) | (np.diff(places) > 1)) if len(places) else np.zeros(0, bool)
    covered: dict[int, int] = {}
    runs: list[dict[tuple[int, int], int]] = [{} for _ in bounds[1:]]
    texts = np.searchsorted(bounds, places[first], side="right") - 1
    for place, lag, text in zip(places[first].tolist(), lags[first].tolist(), texts.tolist()):
        if place < covered.get(lag, 0):
            continue
        low, high = int(bounds[text]), int(bounds[text + 1])
        end = reach(codes, place, lag, high - lag, 1)
        covered[lag] = end
        start = reach(codes, place - 1, lag, low - 1, -1) + 1
        length = end + lag - start
        if end > place and length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            # The same stretch under a multiple of its period counts once. Lags come in ascending order.
            runs[text].setdefault((start - low, length), lag)
    return [sorted((start, length, period) for (start, length), period in own.items()) for own in runs]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic stretches of every whole text, and the text without their repeats.

    A stretch has a smallest period q (words q apart are equal), at least 24
    words and three periods, and can't be longer at either end. Returns per row
    doc_id, n_words, runs (start, length and period in words, by start and
    period), strongest (the run with most periods; the first one, then the one
    with the shortest period, on ties; null without runs) and collapsed: the
    words joined by one space, without those that lie in some run after its
    first period. A missing or empty text has no words and no runs. Rows with
    repeated or missing ids are treated one by one, other columns are ignored,
    and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, bounds, _ = split_words(*text_bytes(part.column("text")))
            codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            runs = find_runs(codes, bounds)
            change = np.zeros(len(codes) + 1, np.int64)
            for start, own in zip(bounds.tolist(), runs):
                for at, length, period in own:
                    change[start + at + period] += 1
                    change[start + at + length] -= 1
            kept = np.cumsum(change)[:-1] == 0
            ends = np.append(0, np.cumsum(kept))[bounds]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
            strongest = [max(own, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if own else None for own in runs]
            names = ("start", "length", "period")
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array([[dict(zip(names, r)) for r in own] for own in runs], pa.list_(RUN)),
                    pa.array([r and dict(zip(names, r)) for r in strongest], RUN),
                    pc.binary_join(lists, b" ").cast(pa.string()),
                ],
                names=["doc_id", "n_words", "runs", "strongest", "collapsed"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(describe, RUNS)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic stretches, the strongest one, and digests of all of them and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.expr("floor(1000 * strongest.length / strongest.period)").cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
