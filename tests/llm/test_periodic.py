"""Periodic stretches against a plain search, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from dosewise.llm import periodic

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_period(words):
    """By the borders of all prefixes."""
    border = [0] * len(words)
    for i in range(1, len(words)):
        k = border[i - 1]
        while k and words[i] != words[k]:
            k = border[k - 1]
        border[i] = k + (words[i] == words[k])
    return len(words) - border[-1]


def plain_runs(words):
    """Every maximal stretch for every period, kept if the period is its smallest."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(24, 3 * period) and smallest_period(words[start : start + length]) == period:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found)


def made_texts():
    rnd = random.Random(3)
    texts = []
    for _ in range(300):
        letters = [f"w{k}" for k in range(rnd.choice([1, 2, 3, 50]))]
        words = []
        while len(words) < rnd.choice([10, 60, 300]):
            base = [rnd.choice(letters) for _ in range(rnd.choice([1, 2, 5, 8, 9, 17, 18, 40]))]
            if rnd.random() < 0.3 and len(base) > 4:
                base += base[: len(base) // 2] + base  # the period holds repeats of its own
            words += (base * 9)[: int(len(base) * rnd.choice([0.5, 1, 2.9, 3, 3.2, 6]))]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_a_plain_search():
    for text in made_texts():
        words = text.split()
        codes = np.unique(words, return_inverse=True)[1]
        assert periodic.find_runs(codes, np.array([0, len(codes)]))[0] == plain_runs(words), text


def test_columns_of_whole_texts(spark):
    texts = [*made_texts()[:60], None, "", " \n", "é\x0b中 " * 30, "a b " * 40_000, " ".join(map(str, range(30_000)))]
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(3, texts[3], "x", 1), (None, "a " * 24, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words long").repartition(3)
    found = {r.doc_id: r for r in periodic.periodic_runs(docs).collect()}
    report = periodic.run_report(docs).collect()
    assert len(report) == len(rows) and found[None].runs[0].length == 24
    for r in report:
        words = SPACED.findall(("a " * 24 if r.doc_id is None else texts[r.doc_id]) or "")
        runs = plain_runs(words) if len(words) < 2000 else [(0, 80_000, 2)] if words[0] == "a" else []
        assert found[r.doc_id].n_words == len(words) and r.n_runs == len(runs)
        repeats = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in repeats)
        assert found[r.doc_id].collapsed == kept and r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2])) if runs else (None,) * 3
        assert (r.start, r.length, r.period) == best
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert periodic.run_report(docs.limit(0)).count() == 0
