"""Text operators against plain Python versions, on small made-up rows with odd cases."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dosewise.llm import contamination, language_model, licenses, packing, quality, records, repeats, similar, token_counts, tokens, warc

DOCS = "doc_id long, text string, word string, item string, n long"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies with changes, shared passages, repeats, odd characters, empty and missing ones."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    bases = [[rnd.choice(words) for _ in range(rnd.choice([3, 6, 12, 40, 200]))] for _ in range(30)]
    rows = []
    for i in range(400):
        own = list(rnd.choice(bases[:12]))
        for _ in range(rnd.randrange(0, 2 + len(own) // 12)):
            own[rnd.randrange(len(own))] = rnd.choice(words)
        if rnd.random() < 0.3:
            own += rnd.choice(bases[20:])
        rows.append((i, " ".join(own)))
    odd = [None, "", " \n\n", "a b c a b c\x0bd\x0ca b", "a\na\n\n a\na", "x " * 9000, "|<>| é \U0001f600 #\r\n#", "<|endoftext|> it's 中文　汉\n b"]
    return rows + [(1000 + k, t) for k, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Further columns have names that the operators use themselves.
    return spark.createDataFrame([(d, t, "x", "y", 1) for d, t in texts], DOCS).repartition(3)


def test_chunked_encoding_equals_the_tokenizer():
    from tokenizers import Tokenizer

    rnd = random.Random(1)
    made = ["".join(rnd.choice(" \n\t'aZé1. 　中<|>s0") for _ in range(rnd.randrange(1, 30))) for _ in range(3000)]
    made += ["", None, "a  b", "x.\nY z", "<|endoftext|> x y<|endoftext|>", "a\r\n b", "Σας ΣΑΣ İx"]
    for name, separator in (("word_bpe_49k.json", " 0 "), ("byte_bpe_50k.json", "\n")):
        path = tokens.tokenizer_path(name)
        whole = Tokenizer.from_file(path)
        ids, bounds = tokens.ChunkEncoder(path, separator).encode(pa.array(made, pa.string()))
        for k, text in enumerate(made):
            assert ids[bounds[k] : bounds[k + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


def encoded(texts, name, end):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokens.tokenizer_path(name))
    return {d: [*whole.encode(t or "", add_special_tokens=False).ids, end] for d, t in texts}


def test_packing_places_every_token_once(docs, texts):
    want = encoded(texts, "byte_bpe_50k.json", 1)
    rows = packing.pack_documents(docs, tokens.tokenizer_path("byte_bpe_50k.json"), length=256, most_open=8).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {d: list(itertools.chain(*(ids for _, ids in sorted(p)))) for d, p in pieces.items()} == want
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [0, *itertools.accumulate(n for _, n in sorted(parts))][:-1]
    total = sum(map(len, want.values()))
    assert len(sequences) == -(-total // 256)


def test_records_round_trip_and_order(docs, texts, tmp_path):
    want = encoded(texts, "word_bpe_49k.json", 2)
    folder = f"file://{tmp_path}/records"
    index = records.write_records(docs, folder, tokens.tokenizer_path("word_bpe_49k.json"), " 0 ")
    rows = {r.doc_id: r for r in records.read_records(index.orderBy(F.rand(1)), folder).collect()}
    start = 0
    for d, ids in sorted(want.items()):
        assert (rows[d].start, rows[d].ids) == (start, ids)
        start += len(ids)


def test_damaged_record_is_refused():
    record = bytearray(records.frame(7, np.arange(5, dtype=np.uint32), 2))
    assert records.unframe(bytes(record))[1].tolist() == [0, 1, 2, 3, 4]
    record[20] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        records.unframe(bytes(record))


def test_similar_documents_equal_all_pairs(docs, texts):
    sets = {}
    for d, t in texts:
        w = SPACED.findall(lower(t))
        sets[d] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    leader = {d: d for d in sets}

    def find(x):
        while leader[x] != x:
            x = leader[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            leader[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs).collect()}
    assert got == {d: (len(s), find(d)) for d, s in sets.items()}


def test_repeats_keep_the_first_passage(spark):
    passage = "Alpha beta gamma delta epsilon. Zeta eta theta iota kappa lambda mu. Nu xi omicron pi rho sigma."
    rows = [(1, f"One two three. {passage} Four five."), (2, f"head {passage}\nOwn words here."), (3, None), (4, ""), (5, "x. y. x. y.")]
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text is None and got[5].text == "x. y. x. y."
    assert got[2].text == "head Alpha beta gamma delta epsilon. Own words here." and got[2].n_removed == 2


def test_repeats_that_begin_and_end_within_sentences(spark):
    # Made-up words; each copy stands within other sentences, or in one without any full stop.
    rnd = random.Random(3)

    def made(n, stops=0.0):
        return [f"v{rnd.randrange(10**6)}" + "." * (rnd.random() < stops) for _ in range(n)]

    passages = [made(50 + k % 30, stops=(0, 0.05, 0.2)[k % 3]) for k in range(60)]
    rows, own = [], {}
    for d in range(180):
        before, after = made(rnd.randrange(1, 40)), made(rnd.randrange(1, 40))
        rows.append((d, " ".join([*before, *passages[d % 60], *after])))
        own[d] = before, after
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    for d, text in rows:
        if d < 60:
            assert (got[d].text, got[d].n_removed) == (text, 0)
            continue
        left, (before, after) = got[d].text.split(), own[d]
        assert left[: len(before)] == before and left[-len(after) :] == after
        assert len(left) - len(before) - len(after) <= 30 and got[d].n_removed > 0


def test_contamination_equals_a_scan_of_all_windows(spark, docs, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, texts[3][1]), (2, texts[9][1][:60]), (10, "w1 w2"), (11, None), (12, "..."), (12, texts[20][1])]
    windows = collections.defaultdict(set)
    for i, t in items:
        w = word.findall(lower(t))
        size = min(10, len(w))
        for s in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[s : s + size])].add(str(i))
    got = {r.doc_id: r for r in contamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for d, t in texts:
        w, hit, ids = word.findall(lower(t)), set(), set()
        for size in {len(x) for x in windows}:
            for s in range(len(w) - size + 1):
                if found := windows.get(tuple(w[s : s + size])):
                    hit |= set(range(s, s + size))
                    ids |= found
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert tuple(got[d])[:6] == (d, len(w), len(hit), len(ids), digest, bool(hit))


def test_proximity_finds_shuffled_words(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, "x one three two four six five seven nine eight ten y"), (2, "one two far away"), (3, item)]
    words = contamination.item_words(spark.createDataFrame([(1, item)], "item_id long, text string"))
    index = contamination.build_index(spark.createDataFrame(rows, "doc_id long, text string"), words)
    assert {r.doc_id for r in contamination.proximity_matches(index, words, slack=2).collect()} == {1, 3}


def test_text_statistics_equal_plain_counts(docs, texts):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.text_statistics(docs).collect()}
    for d, t in texts:
        t = t or ""
        w = SPACED.findall(t)
        seen = collections.Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        covered = {j for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in t.split("\n") if SPACED.search(x)]
        assert got[d] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))


def test_learned_rules_hold_on_other_documents(spark):
    def made(first, rnd):
        for i in range(first, first + 600):
            bad = rnd.random() < 0.3
            text = " ".join(f"word{rnd.randrange(9999)}" + ("$%" if bad and rnd.random() < 0.8 else "") for _ in range(80))
            yield i, text, int(not bad)

    rows = list(made(0, random.Random(1)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality.learn_rules(quality.text_statistics(table), table.select("doc_id", "quality"))
    fresh = spark.createDataFrame(list(made(5000, random.Random(2))), "doc_id long, text string, quality int")
    verdicts = quality.text_statistics(fresh).withColumn("bad", quality.rejected_by(rules)).join(fresh, "doc_id")
    assert verdicts.where("bad = (quality = 0)").count() >= 590


def test_language_model_counts_and_held_out_score(spark, docs, texts):
    got = {r.doc_id: r for r in language_model.score_texts(docs, order=3).collect()}
    words = {d: [*SPACED.findall(lower(t)), None] for d, t in texts}
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in words}
    counts = collections.Counter(w for d, own in words.items() if not held[d] for w in own)
    total = sum(counts.values())
    for d, own in words.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert tuple(got[d])[1:5] == (held[d], len(own), sum(counts[w] > 0 for w in own), total)
        assert got[d].base_score == pytest.approx(base)
    assert sum(r.score for r in got.values() if r.held_out) > sum(r.base_score for r in got.values() if r.held_out)


def plain_scores(words, held, order):
    """Each text's log10 probability with every count of the training texts; a text's end is None."""
    after = collections.defaultdict(collections.Counter)
    padded = {d: [None] * (order - 1) + own for d, own in words.items()}
    for d, own in padded.items():
        for i in range(order - 1, len(own) if not held[d] else 0):
            for size in range(order):
                after[tuple(own[i - size : i])][own[i]] += 1
    counts = after[()]
    total, (once, twice) = sum(counts.values()), (sum(n == k for n in counts.values()) for k in (1, 2))
    discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.05
    scores = {}
    for d, own in padded.items():
        scores[d] = 0.0
        for i in range(order - 1, len(own)):
            chance = (counts[own[i]] - discount if own[i] in counts else discount * len(counts)) / total
            for size in range(1, order):
                if found := after.get(tuple(own[i - size : i])):
                    chance = (max(found[own[i]] - 0.75, 0) + 0.75 * len(found) * chance) / sum(found.values())
            scores[d] += np.log10(chance)
    return scores


def test_language_model_uses_successors_of_every_count(docs, texts):
    words = {d: [*SPACED.findall(lower(t)), None] for d, t in texts}
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in words}
    want = plain_scores(words, held, order=2)
    for r in language_model.score_texts(docs, order=2).collect():
        assert r.score == pytest.approx(want[r.doc_id], abs=3e-4 * r.n_tokens)


def test_language_model_uses_two_words_of_context(docs, texts):
    words = {d: [*SPACED.findall(lower(t)), None] for d, t in texts}
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in words}
    want = plain_scores(words, held, order=3)
    for r in language_model.score_texts(docs).collect():
        assert r.score == pytest.approx(want[r.doc_id], abs=5e-4 * r.n_tokens)


def test_token_counts_equal_the_unigram_tokenizer(texts):
    from tokenizers.models import Unigram

    pieces = token_counts.read_pieces(tokens.tokenizer_path("piece_bpe_32k.model"))
    whole = Unigram(vocab=[("<unk>", 0.0), *((f"<0x{i:02X}>", -5e9) for i in range(256)), *pieces.items()], unk_id=0, byte_fallback=True)
    made = [t for _, t in texts if not t or "<" not in t] + ["  two  spaces ", "é中😀\t\n"]
    want = [len(whole.tokenize("▁" + t.replace(" ", "▁"))) if t else 0 for t in made]
    assert token_counts.PieceCounter(pieces).count_column(pa.array(made, pa.string())).tolist() == want


def test_token_counts_equal_the_byte_pair_tokenizer(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = tokens.tokenizer_path("piece_bpe_32k.model")
    made = [t for _, t in texts] + ["  two  spaces ", "é中😀\t\n ﬁ½", "a" * 99, "=" * 70 + " " * 40 + "y", "<s> </s> <0x0A>", "▁▁x", "\x00a", "unfriendliness, don't re-tokenize\r\n"]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    whole = SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(rows, path, merges=True).collect()}
    assert got == {k: len(whole.encode(t or "")) for k, t in enumerate(made)}


def test_license_notices(spark):
    rows = [(1, "Some words before. Licensed under the Apache License, Version 2.0. And more words."), (2, "no notice here at all, none"), (3, None),
            (4, "This work is licensed under the GNU General Public License, version 3.\n" * 2)]
    got = licenses.license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "Apache-2.0"), (4, "GPL-3.0")}


def test_short_license_notices(spark):
    rows = [(1, "Made by us. All rights reserved. Call us.\nALL RIGHTS RESERVED"), (2, "all rights reserved"), (3, "All rights are reserved."), (4, "reserved"),
            (5, "All rights reserved. Licensed under the Apache License, Version 2.0.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.license, r.n_places) for r in licenses.license_matches(docs).collect()}
    reserved = "LicenseRef-All-Rights-Reserved"
    assert got == {(1, reserved, 2), (2, reserved, 1), (5, reserved, 1), (5, "Apache-2.0", 1)}


def test_license_file_headers_and_own_table(spark):
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that"
    rows = [(1, gnu.format(3)), (2, "import x\n" + gnu.format(2)), (3, isc), (4, "One may use this on Sundays only, and never in the rain.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.license_matches(docs).collect()} == {(1, "GPL-3.0"), (2, "GPL-2.0"), (3, "ISC")}
    own = spark.createDataFrame([("Sunday", rows[3][1])], "license string, text string")
    assert {(r.doc_id, r.license) for r in licenses.license_matches(docs, own).collect()} == {(4, "Sunday")}


def test_web_records_refer_to_their_response(spark):
    page = '<html><head><title>A &amp; b</title><script>var x="<p>";</script></head><body><p>One <b>two</b></p><a href="/x">link</a></body></html>'
    rows = [("<urn:uuid:1>", "http://a.example/", None, "Content-Type: text/html", page), ("<urn:uuid:2>", None, None, None, None), (None, "u", None, None, page)]
    responses = spark.createDataFrame(rows, "record_id string, uri string, date string, http_headers string, payload string")
    got = warc.derived_records(responses).collect()
    assert len(got) == 4
    meta, text = (next(r for r in got if r.refers_to == "<urn:uuid:1>" and r.type == t) for t in ("metadata", "conversion"))
    assert text.content == "One two\nlink" and '"/x"' in meta.content and '"A & b"' in meta.content
    assert meta.concurrent_to == text.record_id and text.source_digest == warc.digest(page.encode())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert packing.pack_documents(none, tokens.tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert similar.similar_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert contamination.contamination(none, items).count() == 0
    assert quality.judge(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    assert language_model.score_texts(none).count() == 0
    assert licenses.license_matches(none).count() == 0
    assert token_counts.token_counts(none, tokens.tokenizer_path("piece_bpe_32k.model")).count() == 0
