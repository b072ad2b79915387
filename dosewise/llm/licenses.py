"""Find license notices in documents with MinHash bands, then verify them exactly.

A notice is looked for in overlapping windows of about its own length. Each
band is the smallest shingle hash of a window under one permutation. A window
that holds at least three quarters of a notice shares one of the bands with it
almost surely; how many of the notice's shingles the window really holds then
decides. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.llm.contamination import words_of
from dosewise.llm.stored import stored

PERCENT = 75
#: With J >= 0.4 between a notice and its window, 16 bands miss fewer than 3 in 10,000.
BANDS = 16

SHINGLE_WORDS = 5

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."

#: Common notices and file headers by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("GPL-2.0", "This program is free software; " + _GNU.format("General Public License", "2")),
    ("GPL-3.0", "This program is free software: " + _GNU.format("General Public License", "3")),
    ("LGPL-2.1", "This library is free software; " + _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "This program is free software: " + _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", "This program is free software: " + _GNU.format("Affero General Public License", "3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]


def shingles(size: int) -> Column:
    """Hashes of all runs of ``size`` words in the column ``words``."""
    # A one-element transform binds the words once for the lambda inside.
    further = "".join(f", words[i + {k}]" for k in range(1, size))
    runs = f"transform(slice(words, 1, greatest(size(words) - {size - 1}, 0)), (w, i) -> xxhash64(w{further}))"
    return F.expr(f"transform(array(words), words -> {runs})[0]")


def with_bands(notices: DataFrame) -> DataFrame:
    """Each notice's shingles, window, step between windows, and smallest shingle in each band.

    A notice of fewer than five words is one shingle of its own length, which
    ``short`` gives; it is 0 for others.
    """
    known = notices.withColumn("words", words_of(F.col("text")))
    own = F.when(F.size("words") >= SHINGLE_WORDS, shingles(SHINGLE_WORDS))
    for size in range(1, SHINGLE_WORDS):
        own = own.when(F.size("words") == size, shingles(size))
    known = known.withColumn("shingles", own).withColumn("short", F.when(F.size("words") < SHINGLE_WORDS, F.size("words")).otherwise(0))
    known = known.where(F.size("shingles") > 0).withColumn("number", F.xxhash64("license", "text"))
    step = F.floor(F.size("shingles") / 4).cast("int") + 1
    known = known.select("number", "license", "short", "shingles", step.alias("step"), (F.size("shingles") + step - 1).alias("window"))
    banded = known.withColumn("seed", F.explode(F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda k: F.xxhash64(k))))
    return banded.withColumn("smallest", F.expr("array_min(transform(shingles, x -> x ^ seed)) ^ seed"))


def license_matches(docs: DataFrame, notices: DataFrame | list[tuple[str, str]] | None = None, percent: int = PERCENT) -> DataFrame:
    """Notices in the whole texts of ``docs``: doc_id, license, n_places, percent_found.

    ``notices`` are rows (license, text), such as a table of full license
    texts; without them the common ones are looked for.
    A row per document and license that occurs; percent_found is the largest
    share of a notice's five-word shingles in one window, n_places the number
    of separate places. Notices of fewer than five words must occur as a whole.
    Missing and empty texts give no rows, nor do notices without words. Repeated rows of a document count once;
    columns besides doc_id and text are ignored.
    """
    spark = docs.sparkSession
    if not isinstance(notices, DataFrame):
        notices = spark.createDataFrame(notices or NOTICES, "license string, text string")
    banded = stored(with_bands(notices), "notices")
    smallest = F.array(*(F.lit(r[0]) for r in banded.select("smallest").distinct().collect())).cast("array<bigint>")
    lengths = sorted(r[0] for r in banded.where("short > 0").select("short").distinct().collect())
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), words_of(F.col("text")).alias("words"))
    hashed = texts.select("doc_id", shingles(SHINGLE_WORDS).alias("hashes"), *(shingles(n).alias(f"short{n}") for n in lengths))
    # Only a window that holds a notice's smallest shingle can share the band.
    def places(hashes: str) -> Column:
        placed = F.filter(F.transform(hashes, lambda h, i: F.struct(i.alias("i"), h.alias("h"))), lambda x: F.array_contains(smallest, x["h"]))
        return F.when(F.arrays_overlap(hashes, smallest), placed).otherwise(F.array().cast("array<struct<i:int,h:bigint>>"))

    holding = F.concat(*(places(c) for c in ("hashes", *(f"short{n}" for n in lengths))))
    found = hashed.select("doc_id", "hashes", F.explode(holding).alias("at")).join(F.broadcast(banded), F.col("at.h") == F.col("smallest"))
    first = F.greatest(F.ceil((F.col("at.i") - F.col("window") + 1) / F.col("step")), F.lit(0))
    starts = F.transform(F.sequence(first, F.floor(F.col("at.i") / F.col("step"))), lambda k: (k * F.col("step")).cast("int"))
    windows = found.withColumn("start", F.explode(starts)).withColumn("held", F.expr("if(short > 0, array(at.h), slice(hashes, start + 1, window))"))
    same_band = windows.where(F.expr("array_min(transform(held, x -> x ^ seed)) ^ seed = smallest"))
    share = 100 * F.size(F.array_intersect("held", "shingles")) / F.size(F.array_distinct("shingles"))
    verified = same_band.withColumn("share", share).where(F.col("share") >= percent)
    # Notices much like each other match in one place; the one with most shingles there is meant. Short ones may stand in others.
    spots = verified.select("doc_id", F.struct("license", "share", "start", (F.col("start") + F.greatest("window", "short")).alias("end"), "short").alias("spot")).distinct()
    spots = spots.groupBy("doc_id").agg(F.collect_list("spot").alias("spots"))
    better = "exists(spots, y -> y.short = 0 and y.share > x.share and y.start < x.end and x.start < y.end)"
    meant = spots.select("doc_id", F.explode(F.expr(f"filter(spots, x -> not {better})")).alias("spot"))
    # Windows that overlap see the same notice.
    before = Window.partitionBy("doc_id", "spot.license").orderBy("spot.start", "spot.end").rowsBetween(Window.unboundedPreceding, -1)
    new = (F.col("spot.start") >= F.coalesce(F.max("spot.end").over(before), F.lit(0))).cast("int")
    return meant.withColumn("new", new).groupBy("doc_id", "spot.license").agg(F.sum("new").alias("n_places"), F.max("spot.share").alias("percent_found"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"))
