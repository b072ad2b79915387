"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that it keeps itself, with the same columns; the last returns sequences. Texts
that a stage shortens keep their n_chars in step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.contamination import contamination
from dosewise.llm.packing import pack_documents
from dosewise.llm.quality import judge
from dosewise.llm.repeats import remove_repeats
from dosewise.llm.similar import similar_documents
from dosewise.llm.stored import stored
from dosewise.llm.tokens import tokenizer_path


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The documents whose doc_id isn't among ``ids``."""
    return docs.join(stored(ids.select("doc_id").distinct(), name), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the base rules or the learned rules reject."""
    verdicts = judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, verdicts.where("not kept"), "rejected")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return _without(docs, similar_documents(docs).where("component_id <> doc_id"), "near-copies")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur in an earlier document; drop documents of which nothing is left."""
    left = remove_repeats(docs).where("text <> '' or n_removed = 0")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", length).select(*docs.columns)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"), "contaminated")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 2,048 tokens, a row for each piece of a document."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", keep_clean_of_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
