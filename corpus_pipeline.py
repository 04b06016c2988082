"""Prepare a document table for training: filter, remove duplicates, decontaminate, pack.

``STAGES`` lists the steps in order.  Each takes (spark, docs, root), with ``root``
the folder of the labels and the benchmark, and returns the documents it keeps;
the last returns the places of all pieces in training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.llm.common import staged, table
from blockframe.llm.decontaminate import benchmark_overlap
from blockframe.llm.packing import pack_documents
from blockframe.llm.queries import tokenizer_file
from blockframe.llm.repeats import remove_repeats
from blockframe.llm.similar import similar_groups
from blockframe.llm.toxicity import fit_toxicity, score_toxicity

TOXIC = 0.5
PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are more likely harmless than toxic."""
    weights = fit_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))
    return score_toxicity(docs, weights).where(F.col("score") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar ones.

    Unlike texts under one doc_id are documents of their own."""
    version = ["doc_id", "text_hash"]
    copies = docs.withColumn("text_hash", F.xxhash64("text"))
    groups = staged(similar_groups(copies.select(F.struct(*version).alias("version"), "text"), key="version"), "similar-groups")
    others = groups.where(~F.col("version").eqNullSafe(F.col("component_id"))).select("version.*").distinct()
    kept = copies.join(others, version, "left_anti")
    # Rows may repeat a document; only those few need to be brought together.
    repeated = staged(groups.groupBy("version").count().where("count > 1").select("version.*"), "repeated-documents")
    once = kept.join(repeated, version, "left_anti")
    again = kept.join(repeated, version, "left_semi").dropDuplicates(version)
    return once.unionByName(again).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that stand earlier; documents with nothing left go."""
    left = remove_repeats(docs, PASSAGE_WORDS).where("n_words = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                               .cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents of which benchmark passages make up less than a twentieth."""
    copy = F.xxhash64("text").alias("text_hash")
    found = benchmark_overlap(docs.select(copy, "text"), table(spark, root, "benchmark"))
    hit = staged(found.where("contaminated").select("text_hash").distinct(), "contaminated-texts")
    return docs.select("*", copy).join(hit, "text_hash", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every piece of every document its place in a sequence of 4096 tokens."""
    return pack_documents(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents of ``root``; each starts from the written result of the one before."""
    docs = table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, root), f"pipeline-{number}")
    return docs
