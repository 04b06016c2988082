"""The corpus jobs applied to the whole tables of a corpus folder.

A folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).  Tokenizer files are read
from the folder named by TOKENIZER_DIR unless another one is given."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.llm.common import table
from blockframe.llm.decontaminate import benchmark_overlap
from blockframe.llm.licenses import scan_licenses
from blockframe.llm.packing import pack_documents
from blockframe.llm.quality import judge_quality
from blockframe.llm.ranking import rank_documents
from blockframe.llm.repeats import remove_repeats
from blockframe.llm.shards import shard_by_bytes
from blockframe.llm.similar import similar_groups
from blockframe.llm.subwords import decode_ids, encode_texts
from blockframe.llm.tokens import count_tokens
from blockframe.llm.toxicity import fit_toxicity, score_toxicity
from blockframe.llm.warc import read_archives, write_pages

MAX_TOKENS = 4096
TOXIC = 0.7


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, root: str, *more: str) -> DataFrame:
    return table(spark, root, "documents").select("doc_id", "text", *more)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 40 shards of nearly equal bytes."""
    return shard_by_bytes(_documents(spark, root), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of each document and whether it is kept."""
    return judge_quality(_documents(spark, root, "lang")).drop("lang")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return similar_groups(_documents(spark, root), length=3, similarity=0.9)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 20-word passages that stand earlier."""
    return remove_repeats(_documents(spark, root), window=20).drop("text")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Places of all document pieces in sequences of 4096 tokens."""
    return pack_documents(_documents(spark, root), tokenizer_file("word_bpe_49k.json", tokenizers), MAX_TOKENS)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    return scan_licenses(_documents(spark, root))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document."""
    counts = count_tokens(_documents(spark, root), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = benchmark_overlap(_documents(spark, root), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; a third of the labels is held out by document number."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _documents(spark, root)
    weights = fit_toxicity(docs, table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Records read back from the archives that all pages were written to."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return read_archives(write_pages(pages), payloads=False).drop("payload", "url")


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's ids and of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    decoded = decode_ids(encode_texts(_documents(spark, root), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(_documents(spark, root), table(spark, root, "benchmark").select("item_id", "text"))
