"""Toxicity scores from a sparse logistic regression over hashed word pairs."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.llm.common import carries_other_columns, slices, texts, word_hashes

BUCKETS = 1 << 20
WORD = re.compile(rb"[a-z\x80-\xff]+")


def features(text: bytes) -> np.ndarray:
    """Buckets of the words, word pairs and pairs with one word between, each once."""
    words = word_hashes(WORD.findall(text.lower()))
    with np.errstate(over="ignore"):
        following = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
        skipping = words[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]
    found = np.concatenate([words, following, skipping])
    return (found >> np.uint64(40)).astype(np.int64) % BUCKETS


def train_ftrl(examples: Iterable[tuple[np.ndarray, int]], epochs: int = 12, alpha: float = 3.0,
               beta: float = 1.0, l1: float = 10.0, l2: float = 0.1) -> np.ndarray:
    """Weights by FTRL-proximal; the last one is the bias.

    Each coordinate has its own rate, which falls with the gradients it has
    seen, and stays zero until their sum exceeds ``l1``."""
    examples = [(np.append(np.unique(x), BUCKETS), y) for x, y in examples]
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, label in examples:
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha * w
            n[at] += error * error
    return weights(slice(None))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                 key: str = "doc_id", most_rows: int = 12_000) -> dict[int, float]:
    """Nonzero weights by bucket, learned from at most ``most_rows`` labelled documents.

    If there are more, those with the smallest key hashes are taken, so the
    choice does not depend on order or partitions.  One task trains on them."""
    chosen = (labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(most_rows))
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias("_text")).join(F.broadcast(chosen), key)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(features(t), y) for batch in batches
                 for t, y in zip(texts(batch, "_text"), batch.column("_label").to_pylist(), strict=True)]
        w = train_ftrl(found)
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], names=["bucket", "weight"])

    # Sorted, as the result of the training depends on the order.
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64(key), key).select("_text", "_label")
    return {r["bucket"]: r["weight"] for r in ordered.mapInArrow(train, "bucket long, weight double").collect()}


@carries_other_columns
def score_toxicity(docs: DataFrame, weights: dict[int, float], text: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is toxic, to the rows of ``docs``.

    Scores depend on the text alone.  Null and empty texts get the score of
    the bias, which is low where few labelled documents are toxic."""
    dense = np.zeros(BUCKETS + 1)
    dense[list(weights)] = list(weights.values())
    sparse = (np.flatnonzero(dense), dense[np.flatnonzero(dense)])
    kept = [c for c in docs.columns if c.lower() != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = np.zeros(BUCKETS + 1)
        w[sparse[0]] = sparse[1]
        for batch in slices(batches, text):
            sums = []
            for body in texts(batch, text):
                found = features(body)
                found = np.unique(found[w[found] != 0])
                sums.append(w[found].sum() + w[BUCKETS])
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(scores, pa.float64())],
                                             names=[*kept, "score"])

    return docs.mapInArrow(score, docs.select(*kept, F.lit(0.0).alias("score")).schema)
