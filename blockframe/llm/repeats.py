"""Remove passages that stand earlier in the corpus, found with difference-cover anchors."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockframe.llm.common import carries_other_columns, gram_hashes, slices, staged, texts, word_hashes

# Positions modulo a period such that any two alignments meet: for all i and j
# some shift below the period takes both i and j to a position of the cover.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}
LEAST_ANCHOR = 8    # words of an anchor; shorter ones would be found everywhere
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
OTHER_FACTOR = 0xC2B2AE3D27D4EB4F


def cover_for(window: int) -> tuple[int, np.ndarray]:
    """Period, and for each position modulo the period whether an anchor starts there."""
    fitting = [p for p in COVERS if window - p + 1 >= LEAST_ANCHOR]
    if not fitting:
        raise ValueError(f"windows need {min(COVERS) + LEAST_ANCHOR - 1} words or more")
    return max(fitting), np.isin(np.arange(max(fitting)), COVERS[max(fitting)])


def row_key(key: str, text: str) -> Column:
    """Number of a document; rows that repeat both id and text count as one document."""
    return F.xxhash64(key, text)


def _first_of_each(*values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place whether it holds its value first, and whether the value occurs again."""
    joined = values[0] if len(values) == 1 else np.rec.fromarrays(values)
    _, first, back, count = np.unique(joined, return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(joined), bool)
    leads[first] = True
    return leads, count[back.reshape(-1)] > 1


def _repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``_key`` and the starts ``_at`` of anchors that occur twice or more.

    Each task compares its own documents first and sends on one anchor of each
    kind, so an anchor that a third of all documents hold stays a small group."""
    period, starts = cover_for(window)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            grams, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for body in texts(batch, "_text"):
                found = gram_hashes(word_hashes(body.split()), window - period + 1)
                at.append(np.flatnonzero(np.resize(starts, len(found))))
                grams.append(found[at[-1]])
            keys = np.repeat(batch.column("_key").to_numpy(), [len(x) for x in at[1:]])
            gram, place = np.concatenate(grams).view(np.int64), np.concatenate(at)
            leads, again = _first_of_each(gram)
            # The others are known to repeat; a number of their own spreads them out.
            gram = np.where(leads, gram, keys ^ (place * 0x5851F42D4C957F2D))
            yield pa.RecordBatch.from_pydict({"gram": gram, "_key": keys, "_at": place.astype(np.int32), "again": again})

    rows = docs.select("_key", "_text").mapInArrow(anchors, "gram long, _key long, _at int, again boolean")
    return (rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram")))
            .where("again or n > 1").groupBy("_key").agg(F.collect_set("_at").alias("_at")))


def _later_windows(docs: DataFrame, key: str, window: int) -> DataFrame:
    """Starts of windows whose words also stand earlier, for documents with repeated anchors."""
    period, _ = cover_for(window)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            order = (batch.select([key, "_key"]).to_pandas().drop_duplicates()
                     .sort_values([key, "_key"], na_position="first").index)
            batch = batch.take(pa.array(order))
            ones, twos, at = ([np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)])
            for body, anchors in zip(texts(batch, "_text"), batch.column("_at"), strict=True):
                words = word_hashes(body.split())
                near = np.asarray(anchors.values)[:, None] - np.arange(period)
                at.append(np.unique(near[(near >= 0) & (near <= len(words) - window)]))
                ones.append(gram_hashes(words, window)[at[-1]])
                twos.append(gram_hashes(words, window, OTHER_FACTOR)[at[-1]])
            counts = [len(x) for x in at[1:]]
            one, two = np.concatenate(ones).view(np.int64), np.concatenate(twos).view(np.int64)
            place, row = np.concatenate(at), np.repeat(np.arange(batch.num_rows), counts)
            leads, _ = _first_of_each(one, two)
            keys = batch.column("_key").to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(leads, one, keys ^ (place * 0x5851F42D4C957F2D))), pa.array(two),
                 batch.column(key).take(pa.array(row)), pa.array(keys), pa.array(place.astype(np.int32)),
                 pa.array(~leads)], names=["one", "two", key, "_key", "_start", "later"])

    kind = dict(docs.dtypes)[key]
    rows = docs.select(key, "_key", "_text", "_at").mapInArrow(
        windows, f"one long, two long, `{key}` {kind}, _key long, _start int, later boolean")
    # Rows of one document in different tasks tie, so none is later than the other.
    earliest = F.rank().over(Window.partitionBy("one", "two").orderBy(key, "_key", "_start"))
    return (rows.withColumn("n", earliest).where("later or n > 1")
            .groupBy("_key").agg(F.collect_set("_start").alias("_starts")))


def without_words(text: bytes, gone: np.ndarray) -> bytes:
    """A text without some of its words and the white space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    parts, at = [], 0
    for first, end in zip(edges[::2], edges[1::2], strict=True):
        parts.append(text[at:starts[first]])
        at = starts[end]
    return b"".join([*parts, text[at:]])


@carries_other_columns
def remove_repeats(docs: DataFrame, window: int = 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cut out each word that lies in ``window`` words which also start earlier.

    Earlier means in a document with a smaller ``key``, or before in the same one.  All windows
    are judged on the texts as given.  Returns the columns of ``docs`` with the text that is left,
    ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of the kept words joined by one space.
    Any repeated window holds an anchor at the same place in each copy; the windows around repeated
    anchors are then compared in full, by 128-bit hashes.  Null texts stay null and have no words;
    rows that repeat both id and text are treated as one document."""
    made = ["n_words", "n_removed", "kept_sha256"]
    kept = [c for c in docs.columns if c.lower() not in made]
    keyed = docs.select(*kept, row_key(key, text).alias("_key"), F.col(text).alias("_text"))
    anchors = staged(_repeated_anchors(keyed, window), "repeated-anchors")
    later = staged(_later_windows(keyed.join(anchors, "_key"), key, window), "later-windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            left, counts = [], []
            given = batch.column(text).cast(pa.binary()).to_pylist()
            for body, starts in zip(given, batch.column("_starts"), strict=True):
                words = (body or b"").split()
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = np.asarray(starts.values)
                    edges[at] += 1
                    edges[at + window] -= 1
                    gone = np.cumsum(edges[:-1]) > 0
                    body, n = without_words(body, gone), len(words)
                    words = [w for w, g in zip(words, gone, strict=True) if not g]
                    counts.append((n, n - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
                else:
                    counts.append((len(words), 0, hashlib.sha256(b" ".join(words)).hexdigest()))
                left.append(body)
            total, removed, digest = zip(*counts, strict=True)
            columns = [pa.array(left, pa.binary()).cast(pa.string()) if c == text else batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(digest)], names=[*kept, *made])

    zero = F.lit(0).cast("long")
    schema = docs.select(*kept, zero.alias("n_words"), zero.alias("n_removed"), F.lit("").alias("kept_sha256")).schema
    return keyed.drop("_text").join(later, "_key", "left").drop("_key").mapInArrow(cut, schema)
