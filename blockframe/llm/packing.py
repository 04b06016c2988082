"""Pack tokenized documents into as few training sequences as possible."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.llm.common import carries_other_columns, kept_by_worker, numbered, slices, staged, texts
from blockframe.llm.tokens import WordIds

PIECE_COLUMNS = ["piece", "start", "length", "ids_crc32"]


def fullest(counts: dict[int, int], room: int) -> Counter:
    """Lengths, each used at most as often as available, with the largest sum up to ``room``.

    Bit ``s`` of ``sums`` says whether some choice adds up to ``s``."""
    sums, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, many = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            many = min(many, left)
            steps.append((length, many, sums))
            sums = (sums | sums << length * many) & ((2 << room) - 1)
            left -= many
            many *= 2
    best, chosen = sums.bit_length() - 1, Counter()
    for length, many, before in reversed(steps):
        if not before >> best & 1:
            chosen[length] += many
            best -= length * many
    return chosen


def minimum_slack_bins(counts: dict[int, int], size: int) -> list[tuple[Counter, int]]:
    """Bins as (lengths in the bin, how many such bins), filled one kind after another.

    Each bin takes the longest piece left and the fullest combination beside
    it.  The same combination is used for as long as its lengths last, so the
    work depends on the number of distinct lengths, not of pieces."""
    left, bins = dict(counts), []
    while left:
        longest = max(left)
        others = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        held = fullest(others, size - longest) + Counter([longest])
        times = min(left[n] // k for n, k in held.items())
        bins.append((held, times))
        for n, k in held.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return bins


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, text: str = "text") -> DataFrame:
    """One row per piece of at most ``size`` ids, in place of the text.

    A document's ids are those of its whole text and then ``end_id``."""
    kept = [c for c in docs.columns if c != text and c.lower() not in PIECE_COLUMNS]
    body = docs.select(*kept, F.coalesce(text, F.lit("")).alias("_text"))
    numbers = [F.lit(0).cast("int" if c == "piece" else "long").alias(c) for c in PIECE_COLUMNS]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = kept_by_worker(("ids", tokenizer), lambda: WordIds(tokenizer))
        end = end_id.to_bytes(4, "little")
        for batch in slices(batches, "_text"):
            rows, found = [], []
            for row, body in enumerate(texts(batch, "_text")):
                whole = ids.of(body) + end
                for piece, start in enumerate(range(0, len(whole), 4 * size)):
                    part = whole[start:start + 4 * size]
                    rows.append(row)
                    found.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
            taken = batch.select(kept).take(pa.array(rows, pa.int64()))
            made = [pa.array(c, pa.int32() if n == "piece" else pa.int64())
                    for n, c in zip(PIECE_COLUMNS, zip(*found, strict=True), strict=True)]
            yield pa.RecordBatch.from_arrays([*taken.columns, *made], names=[*kept, *PIECE_COLUMNS])

    return body.mapInArrow(cut, docs.select(*kept, *numbers).schema)


@carries_other_columns
def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1,
                   text: str = "text") -> DataFrame:
    """Give each piece of each document a place in a sequence of at most ``size`` tokens.

    Returns the other columns of ``docs`` with ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Only the number of pieces of each
    length, at most ``size`` numbers, is needed to plan the sequences; pieces of
    a length are then numbered and take the places planned for it in order.
    A null or empty text is the end token alone; repeated rows each get a place."""
    pieces = staged(tokenized_pieces(docs, tokenizer, size, end_id, text), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, first_bin, used = [], 0, Counter()
    for held, times in minimum_slack_bins(counts, size):
        offset = 0
        for length, many in held.items():
            places.append((length, used[length], used[length] + many * times, many, first_bin, offset))
            used[length] += many * times
            offset += many * length
        first_bin += times
    # At most a few rows for each kind of bin, and a length runs out with each kind.
    plan = docs.sparkSession.createDataFrame(
        places, "length long, _from long, _to long, _many long, _bin long, _offset long")
    order = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    ranked = numbered(pieces, "length", order, "ranked-pieces")
    at = F.col("row_in_group") - F.col("_from")
    return (ranked.join(F.broadcast(plan), "length")
            .where("row_in_group >= _from and row_in_group < _to")
            .withColumn("sequence_id", F.col("_bin") + F.floor(at / F.col("_many")))
            .withColumn("offset", F.col("_offset") + at % F.col("_many") * F.col("length"))
            .drop("row_in_group", "_from", "_to", "_many", "_bin", "_offset"))
