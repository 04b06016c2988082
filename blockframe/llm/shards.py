"""Cut a corpus into shards of nearly equal bytes that never split copies of a text."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.llm.common import carries_other_columns, numbered, staged

# Atoms of the partition: equal texts always fall into the same cell.  The
# number is fixed, so the list of cell sizes stays small at any corpus size
# while a cell holds only a tiny part of a shard.
CELLS = 1 << 16
ROW_OVERHEAD = 16


def cuts_within(starts: list[int], shards: int, capacity: int) -> list[int] | None:
    """Fill shards greedily up to ``capacity``; None if the atoms need more shards.

    ``starts`` holds the running sum of the atom sizes, from 0."""
    cuts = [0]
    for _ in range(shards):
        cuts.append(bisect_right(starts, starts[cuts[-1]] + capacity) - 1)
        if cuts[-1] == len(starts) - 1:
            return cuts
    return None


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """End of each shard over ordered atoms, so that the largest shard is as small as can be.

    The smallest feasible capacity is found by binary search.  Many partitions
    keep to it; of these the one is cut whose shards each take a fair part of
    what is left, so that the last shard is not the only small one."""
    starts = [0, *accumulate(sizes)]
    total, last = starts[-1], len(sizes)
    low = max([-(-total // shards), *sizes])
    high = low + max(sizes, default=0)
    while low < high:
        middle = (low + high) // 2
        if cuts_within(starts, shards, middle):
            high = middle
        else:
            low = middle + 1
    # Earliest end of each shard from which the others still hold the rest.
    least = [last]
    for _ in range(shards - 1):
        least.append(bisect_left(starts, starts[least[-1]] - low))
    ends, at = [], 0
    for k in range(shards):
        fair = starts[at] + (total - starts[at]) / (shards - k)
        end = bisect_left(starts, fair)
        if end > at + 1 and fair - starts[end - 1] < starts[min(end, last)] - fair:
            end -= 1
        most = bisect_right(starts, starts[at] + low) - 1
        at = min(max(end, least[shards - 1 - k]), most)
        ends.append(at)
    return ends


@carries_other_columns
def shard_by_bytes(docs: DataFrame, shards: int = 40, text: str = "text") -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot`` to the rows of ``docs``, without the text.

    ``size`` is the text's UTF-8 bytes plus 16; ``slot`` numbers the rows of a
    shard from 0.  Equal texts share a shard (a null text counts as empty), so
    a group of copies larger than a fair shard fills one alone.  Rows repeated
    in ``docs`` each get a slot; an empty table gives no rows."""
    body = F.coalesce(F.col(text), F.lit(""))
    own = {"size", "text_crc32", "cell", "shard", "slot", "row_in_group"}
    kept = [c for c in docs.columns if c != text and c.lower() not in own]
    rows = staged(docs.select(
        *kept, (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.pmod(F.xxhash64(body), F.lit(CELLS)).cast("int").alias("cell")), "shard-rows")
    sizes = {r["cell"]: r["bytes"]
             for r in rows.groupBy("cell").agg(F.sum("size").alias("bytes")).collect()}
    fair = sum(sizes.values()) / shards
    # Cells over a fair share come first and get shards of their own.
    cells = sorted(sizes, key=lambda c: (sizes[c] <= fair, c))
    ends = minimax_cuts([sizes[c] for c in cells], shards)
    placed = [(cell, bisect_right(ends, i)) for i, cell in enumerate(cells)]
    shard_of = docs.sparkSession.createDataFrame(placed, "cell int, shard int")
    rows = rows.join(F.broadcast(shard_of), "cell")
    order = ["cell", "text_crc32", "size", *[c for c in kept if c == "doc_id"]]
    return (numbered(rows, "shard", order, "shard-slots")
            .withColumnRenamed("row_in_group", "slot").drop("cell"))
