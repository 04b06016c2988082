"""Find benchmark passages in documents with winnowed fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe.llm.common import carries_other_columns, let, letter_words, staged

WINDOW = 13   # words of a passage that count as a hit
GRAM = 6      # words of a fingerprint
_GRAMS = WINDOW - GRAM + 1
assert GRAM == 6 and _GRAMS == 8, "the steps below build six-word hashes and minima of eight"


def _least_with_later(hashes: Column, step: int) -> Column:
    return let(hashes, lambda h: F.transform(h, lambda x, i: F.least(x, F.get(h, i + step))))


def fingerprints(words: Column) -> Column:
    """The smallest six-word hash of each ``WINDOW`` words, each value once.

    Two texts that share ``WINDOW`` consecutive words share that run's
    smallest hash, so no such passage is missed.  Fewer words give none."""
    three = let(words, lambda w: F.transform(
        w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
    least = let(three, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 3))))
    for step in (1, 2, 4):
        least = _least_with_later(least, step)
    # Runs that would reach past the end are cut off.
    return F.array_distinct(F.slice(least, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))))


def window_hashes(words: Column, length: int) -> Column:
    """Hash of each run of ``length`` consecutive words, by start."""
    return let(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - length + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice(w, i, length))))


def _windows(table: DataFrame, words: str, lengths: list[int], *kept: str) -> DataFrame:
    """One row per window of the given lengths: ``start``, ``length`` and ``window``."""
    arrays = F.array(*[F.struct(F.lit(n).alias("length"), window_hashes(F.col(words), n).alias("hashes"))
                       for n in lengths])
    return (table.select(*kept, F.size(words).alias("_n"), F.explode(arrays).alias("_w"))
            .where("_w.length <= _n")
            .select(*kept, "_w.length", F.posexplode("_w.hashes").alias("start", "window")))


def _covered(spans: Column) -> Column:
    """Words inside any of the (start, length) spans."""
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), zero, lambda a, s: F.struct(
        (a["words"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(s["start"], a["end"])))
        .alias("words"), F.greatest(a["end"], s["start"] + s["length"]).alias("end")))["words"]


@carries_other_columns
def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to the rows of ``docs``, without the text.

    A word is hit if it lies in 13 consecutive words of a benchmark item, or
    in a whole item of fewer words.  ``items`` lists the items found, sorted as
    strings.  A document is contaminated if at least a twentieth of its words
    is hit.  Texts are looked up once however often they are repeated; null
    texts and items without words match nothing."""
    made = {"n_words", "n_hit", "items", "contaminated"}
    kept = [c for c in docs.columns if c != text and c.lower() not in made]
    items = staged(benchmark.select(F.col(item).cast("string").alias("item"), letter_words(
        F.col(item_text)).alias("words")).where(F.size("words") > 0), "benchmark-words")
    short = sorted(r["n"] for r in items.select(F.size("words").alias("n"))
                   .where(F.col("n") < WINDOW).distinct().collect())

    def signs(words: Column) -> Column:
        """Fingerprints, and all windows as long as some short item."""
        return F.concat(fingerprints(words), *[F.when(
            F.size(words) >= n, F.array_distinct(window_hashes(words, n))).otherwise(
            F.array().cast("array<bigint>")) for n in short])

    body = F.coalesce(F.col(text), F.lit(""))
    rows = staged(docs.select(*kept, F.md5(body).alias("_key"), letter_words(body).alias("_words"))
                  .select(*kept, "_key", F.size("_words").cast("long").alias("n_words"),
                          signs(F.col("_words")).alias("_signs")), "document-signs")
    size = F.size("words")
    own_signs = F.when(size >= WINDOW, fingerprints(F.col("words"))).otherwise(
        F.array(let(F.col("words"), lambda w: F.xxhash64(w))))
    known = staged(items.select(F.explode(own_signs).alias("sign")).distinct(), "benchmark-signs")
    # Texts with a sign of the benchmark; their windows are then compared in full.
    found = staged(rows.select("_key", F.explode("_signs").alias("sign")).join(known, "sign")
                   .select("_key").distinct(), "texts-with-signs")
    lengths = [*short, WINDOW]
    windows = staged(_windows(items.withColumn("own", F.least(size, F.lit(WINDOW))), "words", lengths, "item", "own")
                     .where("length = own").select("window", "length", "item").distinct(), "benchmark-windows")
    suspects = (docs.select(F.md5(body).alias("_key"), body.alias("_text")).join(found, "_key", "left_semi")
                .dropDuplicates(["_key"]).select("_key", letter_words(F.col("_text")).alias("_words")))
    hits = (_windows(suspects, "_words", lengths, "_key").join(windows, ["window", "length"])
            .groupBy("_key").agg(F.collect_set(F.struct("start", "length")).alias("_spans"),
                                 F.array_sort(F.collect_set("item")).alias("items"))
            .select("_key", _covered(F.col("_spans")).cast("long").alias("n_hit"), "items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (rows.drop("_signs").join(staged(hits, "benchmark-hits"), "_key", "left").drop("_key")
            .withColumns({"n_hit": n_hit, "items": F.coalesce("items", F.array().cast("array<string>")),
                          "contaminated": (n_hit > 0) & (20 * n_hit >= F.col("n_words"))}))
