"""Document quality rules: repetition counts and divergence from how a language usually looks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe.llm.common import carries_other_columns, let, staged

# The most common words of each language that has a reference.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
}
SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\x0b\f\r"
# Characters outside these classes, lower-case letters above all, form one more class.
CLASSES = ["[A-Z]", "[0-9]", "[#*$%&|<>]", "[!-/:-@\\[-`{-~&&[^#*$%&|<>]]", "[^\\x00-\\x7F]"]

MIN_WORDS = 10          # fewer words fail the base rules
MAX_REPEATED_PCT = 20   # so does a larger share of words in repeated windows
GUARD_WORDS = 50        # shorter documents are too short to compare histograms
MAX_CLASS_DISTANCE = 0.32
MAX_WORD_DISTANCE = 0.40
# Most words are not common ones, so a text without any is at a distance of only about 0.29.
# Texts with fewer common words than usual may come this close to that distance.
MAX_WORDLESS_SHARE = 0.87


def _words_in_repeats(windows: Column, width: int) -> Column:
    """Words covered by windows whose hash occurs more than once.

    Equal windows stand side by side once sorted; the starts of those, in
    order, each cover ``width`` words or as many as lie before the next."""
    marked = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    starts = let(marked, lambda m: F.array_sort(F.transform(F.filter(
        m, lambda x, i: (x["w"] == F.get(m, i - 1)["w"]) | (x["w"] == F.get(m, i + 1)["w"])),
        lambda x: x["i"])))
    return let(starts, lambda s: F.aggregate(
        F.transform(s, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(s, i + 1) - x, F.lit(width)))),
        F.lit(0), lambda a, b: a + b))


def quality_counts(docs: DataFrame, text: str = "text", lang: str = "lang", width: int = 5) -> DataFrame:
    """Counts that the rules need, one row per row of ``docs``, without the text."""
    made = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common"}
    kept = [F.col(c) for c in docs.columns if c != text and c.lower() not in made]
    spaced = reduce(lambda c, s: F.replace(c, F.lit(s), F.lit(" ")), SPACES, F.col("_text"))
    common = sorted({w for words in COMMON_WORDS.values() for w in words})
    hashes, windows = F.col("_hashes"), F.col("_windows")
    return (
        docs.select(*kept, F.coalesce(text, F.lit("")).alias("_text"))
        .withColumn("_words", F.array_remove(F.split(spaced, " "), ""))
        # What is left without the bulk of lower-case letters is short to search.
        .withColumn("_rest", F.regexp_replace("_text", "[a-z\\x00-\\x20\\x7F]+", ""))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", F.when(F.size(hashes) >= width, F.slice(let(hashes, lambda h: F.transform(
            h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]))),
            1, F.size(hashes) - width + 1)).otherwise(F.array().cast("array<bigint>")))
        .select(
            *kept, F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            (F.length("_rest") - F.length(F.translate("_rest", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0)
            .otherwise(_words_in_repeats(windows, width)).cast("long").alias("n_repeat_words"),
            F.array(*[F.regexp_count("_rest", F.lit(c)).cast("long") for c in CLASSES]).alias("classes"),
            F.array(*[(F.size(hashes) - F.size(F.array_remove(hashes, F.xxhash64(F.lit(w))))).cast("long")
                      for w in common]).alias("common")))


def _shares(counts: Column, total: Column) -> Column:
    """A histogram as shares of ``total``; the last bin is what the others leave."""
    parts = F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))
    return let(parts, lambda p: F.concat(p, F.array(
        F.greatest(F.lit(0.0), 1 - F.aggregate(p, F.lit(0.0), lambda a, b: a + b)))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 for equal ones, 1 for disjoint ones."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))


@carries_other_columns
def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the counts, ``base_failed``, both distances and ``kept`` to the rows of ``docs``, without the text.

    A document fails the base rules with fewer than 10 words, or with over 20 %
    of its words in repeated 5-word windows.  Others are compared with their
    language: shares of character classes and of common words against those
    of all documents of the language.  With fewer common words than the language
    usually has, the limit is set by the distance of a text without any.  Documents of under 50 words, and those in a
    language without a word list (or with none given), are kept without it.
    A null text has no words; repeated rows are judged alike."""
    counts = staged(quality_counts(docs, text, lang), "quality-counts")
    n_common = len({w for words in COMMON_WORDS.values() for w in words})
    sums = (counts.where(F.col(lang).isin(*COMMON_WORDS)).groupBy(lang).agg(
        F.sum("word_chars").alias("chars"), F.sum("n_words").alias("words"),
        *[F.sum(F.col("classes")[i]).alias(f"c{i}") for i in range(len(CLASSES))],
        *[F.sum(F.col("common")[i]).alias(f"w{i}") for i in range(n_common)]))
    wordless = F.array(*[F.lit(0.0)] * n_common, F.lit(1.0))
    references = sums.select(
        F.col(lang).alias("_lang"),
        _shares(F.array(*[f"c{i}" for i in range(len(CLASSES))]), F.col("chars")).alias("_classes"),
        _shares(F.array(*[f"w{i}" for i in range(n_common)]), F.col("words")).alias("_common")).withColumn(
        "_wordless", jensen_shannon(wordless, F.col("_common")))
    # One reference per listed language: a handful of rows.
    judged = counts.join(F.broadcast(references), F.col(lang) == F.col("_lang"), "left")
    long_enough = F.col("n_words") >= GUARD_WORDS
    judged = judged.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words")),
        "class_distance": F.when(long_enough, jensen_shannon(
            _shares(F.col("classes"), F.col("word_chars")), F.col("_classes"))),
        "word_distance": F.when(long_enough, jensen_shannon(
            _shares(F.col("common"), F.col("n_words")), F.col("_common")))})
    fewer = F.element_at(_shares(F.col("common"), F.col("n_words")), -1) > F.element_at("_common", -1)
    most = F.when(fewer, MAX_WORDLESS_SHARE * F.col("_wordless")).otherwise(MAX_WORD_DISTANCE)
    odd = ((F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE)
           | (F.coalesce("word_distance", F.lit(0.0)) > F.coalesce(most, F.lit(MAX_WORD_DISTANCE))))
    return (judged.withColumn("kept", ~F.col("base_failed") & ~odd)
            .drop("classes", "common", "_lang", "_classes", "_common", "_wordless"))
