"""Group words with their spelling variants by walking a trie that is a table.

Words reach those one edit away level by level: a table of states (word, position, node,
edits) is joined with the table of the trie's edges."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe.llm.common import slices, staged, texts

WORD = re.compile("[a-z\u00C0-\u00FF]+")
MOST_WORDS = 500_000    # distinct words that a task counts before it passes them on
SINGLE = 12             # depth down to which the edges of the trie hold one character


def words_of(text: bytes) -> list[str]:
    """Runs of Latin letters up to U+00FF, with only A-Z in lower case."""
    return WORD.findall(text.lower().decode())


def count_words(docs: DataFrame, text: str = "text", shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that are long and common enough.

    Each task adds up its own words before the shuffle.  Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in chain(slices(batches, text), [None]):
            if batch is not None:
                for body in texts(batch, text):
                    found.update(words_of(body))
            if batch is None or len(found) > MOST_WORDS:
                kept = {w: n for w, n in found.items() if len(w) >= shortest}
                yield pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                                 names=["word", "n"])
                found.clear()

    return (docs.select(text).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def _levels(first: int, longest: int) -> list[tuple[int, int]]:
    """Depths at which each level of the trie starts and ends.

    Down to ``SINGLE`` an edge holds one character, as many words share a node there;
    deeper ones hold more and more, so long words take few rounds."""
    ends = [first]
    while ends[-1] < longest:
        ends.append(ends[-1] + max(1, (ends[-1] - SINGLE) // 2))
    return list(zip(ends, ends[1:], strict=False))


def _part(text: str, at: Column, length: Column) -> Column:
    return F.substring(F.col(text), at + 1, length)


def _after_edge() -> Column:
    """States behind an edge for a text that has no edit yet, as (at, edits).

    The edge's label is compared with as many of the text's characters and with one
    more.  Of two words of equal length only the smaller one finds the other, and only
    the longer one of others, as near words are so mutually."""
    size = F.length("label")

    def state(reached: Column, more: int, edits: int) -> Column:
        return F.when(reached, F.struct((F.col("at") + size + more).alias("at"), F.lit(edits).alias("edits")))

    same, longer = _part("text", F.col("at"), size), _part("text", F.col("at"), size + 1)
    first = F.substring("label", 1, 1) == _part("text", F.col("at"), F.lit(1))
    one_edit = (size == 1) | (F.levenshtein(longer, F.col("label"), 1) == 1)
    # Texts of equal length at distance one differ in one character.  Cheap tests come first.
    replaced = (F.length(same) == size) & (same < F.col("label")) & (
        (size == 1) | (F.levenshtein(same, F.col("label"), 1) == 1))
    deleted = (F.length(longer) == size + 1) & (
        (_part("text", F.col("at") + 1, size) == F.col("label")) | (first & one_edit))
    return F.array_compact(F.array(state(same == F.col("label"), 0, 0), state(replaced, 0, 1), state(deleted, 1, 1)))


def _spelled(text: str) -> Column:
    """The word that a text of the trie stands for."""
    letters = F.substring(text, F.lit(2), F.length(text))
    return F.when(F.col(text).startswith("<"), F.reverse(letters)).otherwise(letters)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word`` - ``near`` of words that one inserted, deleted or replaced character turns into each other.

    Each word enters the trie twice, as it is and backwards, and walks it without an edit up to
    its middle: the edit lies in the second half of one of the two.  So the walk
    branches only where few words share a node."""
    size = F.length("word")
    both = F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))
    texts = staged(words.select(F.explode(both).alias("text"), F.greatest(
        F.lit(0), F.least(F.floor(size / 2), size - 2)).alias("half")), "trie-words")
    first, longest = texts.agg(F.min("half") + 1, F.max(F.length("text"))).first()
    levels = _levels(first or 0, longest or 1)
    spans = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in levels])
    edges = staged(
        texts.select("text", F.inline(F.filter(spans, lambda s: s["start"] < F.length("text"))))
        .groupBy("start", F.substring("text", F.lit(1), F.col("start")).alias("node"),
                 _part("text", F.col("start"), F.col("end") - F.col("start")).alias("label"))
        .agg(F.bool_or(F.length("text") <= F.col("end")).alias("is_word")), "trie-edges")

    states = found = None
    for start, end in levels:
        step = edges.where(F.col("start") == start).drop("start")
        entering = texts.where((F.col("half") + 1 >= start) & (F.col("half") + 1 < end)).select(
            "text", F.lit(start).alias("at"), F.substring("text", 1, start).alias("node"), F.lit(0).alias("edits"))
        states = entering if states is None else states.unionByName(entering)
        node = F.concat("node", "label").alias("node")
        fresh = states.where("edits = 0").join(step, "node").select("text", node, "is_word", F.inline(_after_edge()))
        # After the edit, the rest must be equal.
        edited = (states.where("edits = 1").withColumn("label", _part("text", F.col("at"), F.lit(end - start)))
                  .join(step, ["node", "label"])
                  .select("text", node, "is_word", (F.col("at") + F.length("label")).alias("at"), "edits"))
        ended = (F.col("edits") == 1) & (F.col("at") == F.length("text"))
        reached = staged(fresh.unionByName(edited).where(~ended | F.col("is_word")).repartition("text"), "trie-states")
        pairs = reached.where(ended).select(_spelled("text").alias("word"), _spelled("node").alias("near"))
        found = pairs if found is None else found.union(pairs)
        states = reached.where(~ended).drop("is_word")
    return found.union(found.select("near", "word")).distinct()


def spelling_groups(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """For each ``word`` with count ``n``, the more common word that it is a variant of.

    ``form`` is the near word (one edit away) of largest count, the first in code-point order among
    equals, if it is at least ``ratio`` times as common; ``form_n`` is its count and ``n_near`` the number of near words.
    ``root`` is the last form that forms lead to, or the word itself.  Rows that repeat a
    word add up, null and empty words are left out, and a null count is zero."""
    words = staged(counts.where("word != ''").groupBy("word").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")), "word-counts")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    forms = staged(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")

    # Counts grow with each form, so chains end; every round doubles the steps taken.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = staged(roots.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "word-roots")
        ended = roots.where("_moved").isEmpty()
        roots = roots.drop("_moved")
        if ended:
            return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
