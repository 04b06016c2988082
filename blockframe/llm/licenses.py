"""Find licence notices in documents with a positional index of their rare words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe.llm.common import carries_other_columns, let, letter_words, staged

# Phrases that name a licence wherever their words stand in a row.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Wording of common notices, and the key phrase without which a notice does not count.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy "
     "of the license at http www apache org licenses license 2 0", "apache org licenses license 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "redistribution and use in source"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files", "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]
MIN_SCORE = 0.6     # weighted share of a notice's words that stand in place


def _places(words: Column, label: str, phrase: str) -> Column:
    """Where the words of a phrase stand in a row, as (at, label)."""
    first, *rest = phrase.split()
    starts = let(words, lambda w: F.filter(F.transform(w, lambda x, i: F.when(reduce(
        lambda a, b: a & b, [F.get(w, i + k) == r for k, r in enumerate(rest, 1)], x == first), i)),
        lambda i: i.isNotNull()))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))


@carries_other_columns
def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add phrase places, licence ``labels`` and a ``score`` to the rows of ``docs``, without the text.

    ``n_base``, ``first_word`` and ``last_word`` count and locate the places of
    ``PHRASES``.  For ``NOTICES``, the rarest word of each key phrase (by how many
    of all documents hold it) is looked up in the index of notice positions;
    each of its places proposes where the notice would start, and the notice
    counts if enough of its words, weighted by rarity, and its whole key phrase
    stand in place from there.  As no notice counts without that word, none is
    missed.  ``score`` is that share for the best notice, 1 for a phrase and 0
    for neither.  Null and empty texts have no words."""
    made = {"n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"}
    kept = [c for c in docs.columns if c != text and c.lower() not in made]
    spark = docs.sparkSession
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, n, _ in NOTICES for w in n.split()})])
    # Every notice and phrase holds one of these, so other documents need no positions.
    marks = F.array(*[F.lit(w) for w in ("license", "licenses", "cc", "permission", "redistribution", "rights")])
    words, marked = F.col("_words"), F.arrays_overlap("_present", marks)
    places = F.when(marked, F.array_sort(F.concat(*[
        _places(words, label, phrase) for label, phrase in PHRASES.items()])))
    found = F.when(marked, F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                                    lambda x: F.array_contains(vocabulary, x["word"])))
    rows = staged(
        docs.select(*kept, letter_words(F.coalesce(text, F.lit(""))).alias("_words"))
        .withColumn("_present", F.array_intersect(words, F.concat(vocabulary, marks)))
        .select(*kept, F.monotonically_increasing_id().alias("_row"), F.size(words).cast("long").alias("n_words"),
                places.alias("_places"), found.alias("_found"), "_present"), "licence-words")

    # Rarity of each notice word over all documents; at most as many rows as words.
    n_docs = rows.count()
    held = {r["word"]: r["count"] for r in
            rows.select(F.explode("_present").alias("word")).groupBy("word").count().collect()}
    postings = []
    for number, (_, notice, key) in enumerate(NOTICES):
        start = len(notice[:f" {notice} ".index(f" {key} ")].split())
        end = start + len(key.split())
        rarest = min(range(start, end), key=lambda place: held.get(notice.split()[place], 0))
        postings += [(number, word, place, int(start <= place < end), place == rarest, held.get(word, 0))
                     for place, word in enumerate(notice.split())]
    index = F.broadcast(spark.createDataFrame(
        postings, "notice int, word string, place int, key int, rarest boolean, held long").withColumn(
        "weight", F.log((F.lit(n_docs) + 2.0) / (F.col("held") + 1.0))))
    totals = F.broadcast(index.groupBy("notice").agg(F.sum("weight").alias("all_weight"), F.sum("key").alias("all_keys")))

    at = rows.where(F.size("_found") > 0).select("_row", F.explode("_found").alias("f")).select("_row", "f.*")
    placed = at.join(index, "word").withColumn("start", F.col("at") - F.col("place"))
    starts = placed.where("rarest").select("_row", "notice", "start").distinct()
    names = F.array(*[F.lit(label) for label, _, _ in NOTICES])
    notices = (placed.join(starts, ["_row", "notice", "start"], "left_semi").groupBy("_row", "notice", "start")
               .agg(F.sum("weight").alias("weight"), F.sum("key").alias("keys"))
               .join(totals, "notice").where("keys = all_keys")
               .withColumn("share", F.least(F.lit(1.0), F.col("weight") / F.col("all_weight")))
               .where(F.col("share") >= MIN_SCORE)
               .groupBy("_row").agg(F.collect_set(names[F.col("notice")]).alias("_named"), F.max("share").alias("_share")))

    none = F.array().cast("array<string>")
    base = F.coalesce(F.col("_places")["label"], none)
    return rows.join(notices, "_row", "left").select(
        *kept, "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.col("_places")["at"]).cast("long").alias("first_word"),
        F.array_max(F.col("_places")["at"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("_named", none))), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"))
