"""Corpus jobs against brute force on small invented rows; odd rows and empty tables included."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from blockframe.llm.common import staged
from blockframe.llm.components import pointed
from blockframe.llm.decontaminate import benchmark_overlap
from blockframe.llm.licenses import scan_licenses
from blockframe.llm.quality import judge_quality
from blockframe.llm.repeats import COVERS, remove_repeats
from blockframe.llm.shards import minimax_cuts, shard_by_bytes
from blockframe.llm.similar import similar_groups
from corpus_pipeline import drop_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return (text or "").encode().lower().decode()


def counted(values):
    return Counter(map(repr, values))


def test_smallest_capacity_of_a_contiguous_partition():
    for sizes, shards in (([5, 1, 1, 9, 2, 2, 7], 3), ([1] * 10, 4), ([8], 3), ([3, 3, 3], 3)):
        ends = minimax_cuts(sizes, shards)
        largest = max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends))

        def best(rest, k):
            if k == 1 or not rest:
                return sum(rest)
            return min(max(sum(rest[:i]), best(rest[i:], k - 1)) for i in range(1, len(rest) + 1))

        assert ends[-1] == len(sizes) and largest == best(sizes, shards)


def test_shards_keep_copies_together_and_number_rows(docs, rows, no_docs):
    got = shard_by_bytes(docs, 5).collect()
    assert counted((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == counted(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        homes[r["size"], r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in homes.values())
    assert shard_by_bytes(no_docs, 5).count() == 0


def test_quality_counts(docs, rows, no_docs):
    def expected(text):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated),
                len(words) < 10 or 100 * len(repeated) > 20 * len(words))

    got = judge_quality(docs).collect()
    assert counted((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                    r["n_repeat_words"], r["base_failed"]) for r in got) == counted(
        (i, *expected(t)) for i, t, *_ in rows)
    assert not any(r["kept"] and r["base_failed"] for r in got)
    assert judge_quality(no_docs).count() == 0


def test_texts_without_common_words_go(spark):
    # Invented prose: every sixth word is a common one, none in the last text, every third in the one before.
    def prose(seed, every):
        return " ".join(["the", "of", "and"][i // every % 3] if every and i % every == 0 else f"{chr(97 + i % 26)}{chr(97 + seed)}rel{chr(97 + i // 26)}"
                        for i in range(120))

    texts = [prose(i, 6) for i in range(20)] + [prose(20, 3), prose(21, 0)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in judge_quality(docs).collect() if not r["kept"]] == [21]


@pytest.mark.parametrize("length, similarity", [(3, 0.9), (5, 0.8), (1, 0.6)])
def test_similar_groups_equal_all_pairs(docs, rows, no_docs, length, similarity):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(lowered(text))
        k = min(length, len(words))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and both >= similarity * len(sets[a] | sets[b]) - 1e-9:
                group = [group[b] if g == group[a] else g for g in group]
    least = [min(rows[j][0] for j in range(len(rows)) if group[j] == g) for g in group]
    got = similar_groups(docs, length, similarity).collect()
    assert counted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == counted(
        (row[0], len(s), c) for row, s, c in zip(rows, sets, least))
    if length == 3:
        assert similar_groups(no_docs, length, similarity).count() == 0


def test_covers_meet_at_every_pair_of_places():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [14, 20, 50])
def test_repeated_windows_go(docs, rows, no_docs, window):
    seen, expected = set(), {}
    for i, text, *_ in sorted(dict.fromkeys(rows), key=lambda r: r[0]):
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at:at + window])
            if run in seen:
                gone.update(range(at, at + window))
            seen.add(run)
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(left.encode()).hexdigest())
    got = remove_repeats(docs, window).collect()
    assert counted((r["doc_id"], r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got) == counted(
        (i, *expected[i]) for i, *_ in rows)
    for r in got:
        assert hashlib.sha256(" ".join(WORD.findall(r["text"] or "")).encode()).hexdigest() == r["kept_sha256"]
    if window == 20:
        assert remove_repeats(no_docs, window).count() == 0


def test_benchmark_passages(spark, docs, rows, no_docs):
    by_id = {i: t for i, t, *_ in rows}
    items = [(1, by_id[7]), (2, " ".join(by_id[9].split()[100:113])), (3, "té the"), (4, None), (5, "..."), (5, "a a"), (6, by_id[7])]
    windows = defaultdict(set)
    for item, text in items:
        words = LETTERS.findall(lowered(text))
        n = min(13, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[at:at + n])].add(str(item))
    expected = []
    for i, text, *_ in rows:
        words, hit, found = LETTERS.findall(lowered(text)), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if items_here := windows.get(tuple(words[at:at + n])):
                    hit.update(range(at, at + n))
                    found |= items_here
        expected.append((i, len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap(docs, benchmark).collect()
    assert counted((r["doc_id"], r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got) == counted(expected)
    assert benchmark_overlap(no_docs, benchmark).count() == 0
    assert benchmark_overlap(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_license_notices(spark, no_docs):
    # Invented documents around real notice wording.
    texts = ["Some words.\nReleased under the MIT License.", "CC BY cc-by 4.0", "All rights RESERVED, under the GNU General Public License",
             "the mit gave a license to them", "apache", None, "", "Licensed under the Apache License, Version 2.0. " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert [got[i]["labels"] for i in range(8)] == ["mit", "cc-by", "gpl,reserved", "", "", "", "", "apache-2.0"]
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"]) == (2, 0, 2)
    assert (got[0]["n_base"], got[0]["first_word"], got[5]["n_words"]) == (0, None, 0)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert scan_licenses(no_docs).count() == 0


def test_every_notice_of_a_text_is_found(spark):
    # Invented documents around real notice wording; the last one has rarer notice words in its prose.
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met")
    mit = "Released under the MIT License"
    texts = [f"{bsd}. {mit}.", f"{mit}. {bsd}. Licensed under CC BY-SA 4.0.",
             f"Mozilla forms a software person without modification, with charge and version files. {mit}.",
             *["released under the mit license"] * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert [got[i]["labels"] for i in range(3)] == ["bsd,mit", "bsd,cc-by,cc-by-sa,mit", "mit"]
    assert all(r["score"] == pytest.approx(1) for r in got.values())


def test_unlike_texts_under_one_id_stay(spark):
    # Invented texts; the second is nearly the first.
    first, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    near = f"{first} more"
    docs = spark.createDataFrame([(1, first), (1, near), (1, other), (1, other), (2, near), (3, "c d e")], "doc_id long, text string")
    got = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert len(got) == 3 and {(1, other), (3, "c d e")} < set(got)
    assert sum(text in (first, near) and i == 1 for i, text in got) == 1


def test_join_with_a_busy_node_is_split(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        links = spark.range(1, 60_000, numPartitions=8).selectExpr("id div 60000 AS a", "id AS b")
        joined = pointed(links, staged(links.groupBy("a").agg({"b": "min"}).toDF("a", "least"), "least"))
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
