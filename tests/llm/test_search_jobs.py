"""Subword ids, spelling variants and document search against the tokenizer's library and brute force."""

import math
import os
import random
import re
from collections import Counter

from blockframe.llm.ranking import rank_documents
from blockframe.llm.spelling import count_words, spelling_groups
from blockframe.llm.subwords import decode_ids, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_the_library(spark, docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    rnd = random.Random(2)
    parts = ["a", "b", "ab", "aba", "the", " ", "  ", "\n", "\t", "▁", "é", "가", "😀", "<s>", "<0x0A>", "-=", "\r"]
    made_up = ["".join(rnd.choice(parts[:n]) for _ in range(rnd.randint(0, 80))) for n in range(2, len(parts)) for _ in range(40)]
    made_up += ["ab" * 20_000, " " * 999, None]
    more = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made_up)], "doc_id long, text string, ids string")
    library = SentencePieceProcessor(model_file=MODEL)
    for given in (docs, more):
        whole = {(r["doc_id"], r["text"] or "") for r in given.collect()}
        got = {(r["doc_id"], tuple(r["ids"]), r["text"]) for r in decode_ids(encode_texts(given, MODEL), MODEL).collect()}
        want = {(i, tuple(ids), library.decode(ids)) for i, t in whole for ids in [library.encode(t, add_eos=True)]}
        assert got == want
    assert encode_texts(no_docs, MODEL).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_groups_equal_brute_force(spark):
    rnd = random.Random(4)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.randint(1, 7))): rnd.randint(1, 60) for _ in range(400)}
    for stem in ("x" * 40, "strasse" * 9, "abcdefghijklmnopqrstuvwxyz" * 2):  # long words
        for _ in range(12):
            at = rnd.randrange(len(stem))
            words[stem[:at] + rnd.choice(["", "q", stem[at] * 2]) + stem[at + 1:]] = rnd.randint(1, 60)
    rows = [(w, n, "extra") for w, n in words.items()]
    repeated = rows[0]
    words[repeated[0]] *= 2
    got = {r["word"]: r for r in spelling_groups(spark.createDataFrame(
        [*rows, repeated, (None, 5, "extra")], "word string, n long, near string")).collect()}
    assert len(got) == len(words)
    forms = {}
    for word, n in words.items():
        around = [w for w in words if near(w, word)]
        assert got[word]["n_near"] == len(around), word
        best = min(around, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best is not None and words[best] >= 2 * n else None
        assert (got[word]["n"], got[word]["form"], got[word]["form_n"]) == (n, forms[word], words.get(forms[word]))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word]["root"] == root


def test_word_counts_and_no_words(spark, docs, no_docs, rows):
    want = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for r in rows for w in re.findall(r"[A-Za-zÀ-ÿ]+", r[1] or ""))
    got = {r["word"]: r["n"] for r in count_words(docs, shortest=3, fewest=2).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 3 and n >= 2}
    assert spelling_groups(count_words(no_docs)).count() == 0


def brute_ranking(docs, items, k):
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}

    def terms(t):
        return Counter(split.findall((t or "").translate(lower)))

    bags = [(i, terms(t)) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    n_docs, total = len(bags), sum(sum(b.values()) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    out = set()
    for item, text in items:
        found = []
        for i, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text) if t in bag)
            if score > 0:
                found.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)}
    return out


def test_ranking_equals_brute_force(spark, docs, no_docs, rows, monkeypatch):
    rnd = random.Random(6)
    texts = [r[1] for r in rows if r[1]]
    items = [(i, " ".join(rnd.choice(texts).split()[:rnd.randint(1, 12)])) for i in range(25)] + [(90, None), (91, "!?"), (92, "unseen")]
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    want = brute_ranking([r[:2] for r in rows], items, 10)
    for most in (1_000_000, 40):  # all items at once, and in several blocks
        monkeypatch.setattr("blockframe.llm.ranking.BLOCK_TERMS", most)
        found = rank_documents(docs, queries).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert rank_documents(no_docs, queries).count() == 0
    assert rank_documents(docs, queries.where("item_id >= 90")).count() == 0
