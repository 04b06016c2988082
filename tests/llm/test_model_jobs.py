"""Tokens, packing, toxicity and archives: exact round trips and held-out accuracy."""

import io
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from blockframe.llm.packing import minimum_slack_bins, pack_documents
from blockframe.llm.tokens import count_tokens
from blockframe.llm.toxicity import fit_toxicity, score_toxicity
from blockframe.llm.warc import frames, parsed, read_archives, record_bytes, write_archive, write_pages

ODD = ["", " ", "a  b\n\n c", "▁x ▁", "<s> <|endoftext|>A,b<|endoftext|>", "don't, it's. 'S", "日本 語", "x\r\ny\tz", "\x1ca", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_the_library(spark, rows, folder, no_docs):
    from sentencepiece import SentencePieceProcessor

    texts = [t for _, t, *_ in rows] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = f"{folder}/piece_bpe_32k.model"
    model = SentencePieceProcessor(model_file=path)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}
    assert count_tokens(no_docs, path).count() == 0


def least_bins(items, size):
    """Bins that any packing needs: long items take one each, middle ones leave only what short ones can fill."""
    def bound(short):
        middle = [n for n in items if size / 2 < n <= size - short]
        rest = sum(n for n in items if short <= n <= size / 2) - (size * len(middle) - sum(middle))
        return sum(n > size - short for n in items) + len(middle) + max(0, -(-rest // size))
    return max(map(bound, range(size // 2 + 1)))


def test_bins_hold_every_piece_and_little_slack():
    rnd = random.Random(3)
    counts = Counter(rnd.randint(1, 100) for _ in range(2000))
    bins = minimum_slack_bins(counts, 100)
    held = Counter()
    for lengths, times in bins:
        assert sum(n * k for n, k in lengths.items()) <= 100
        held.update({n: k * times for n, k in lengths.items()})
    assert held == counts
    assert sum(times for _, times in bins) <= least_bins(list(counts.elements()), 100) + 1


def test_packed_pieces_restore_the_ids(spark, rows, folder, no_docs):
    from tokenizers import Tokenizer

    path = f"{folder}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    texts = [t for _, t, *_ in rows] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pack_documents(docs, path, size=256).collect()
    ends = defaultdict(list)
    for r in got:
        ids = np.array([*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1], "<u4")
        assert r["start"] == 256 * r["piece"] and r["length"] == len(ids[r["start"]:][:256])
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:][:256].tobytes())
        ends[r["sequence_id"]].append((r["offset"], r["offset"] + r["length"]))
    for places in map(sorted, ends.values()):
        assert [a for a, _ in places] == [0, *(b for _, b in places[:-1])] and places[-1][1] <= 256
    assert pack_documents(no_docs, path).count() == 0


def test_toxicity_on_held_out_rows(spark, no_docs):
    # Invented texts: a few made-up insults decide the label.
    rnd = random.Random(1)
    rows = []
    for i in range(900):
        words = [rnd.choice("abcdefgh") + rnd.choice("xyz") * rnd.randint(1, 5) for _ in range(rnd.randint(5, 60))]
        toxic = i % 3 == 0
        if toxic:
            words[rnd.randrange(len(words))] = rnd.choice(["blarg", "snork"])
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*rows, (None, None, None), (5000, None, 0)], "doc_id long, text string, toxic int")
    weights = fit_toxicity(table, table.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    got = score_toxicity(table, weights).where("doc_id % 2 = 1 and toxic is not null").collect()
    assert np.mean([(r["score"] >= 0.7) == (r["toxic"] == 1) for r in got]) > 0.98
    assert score_toxicity(table, weights).where("score between 0 and 1").count() == 902
    assert score_toxicity(no_docs, {}).count() == 0
    assert fit_toxicity(no_docs, table.limit(0)) == {}


def test_archives_return_what_was_written(spark):
    html = ["<p>x</p>", "<p>x</p>", None, "", "é" * 50_000, "<p>x</p>"]
    rows = [(i, f"http://example.invalid/{i}\r\nX: y" if i else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame([*rows, rows[4]], "page_id long, url string, html string")
    got = sorted(read_archives(write_pages(pages)).collect(), key=lambda r: r["page_id"])
    assert [(r["page_id"], r["record_type"], r["refers_to"]) for r in got] == [
        (0, "revisit", 5), (1, "revisit", 5), (2, "revisit", 3), (3, "response", None), (4, "response", None),
        (4, "response", None), (5, "response", None)]
    assert all(r["payload"] is None or r["payload"].decode() == (html[r["page_id"]] or "") for r in got)
    assert all(r["payload_bytes"] == len((html[r["page_id"]] or "").encode()) for r in got)
    assert read_archives(write_pages(pages.limit(0))).count() == 0


def test_archive_with_dictionary_and_damage():
    records = [record_bytes(i, f"u{i}", f"<html>{'common words ' * 20}{i * 7919}</html>".encode(), None) for i in range(2000)]
    out = io.BytesIO()
    assert write_archive(out, iter(records)) == 2000
    data = out.getvalue()
    assert data[:4] == b"\x5d\x2a\x4d\x18" and list(frames(io.BytesIO(data), chunk=1000)) == records
    with pytest.raises(ValueError, match="ends inside"):
        list(frames(io.BytesIO(data[:-3])))
    with pytest.raises(ValueError, match="differs"):
        parsed(records[0].replace(b"words", b"wordz"))
    with pytest.raises(ValueError, match="whole WARC"):
        parsed(records[0][:-5])
