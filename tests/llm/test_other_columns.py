"""Columns that an operator doesn't use come through, whatever their names."""

import os

import pytest

from blockframe.llm.decontaminate import benchmark_overlap
from blockframe.llm.licenses import scan_licenses
from blockframe.llm.packing import pack_documents
from blockframe.llm.quality import judge_quality
from blockframe.llm.repeats import remove_repeats
from blockframe.llm.shards import shard_by_bytes
from blockframe.llm.similar import similar_groups
from blockframe.llm.subwords import encode_texts
from blockframe.llm.tokens import count_tokens
from blockframe.llm.toxicity import score_toxicity

FOLDER = os.environ["TOKENIZER_DIR"]
# Names that operators give to columns of their own.
NAMES = ["component", "node", "a", "_text", "_key", "_set", "_at", "cell", "classes", "common", "_words", "word", "items.x", "_row", "batch_id"]
OPERATORS = {
    "shards": shard_by_bytes, "quality": judge_quality, "similar": similar_groups, "repeats": remove_repeats,
    "packing": lambda d: pack_documents(d, f"{FOLDER}/word_bpe_49k.json"), "licences": scan_licenses,
    "tokens": lambda d: count_tokens(d, f"{FOLDER}/piece_bpe_32k.model"),
    "subwords": lambda d: encode_texts(d, f"{FOLDER}/piece_bpe_32k.model"),
    "benchmark": lambda d: benchmark_overlap(d, d.select("doc_id", "text").limit(2), item="doc_id"),
    "toxicity": lambda d: score_toxicity(d, {1: 0.5}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_names_come_through(spark, rows, name):
    given = [(i, r[1], "en", *(f"{n}-{i}" for n in NAMES)) for i, r in enumerate(rows[:12])]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"`{n}` string" for n in NAMES)
    out = OPERATORS[name](spark.createDataFrame(given, schema)).collect()
    assert {r["doc_id"] for r in out} == set(range(12))
    for r in out:
        assert [r[n] for n in NAMES] == [f"{n}-{r['doc_id']}" for n in NAMES]
