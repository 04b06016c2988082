"""Every stage of the corpus pipeline on made-up documents: what must go goes, clean documents stay."""

import random

import pytest

import corpus_pipeline as pipeline

PASSAGE, BENCHMARK, TOXIC = range(100, 102), range(102, 104), range(200, 280)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented prose; harsh words stand in for toxic ones."""
    rnd = random.Random(12)

    def prose(n, *more):
        words = ["".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(2, 7))) for _ in range(n)]
        for word in more:
            words[rnd.randrange(n)] = word
        return " ".join(words)

    root = str(tmp_path_factory.mktemp("corpus"))
    passage, item = prose(70), prose(25)
    docs = {i: prose(120, "the", "garden") for i in range(100)}
    docs |= {i: f"{prose(60)} {passage} {prose(60)}" for i in PASSAGE}
    docs |= {i: f"{prose(40)} {item} {prose(40)}" for i in BENCHMARK}
    docs |= {110: docs[3], 111: docs[4] + " more"}
    docs |= {i: prose(60, "vile", "vile", "rotten", "rotten") for i in TOXIC}
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in TOXIC)) for i in docs], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_stages_drop_what_they_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = ids(docs)
    assert ids(pipeline.drop_toxic(spark, docs, folder)) == everything - set(TOXIC)
    assert ids(pipeline.drop_near_duplicates(spark, docs, folder)) == everything - {110, 111}
    assert ids(pipeline.drop_contaminated(spark, docs, folder)) == everything - set(BENCHMARK)
    cut = {r["doc_id"]: r for r in pipeline.drop_repeated_passages(spark, docs.where("doc_id < 110"), folder).collect()}
    assert len(cut) == 104 and all(len(r["text"]) == r["n_chars"] for r in cut.values())
    assert [len(cut[i]["text"].split()) for i in PASSAGE] == [190, 120]
    assert pipeline.drop_repeated_passages(spark, docs.select("doc_id", "text"), folder).columns == ["doc_id", "text"]


def test_whole_run_places_every_document_left(spark, folder):
    packed = pipeline.run(spark, folder)
    assert ids(packed) == set(range(100)) | set(PASSAGE)
    ends = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert all(r[1] <= 4096 for r in ends)
