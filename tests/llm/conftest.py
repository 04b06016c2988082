import random

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("size", T.StringType())])


def made_up_rows():
    """Invented texts: random words, copies, near copies, a shared passage and odd cases."""
    rnd = random.Random(5)
    words = ["ka", "lo", "mi", "Ne", "pu,", "ra.", "té", "the", "of"]

    def prose(n):
        return " ".join(rnd.choice(words) + rnd.choice(words) for _ in range(n))

    passage = prose(60)
    texts = [prose(n) for n in (3, 9, 10, 11, 12, 25, 40, 80, 150, 300)]
    texts += [texts[8]] * 6 + [texts[8] + f" x{i}" for i in range(6)] + [texts[8].upper()]
    texts += [texts[1] + " more", texts[3] + " more", passage, f"{prose(30)}\n{passage}\t{prose(5)}", f"{passage} {passage}"]
    texts += [None, None, "", " \n\t", "a", "a a a a a a a a a a a a a a a a a a a a a a a a", prose(5000)]
    rows = [(i, t, "en", "extra") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[-1]]  # two rows stand twice


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
