import random

import pytest

from fleetstream.session import build_session

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, fingerprint int, votes string, epoch int"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "corpus-tests", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


def made_texts(n: int = 60, seed: int = 5) -> list[str | None]:
    """Random texts made up for the tests, with copies, near copies and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 120))) + "." for _ in range(n)]
    texts += [texts[3], texts[3] + " more", texts[4].upper(), None, "", " \t\n", "one", "é ü\n\nß", "x " * 30000, "a" * 50000]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Documents with nulls in every column, repeated rows and keys, and extra
    columns whose names operators use themselves."""
    rows = [
        (i, t, ["en", "fr", None][i % 3], f"src{i % 4}" if i % 7 else None, None, "k", 7, "v", 9)
        for i, t in enumerate(made_texts())
    ]
    rows += [rows[3], rows[3], rows[5], (None, "a text without a key", "en", "src1", 1, None, None, None, None)]
    rows += [(None, None, None, None, None, None, None, None, None)] * 2
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)
