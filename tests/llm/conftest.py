import random

import pytest


@pytest.fixture()
def prose():
    """A function that makes up text of a number of words, the same for the same seed."""
    def make(seed: int, n: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choices("abcdefghijklmnoprstuvw", k=r.randint(2, 9))) for _ in range(n))

    return make


@pytest.fixture()
def table(spark):
    """A function that makes a table of documents with further columns whose names operators use inside."""
    def make(texts: list, ids: list | None = None):
        rows = [(i, t, 1, "x", 2) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, row int, spans string, n_bytes int").repartition(2)

    return make
