import pytest
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table, stored as files, from (doc_id, text) or longer rows."""
    from changeflow.llm.work import stored

    def make(rows, **more):
        full = [(r[0], r[1], *(r[2:] or ("en", "a")), len(r[1] or "")) for r in rows]
        return stored(spark.createDataFrame(full, DOCUMENTS).withColumns({k: F.lit(v) for k, v in more.items()}), "test-docs")

    return make


#: Rows that operators must survive: nulls, no words, repeated rows and ids, a very long text.
ODD_ROWS = [
    (None, None, None, None), (None, "no id here", None, None), (1, "", "en", "a"), (2, " \t\n ", "en", "a"), (3, "word", "en", None),
    (4, "one two three", "en", "b"), (4, "one two three", "en", "b"), (4, "another text of the same id", "de", "b"),
    (5, "ünï cödé \U0001F600 text", "de", "c"), (6, "x" * 50_000, None, "c"), (7, "long text " * 30_000, "en", "c"), (8, "one two\tthree", "fr", "a"),
]


@pytest.fixture(scope="session")
def odd(table):
    """The odd rows, with further columns named like those that operators make."""
    return table(ODD_ROWS, keep_id=1, shard="x", row_file=2, row_index=3, size=4, taken=5, digest="d", node=6, component=7, lang_pred="zz", score=8)


@pytest.fixture(scope="session")
def empty(table):
    return table([(1, "a")]).where("doc_id < 0")
