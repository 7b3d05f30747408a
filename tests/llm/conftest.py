import os

import pytest

from matchcast.sources.tables import read_table

#: Names that operators use for columns of their own.
CLASHING = ("row", "run", "first", "text_key", "score", "label", "bucket", "host", "other", "Text")


@pytest.fixture(scope="session")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def documents(spark, folder):
    """All documents of the smallest data folder as {doc_id: text}."""
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}


@pytest.fixture
def make(spark):
    """Builds a document table of (doc_id, text, source) rows, with extra columns under clashing names."""

    def build(rows, extra=CLASHING[:-1]):
        schema = "doc_id long, text string, source string" + "".join(f", {c} string" for c in extra)
        return spark.createDataFrame([(*r, *(["w"] * (3 - len(r))), *(["x"] * len(extra))) for r in rows], schema)

    return build


#: Made-up rows of every awkward kind: null, empty and blank texts, no id, a repeated row, an id with two texts.
ODD_ROWS = [
    (1, None), (2, ""), (3, "  \n\t "), (None, "A text without an id. It has two sentences."), (4, "one"),
    (5, "The same row twice. It is here two times. Nothing else happens."), (5, "The same row twice. It is here two times. Nothing else happens."),
    (6, "An id with two texts."), (6, "This is the other text of that id."),
    (7, "é中文。また x y \U0001f600 \x00 z"), (8, "word " * 60_000), (9, "A" * 200_000), (10, "\r\n" * 500, None),
]


@pytest.fixture
def odd(make):
    return make(ODD_ROWS)


@pytest.fixture
def empty(make):
    return make([])
