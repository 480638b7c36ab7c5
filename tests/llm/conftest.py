import pytest


@pytest.fixture
def docs(spark):
    """A function from (doc_id, text) pairs to a documents table with one source."""
    def make(rows, source="web"):
        full = [(i, t, "en", source) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string")
    return make
