import pytest


@pytest.fixture
def texts(spark):
    """Makes a table of (doc_id, text) with extra columns whose names operators also use."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", "mine") for i, t in rows], "doc_id long, text string, lang string, ids string")
    return make
