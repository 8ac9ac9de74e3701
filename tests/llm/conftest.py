import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, lo string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text[, lang]) rows, with extra columns whose names clash with internal ones."""
    def make(rows):
        return spark.createDataFrame(
            [(r[0], r[1], r[2] if len(r) > 2 else None, None, None, "x", None) for r in rows], DOC_SCHEMA)
    return make
