import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, or from rows of (id, text, lang, source); extra columns clash on purpose."""
    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), 1, "x") for r in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, id int, class string")
    return build
