"""Rows that corpus operators must survive."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts (ids count up from 0) or from (id, text) pairs."""
    def make(items):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(items)]
        return spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], DOCS)
    return make
