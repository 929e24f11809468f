"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a document table from (doc_id, text) or (doc_id, text, source); two extra columns have names the jobs use."""

    def build(*rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", None, "extra", None) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, a null id, a repeated row, ties, a very long text."""
    long_text = " ".join(f"word{i % 977}" for i in range(30_000))
    return [(1, None), (2, ""), (3, " \n\t "), (None, "no id here at all"), (4, "same row twice"), (4, "same row twice"), (5, long_text), (6, "Same ROW twice", None)]
