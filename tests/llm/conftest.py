"""Shared helpers: build small document tables."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""

    def make(rows, extra: str = ""):
        filled = [(*r, *(None,) * (4 - len(r[:4])))[:4] + (len(r[1] or ""),) + tuple(r[4:]) for r in rows]
        return spark.createDataFrame(filled, DOCUMENTS + extra).repartition(3)

    return make
