"""Source divergence against a statement in DuckDB and on odd rows."""

from __future__ import annotations

import os

from tests.conftest import rows_of_duckdb, rows_of_spark
from tidemark.llm import source_divergence as module
from tidemark.llm.source_divergence import DIVERGENCE_SQL, document_divergence, source_divergence


def sql_rows(data_dir: str):
    path = os.path.join(data_dir, "documents.parquet")
    return rows_of_duckdb(f"WITH documents AS (FROM read_parquet('{path}')), {DIVERGENCE_SQL.strip().removeprefix('WITH ')}", data_dir)


def test_equals_sql(spark, odd_dir, monkeypatch):
    want = sql_rows(odd_dir)
    assert rows_of_spark(document_divergence(spark, odd_dir)) == want
    # Several blocks of terms per language add up to the same sums.
    monkeypatch.setattr(module, "BLOCK_TERMS", 7)
    assert rows_of_spark(document_divergence(spark, odd_dir)) == want


def test_counted_by_hand(make_docs):
    docs = make_docs(
        [
            (1, "Tea tea, cup", "en", "a"), (2, "tea CUP rare", "en", "b"), (3, "cup", "en", "b"),
            # Another language's documents do not help a term, and a language may have none.
            (4, "tea", "fr", "a"), (5, None, "fr", None), (6, "", None, "a"),
        ]
    )
    rows = {(r["lang"], r["source"], r["part"], r["item"]): (r["value"], r["rank"]) for r in source_divergence(docs, min_documents=2).collect()}
    # en keeps tea and cup: source a has 2 and 1 of 3, source b 1 and 2 of 3, the language 3 and 3 of 6.
    a, b, half = 1 + 10**9 * 7 // 13, 1 + 10**9 * 6 // 13, 1 + 10**9 // 2
    assert rows == {
        ("en", "a", "pair", "b"): (2 * (a - b), 1),
        ("en", "b", "pair", "a"): (2 * (a - b), 1),
        ("en", "a", "term", "tea"): (a - half, 1),
        ("en", "b", "term", "cup"): (a - half, 1),
        ("fr", "a", "pair", ""): (0, 1),
        ("fr", "", "pair", "a"): (0, 1),
    }


def test_odd_tables(make_docs):
    assert source_divergence(make_docs([])).count() == 0
    long = "word " * 300_000 + "é" * 50_000
    rows = [(1, long, "en", "a", 7, "x"), (1, long, "en", "a", 7, "x"), (2, "Word É", "en", "b", 8, "y")]
    same = make_docs(rows, ", place int, term string")  # columns named like the operator's own
    rows = source_divergence(same, min_documents=2).collect()
    # The long text's two rows are two documents; only A to Z are lower-cased, so É is another term than é.
    assert {(r["source"], r["item"]) for r in rows if r["part"] == "pair"} == {("a", "b"), ("b", "a")}
    assert {r["item"] for r in rows if r["part"] == "term"} <= {"word", "é" * 50_000}
