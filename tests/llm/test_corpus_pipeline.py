"""The whole pipeline on a small table with copies, near copies and texts without letters."""

from __future__ import annotations

import random

import numpy as np

from corpus_pipeline import STAGES, run
from tidemark.llm.bpe import codec, default_tokenizer


def make_rows():
    rng = random.Random(12)
    rows = []
    for i in range(60):
        text = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))
        rows.append((i, text, "en", f"s{i % 3}"))
    rows += [(100 + i, r[1], "en", "s0") for i, r in enumerate(rows[:10])]
    rows += [(200 + i, r[1] + " more", None, "s1") for i, r in enumerate(rows[10:20])]
    return [*rows, (300, None, None, None), (301, "12 34", "en", "s0"), (302, "", None, "s2")]


def test_pipeline(make_docs, spark, tmp_path):
    rows = make_rows()
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    out = run(spark, str(tmp_path)).collect()
    texts = {r[0]: r[1] for r in rows}
    ids = {r.doc_id for r in out}
    assert ids <= (set(range(10, 60)) | set(range(100, 110)))
    assert len(ids) > 30
    for r in out[:20]:
        assert codec(default_tokenizer()).decode(bytes(r.token_ids)) == texts[r.doc_id]
        assert r.n_tokens == len(np.frombuffer(r.token_ids, dtype="<u4"))


def test_stages_keep_the_columns(make_docs, spark):
    docs = make_docs(make_rows())
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns


def test_stages_take_empty_tables(make_docs, spark):
    for _, stage in STAGES:
        assert stage(spark, make_docs([]), "").count() == 0
