"""Exact deduplication against a plain dictionary of texts."""

from __future__ import annotations

import hashlib
import random

import tidemark.llm.exact_dedup as exact_dedup
from tidemark.llm.exact_dedup import CopyTrie, _best, copy_report, drop_copies


def texts(n: int) -> list[str | None]:
    rng = random.Random(4)
    pool = ["", None, "a", "ab", "abc", "é", "日本", "x" * 5000, "x" * 5000 + "y"] + ["".join(rng.choices("ab ", k=6)) for _ in range(40)]
    return [rng.choice(pool) for _ in range(n)]


def test_report_matches_dictionary(make_docs):
    rows = list(enumerate(texts(400)))
    groups: dict[str, list[int]] = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    want = {
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows
    }
    assert {tuple(r) for r in copy_report(make_docs(rows)).collect()} == want


def test_spilled_subtrees_lose_nothing(make_docs, monkeypatch):
    rows = list(enumerate(texts(300)))
    whole = sorted(map(tuple, copy_report(make_docs(rows)).collect()))
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 20)
    trie, out = CopyTrie(_best("largest")), []
    for doc_id, text in rows:
        trie.insert((text or "").encode(), doc_id, 1, "")
        while trie.root.weight > exact_dedup.TRIE_BYTES:
            out.extend((t, *e) for t, e in trie.spill())
    out.extend((t, *e) for t, e in trie.entries())
    sizes: dict[bytes, int] = {}
    for text, _, copies, _ in out:
        sizes[text] = sizes.get(text, 0) + copies
    assert sum(sizes.values()) == 300
    assert {s for s in sizes.values()} == {r[2] for r in whole}


def test_stage_keeps_one_row_per_text(make_docs):
    rows = [(1, "a", "en", "s", "u"), (2, "a", "en", "s", "v"), (2, "a", "en", "s", "v"), (3, None, None, None, None), (4, "", None, None, None)]
    kept = drop_copies(make_docs(rows, ", digest string"))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "digest"]
    assert sorted((r.doc_id, r.digest) for r in kept.collect()) == [(2, "v"), (4, None)]
    assert drop_copies(make_docs(rows[:2], ", digest string"), keep="smallest").first().doc_id == 1


def test_empty_table(make_docs):
    assert copy_report(make_docs([])).count() == 0
    assert drop_copies(make_docs([])).count() == 0
