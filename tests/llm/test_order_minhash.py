"""Order MinHash: neighbours by id, sensitivity to edits and to order."""

from __future__ import annotations

import hashlib
import random

from tidemark.llm.order_minhash import compare_with_edits, fingerprint, fingerprint_documents, likeness


def make_text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_report_pairs_neighbours(make_docs):
    rng = random.Random(2)
    rows = [(i * 7 - 50, make_text(rng, rng.choice([0, 1, 30, 300]))) for i in range(90)] + [(10**15, "é" * 9), (10**15 + 1, None)]
    report = {r.doc_id: r for r in compare_with_edits(make_docs(rows)).collect()}
    assert len(report) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following, r = text or "", following or "", report[doc_id]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == fingerprint(text.encode()).tobytes().hex()
        assert r.near_next == likeness(fingerprint(text.encode()), fingerprint(following.encode()))
        if len(text) > 1000 and len(following) > 1000:
            assert 0.15 < r.near_edited < 0.75 and r.near_next < 0.1


def test_order_of_passages_matters():
    rng = random.Random(9)
    a, b = make_text(rng, 300), make_text(rng, 300)
    assert likeness(fingerprint((a + b).encode()), fingerprint((b + a).encode())) < 0.8
    assert likeness(fingerprint((a + b).encode()), fingerprint((a + b).encode())) == 1.0
    assert likeness(fingerprint(b""), fingerprint(b"")) == 1.0 and likeness(fingerprint(b""), fingerprint(b"a")) == 0.0


def test_length_alone_changes_little():
    text = make_text(random.Random(3), 800).encode()
    for length in (64, 130, 1030, 4100):
        assert likeness(fingerprint(text[:length]), fingerprint(text[: length - length // 20])) > 0.5


def test_shortcut_gives_the_full_result(monkeypatch):
    import tidemark.llm.order_minhash as module

    texts = [make_text(random.Random(s), 3000).encode() for s in range(5)]
    quick = [fingerprint(t).tolist() for t in texts]
    monkeypatch.setattr(module, "KEPT", 10**6)
    assert [fingerprint(t).tolist() for t in texts] == quick


def test_repeated_rows_and_small_tables(make_docs):
    assert compare_with_edits(make_docs([])).count() == 0
    lone = compare_with_edits(make_docs([(5, "just one text")])).first()
    assert lone.near_next == 1.0
    twice = compare_with_edits(make_docs([(5, "same text"), (5, "same text"), (6, "other")])).collect()
    assert sorted(r.doc_id for r in twice) == [5, 5, 6]
    assert fingerprint_documents(make_docs([(1, None)])).first().fingerprint == "0" * 512
