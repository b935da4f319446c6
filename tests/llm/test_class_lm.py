"""Class model: base score against plain counting, exchange clustering, held-out gain."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

import tidemark.llm.class_lm as class_lm
from tidemark.llm.class_lm import exchange, score_report
from tidemark.llm.corpus import id_remainder


def words(text: str | None) -> list[str]:
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", folded), "\n"]


def make_rows(n: int):
    """Two made-up languages, so that a word tells which words may follow."""
    rng = random.Random(6)
    stems = {k: ["".join(rng.choices(letters, k=4)) + e for _ in range(150) for e in ends] for k, letters, ends in ((0, "abcde", ("ing", "Ly")), (1, "vwxyz", ("ung", "É")))}
    return [(i, " ".join(rng.choices(stems[i % 2], k=rng.randint(0, 60)))) for i in range(n)]


@pytest.mark.parametrize("share", [1 / (1 << 19), 0.004])
def test_base_score_and_gain(make_docs, monkeypatch, share):
    monkeypatch.setattr(class_lm, "FREQUENT_SHARE", share)
    rows = [*make_rows(300), (500, None), (501, "  \x1c A"), (502, "never-seen " * 30000)]
    train = Counter(w for i, t in rows if crc32(str(i).encode()) % 7 != 2 for w in words(t))
    total, types = sum(train.values()), len(train)
    held_gain = []
    report = score_report(make_docs(rows), id_remainder("doc_id", 7) == 2).collect()
    assert len(report) == len(rows)
    for r in report:
        tokens = words(dict(rows)[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens), total)
        assert r.n_known == sum(train[w] > 0 for w in tokens)
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 7 == 2)
        assert math.isclose(
            r.base_score, sum(math.log10((train[w] + 1) / (total + types + 1)) for w in tokens), rel_tol=1e-9
        )
        if r.held_out and r.doc_id < 300:
            held_gain.append(r.score - r.base_score)
    assert sum(held_gain) > 0


def test_word_probabilities_sum_to_one(make_docs):
    model, counts = class_lm.fit_class_model(make_docs(make_rows(100)))
    assert np.allclose((10**model.transitions).sum(1)[model.class_tokens > 0], 1, atol=0.05)
    assert model.class_types.sum() == counts.count()
    assert model.class_tokens.sum() == model.tokens


def test_words_beyond_the_exchange_join_their_neighbours(make_docs):
    """Two made-up languages whose words look alike, so that only neighbours tell them apart."""
    rng = random.Random(7)
    rows = [(i, " ".join(f"w{2 * rng.randrange(400) + i % 2}" for _ in range(80))) for i in range(400)]
    model, _ = class_lm.fit_class_model(make_docs(rows))
    language = [int(w[1:]) % 2 if w != b"\n" else -1 for w in model.words]
    own = Counter(zip(model.word_classes[: class_lm.OWN_UNITS], language, strict=False))
    later = range(class_lm.OWN_UNITS, len(model.words))
    right = sum(own[model.word_classes[i], language[i]] > own[model.word_classes[i], 1 - language[i]] for i in later)
    assert len(later) > 250 and right > 0.95 * len(later)


def test_exchange_finds_planted_classes():
    rng = np.random.default_rng(1)
    planted = np.arange(60) % 3
    pairs = rng.poisson(np.where((planted[:, None] + 1) % 3 == planted[None, :], 20, 0.2))
    found = exchange(pairs, n_classes=3)
    assert len({(a, b) for a, b in zip(planted, found, strict=True)}) == 3


def test_repeated_rows_and_empty_tables(make_docs):
    held = id_remainder("doc_id", 7) == 2
    assert score_report(make_docs([]), held).count() == 0
    twice = score_report(make_docs([(1, "a b c"), (1, "a b c"), (2, "a")]), held).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in twice) == [(1, 4), (1, 4), (2, 2)]
