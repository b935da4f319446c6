"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

import tidemark.llm.jaccard_join as jaccard_join
from tidemark.llm.jaccard_join import drop_near_duplicates, groups_to_open, near_duplicates


def plain_set(text: str | None) -> frozenset:
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows) -> dict[int, tuple[int, int]]:
    sets = {i: plain_set(t) for i, t in rows}
    component = {i: i for i in sets}

    def top(i: int) -> int:
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


def near_copies(rng: random.Random, vocabulary: list[str]) -> list[str | None]:
    """Copies with a share of edits on both sides of the threshold, shared passages, and texts of other lengths."""
    passage = rng.choices(vocabulary, k=40)
    texts: list[str | None] = [None, "", " \n", "one", "One", "a b c d", "a b c d", "a b c d e", "A b\tc d e"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([6, 12, 40, 150]))
        if rng.random() < 0.5:
            words[3:3] = passage
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(copy) // 20)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy[rng.randint(0, len(copy) // 8) :]))
            if rng.random() < 0.3:
                words = copy
    return texts


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("share", [1 / 500, 1])
def test_components_match_all_pairs(make_docs, monkeypatch, seed, share):
    monkeypatch.setattr(jaccard_join, "COMMON_SHARE", share)
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    rng = random.Random(seed)
    texts = near_copies(rng, ["".join(rng.choices("abcdef", k=5)) for _ in range(400)])
    rng.shuffle(texts)
    rows = [(3 * i + 10, t) for i, t in enumerate(texts)]
    want = expected(rows)
    assert len({c for _, c in want.values()}) < 0.8 * len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(make_docs(rows)).collect()} == want


def test_group_opens_for_a_member_between_its_smallest_and_largest(spark):
    """Sets of 10 and 11 may be similar with one first shingle in common; with 10 or 12 it takes two."""
    sizes = {1: 10, 2: 11, 3: 12, 4: 10, 5: 10}
    held = [(100, 2), (100, 4), *((200 + node, node) for node in sizes)]
    index = spark.createDataFrame(
        [(shingle, node, node, sizes[node], 0, False) for shingle, node in held],
        "shingle long, node long, doc_id long, size long, n_common long, is_common boolean",
    )
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)], "node long, group long")
    assert {(r.node, r.other) for r in groups_to_open(index, groups).collect()} == {(2, 4), (4, 1)}


def test_stage_keeps_one_of_each_component(make_docs):
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base[:i], "x", *base[i:]]), None, None, "kept") for i in range(5, 30)]
    rows += [(1, None, None, None, "n"), (2, "", None, None, "e"), (3, "something else", None, None, "o"), (3, "something else", None, None, "o")]
    kept = drop_near_duplicates(make_docs(rows, ", node string"))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "node"]
    assert sorted((r.doc_id, r.node) for r in kept.collect()) == [(1, "n"), (2, "e"), (3, "o"), (5, "kept")]


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
