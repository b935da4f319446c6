"""Repeated passages against a plain walk over all units."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from tidemark.llm.passage_dedup import LEAST_WORDS, LONGEST_UNIT_WORDS, removal_report, repeated_passages, without_passages


def sentence(rng: random.Random) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(3, 9))) + rng.choice([". ", ".\n", "! "])


def make_rows():
    rng = random.Random(11)
    shared = ["".join(sentence(rng) for _ in range(9)) for _ in range(4)]
    rows = []
    for i in range(120):
        parts = [sentence(rng) for _ in range(rng.randint(0, 12))]
        if i % 3 == 0:
            parts.insert(rng.randint(0, len(parts)), rng.choice(shared).upper() if i % 2 else rng.choice(shared))
        if i % 4 == 0:
            parts.append("All rights reserved by the makers. ")
        rows.append((i, "é " + "".join(parts)))
    return [*rows, (500, None), (501, ""), (502, " \n ")]


def expected(rows) -> set:
    first, found = {}, set()
    for doc_id, text in sorted(rows):
        run: list = []
        for match in [*re.finditer(r"[^\n.!?]+[.!?]*", text or ""), None]:
            words = tuple(match[0].lower().split()) if match else ("end of text",)
            if not words:
                continue
            if match and first.setdefault(words, (doc_id, match.start())) != (doc_id, match.start()):
                run.append((match.start(), match.end(), len(words), first[words][0]))
                continue
            if sum(r[2] for r in run) >= LEAST_WORDS and max(r[2] for r in run) >= LONGEST_UNIT_WORDS:
                found.add((doc_id, run[0][0], run[-1][1], sum(r[2] for r in run), min(r[3] for r in run)))
            run = []
    return found


def test_matches_plain_walk(make_docs):
    rows = make_rows()
    want = expected(rows)
    assert len(want) > 30
    assert {tuple(r) for r in repeated_passages(make_docs(rows)).collect()} == want
    assert {tuple(r) for r in repeated_passages(make_docs([*rows, *rows[:50]])).collect()} == want


def test_passages_are_cut_out(make_docs):
    rows = make_rows()
    docs = make_docs([(*r, None, None, "x") for r in rows], ", whole string")
    passages = repeated_passages(docs)
    texts = {r.doc_id: r.text for r in without_passages(docs, passages).collect()}
    cuts: dict = {}
    for r in passages.collect():
        cuts.setdefault(r.doc_id, []).append((r.start, r.end))
    for doc_id, text in rows:
        for start, end in sorted(cuts.get(doc_id, []), reverse=True):
            text = text[:start] + text[end:]
        assert texts[doc_id] == text
    assert repeated_passages(without_passages(docs, passages)).count() == 0
    assert without_passages(docs, passages).columns == docs.columns


def test_report_tells_what_is_left(make_docs):
    rng = random.Random(12)
    # The last document is very long and repeats what the first ones say, with new sentences between.
    rows = make_rows()
    rows.append((600, "".join(sentence(rng) * 2 + text for _, text in rows[:100] if text) + "x" * 500_000))
    want = expected(rows)
    texts = dict(rows)
    for doc_id, start, end, *_ in sorted(want, reverse=True):
        texts[doc_id] = texts[doc_id][:start] + texts[doc_id][end:]
    report = removal_report(make_docs(rows)).collect()
    assert {tuple(r)[:5] for r in report} == want and len(report) == len(want)
    assert sum(r.doc_id == 600 for r in report) > 10
    assert all((r.left_chars, r.left_sha256) == (len(texts[r.doc_id]), sha256(texts[r.doc_id].encode()).hexdigest()) for r in report)
    assert removal_report(make_docs([])).count() == 0


def test_short_sentences_stay(make_docs):
    assert repeated_passages(make_docs([(i, "Yes. No. " * 40) for i in range(3)])).count() == 0


def test_verse_is_found_where_its_order_repeats(make_docs):
    lines = ["moon on water", "cold wind", "a white bird", "no one", "calls my name", "salt and stone", "slow boats", "turn for home", "lamps go out"]
    verse = "\n".join(lines)
    rows = [(1, f"First of all some words.\n{verse}\nend"), (2, f"slow boats\n\nHere they come again!\n{verse}\nno more"), (3, "\n".join(lines[::-1]))]
    found = [(r.doc_id, rows[r.doc_id - 1][1][r.start : r.end], r.words, r.first_doc_id) for r in repeated_passages(make_docs(rows)).collect()]
    assert found == [(2, verse, len(verse.split()), 1)]


def test_length_counts_in_scripts_without_spaces(make_docs):
    copied = "春天的早晨河边的柳树刚刚发芽，孩子们沿着小路跑向学校。老人坐在门前看着远处的山，心里想着很久以前的事情。"
    rows = [(1, f"这是第一篇。{copied}"), (2, f"另外一篇文章！{copied}完"), (3, "心里想着很久以前的事情。")]
    found = [(r.doc_id, rows[r.doc_id - 1][1][r.start : r.end]) for r in repeated_passages(make_docs(rows)).collect()]
    assert found == [(2, copied)]


def test_empty_table(make_docs):
    assert repeated_passages(make_docs([])).count() == 0
