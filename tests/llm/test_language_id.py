"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from tidemark.llm.language_id import fit_language_model, keep_identified, language_report, predict_language

SYLLABLES = {"aa": ["the", "and", "ing", "wh", "er"], "bb": ["der", "ung", "sch", "ö", "ein"], "cc": ["que", "eau", "é", "les", "ou"]}


def make_rows(n: int):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60)))
        rows.append((i, " ".join(words), lang, "s"))
    return rows


def test_held_out_accuracy(make_docs):
    rows = make_rows(400)
    truth = {r[0]: r[2] for r in rows}
    held = [r for r in language_report(make_docs(rows)).collect() if r.held_out]
    assert 40 < len(held) < 130
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_odd_rows(make_docs):
    rows = [*make_rows(60), (100, None, "aa", None), (101, "", "aa", None), (102, "12 34 !?", "bb", None), (103, "the and " * 50000, None, None)]
    model = fit_language_model(make_docs(rows))
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(make_docs(rows), model).collect()}
    assert [got[i] for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert got[103][0] == "aa"
    kept = keep_identified(make_docs([(*r, "x") for r in rows], ", lang_pred string"))
    assert {r.doc_id for r in kept.collect()} == set(got) - {100, 101, 102}
    assert kept.columns[-1] == "lang_pred"


def test_no_labels(make_docs):
    assert {r.lang_pred for r in language_report(make_docs([(1, "abc"), (2, "def")])).collect()} == {"und"}
    assert language_report(make_docs([])).count() == 0


def test_filter_keeps_texts_with_letters_and_fills_in_languages(make_docs):
    unlabelled = make_docs([(1, "plain words"), (2, "12 34"), (3, None), (4, "")])
    assert [(r.doc_id, r.lang) for r in keep_identified(unlabelled).collect()] == [(1, None)]
    rows = [(i, "the cat and the dog " * 5, "en") for i in range(40)] + [(100 + i, "der Hund und die Katze " * 5, "de") for i in range(40)]
    docs = make_docs([*rows, (200, "die Katze und der Hund", None), (201, "the dog and the cat", None), (202, "the cat", "xx")])
    kept = keep_identified(docs)
    languages = {r.doc_id: r.lang for r in kept.collect()}
    assert kept.columns == docs.columns and len(languages) == 83
    assert (languages[200], languages[201], languages[202]) == ("de", "en", "xx")
