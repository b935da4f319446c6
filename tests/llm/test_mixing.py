"""Mixing: targets against a plain water-filling loop, repeats against the rates."""

from __future__ import annotations

import re

from tidemark.llm.mixing import mix_sources, mixing_report


def expected_targets(sizes: dict) -> dict:
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, free, rest = {}, set(order), float(sum(sizes.values()))
    while free:
        level = rest / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not above:
            return targets | {s: level * weight[s] for s in free}
        for s in above:
            targets[s] = 3.0 * sizes[s]
            rest -= targets[s]
        free -= above
    return targets


def make_rows():
    rows = []
    for i in range(600):
        source = None if i % 31 == 0 else "small" if i % 29 == 0 else f"s{i % 5}" if i % 3 else "big"
        rows.append((i, None if i % 50 == 7 else "w " * (i % 40) + "\tend x", None, source))
    return rows


def test_targets_and_totals(make_docs):
    rows = make_rows()
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    by_source: dict = {}
    for r in rows:
        by_source[r[3]] = by_source.get(r[3], 0) + size[r[0]]
    want = expected_targets(by_source)
    report = mixing_report(make_docs(rows)).collect()
    assert len(report) == len(rows)
    source = {r[0]: r[3] for r in rows}
    taken = dict.fromkeys(want, 0)
    for r in report:
        assert r.size == size[r.doc_id] and r.source_size == by_source[source[r.doc_id]]
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6 * (1 + r.target)
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[source[r.doc_id]] += r.taken
    for s, target in want.items():
        assert abs(taken[s] - target) <= max(45, 0.05 * target), (s, taken[s], target)


def test_mixed_rows_follow_the_report(make_docs):
    rows = [(*r, "kept") for r in make_rows()]
    docs = make_docs(rows, ", of_source string")
    report = {r.doc_id: r.taken // r.size for r in mixing_report(docs).collect() if r.size}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(counts.get(i, 0) == n for i, n in report.items())
    assert mixed.where("of_source is null").count() == 0


def test_empty_and_wordless_tables(make_docs):
    assert mixing_report(make_docs([])).count() == 0
    assert [(r.size, r.taken) for r in mixing_report(make_docs([(1, ""), (2, None)])).collect()] == [(0, 0)] * 2
    assert mix_sources(make_docs([])).count() == 0
