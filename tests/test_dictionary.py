"""Dictionary and lookup jobs compared with DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tidemark.plans import dictionary as d
from tidemark.plans import lookups as lk
from tidemark.plans import streams

CASES = [
    (d.incremental_scan, d.INCREMENTAL_SCAN_SQL),
    (d.high_water_mark, d.HIGH_WATER_MARK_SQL),
    (d.change_order, d.CHANGE_ORDER_SQL),
    (d.keyset_page, d.KEYSET_PAGE_SQL),
    (d.keyset_scan_all, d.KEYSET_SCAN_ALL_SQL),
    (d.filter_threshold, d.FILTER_THRESHOLD_SQL),
    (d.filter_range, d.FILTER_RANGE_SQL),
    (d.dict_versions_dedup, d.DICT_VERSIONS_DEDUP_SQL),
    (d.strict_cursor_losses, d.STRICT_CURSOR_LOSSES_SQL),
    (d.poll_replay, d.DICT_POLL_INGEST_SQL),
    (d.poll_cursor_trace, d.POLL_CURSOR_TRACE_SQL),
    (d.latest_per_key, d.LATEST_PER_KEY_SQL),
    (d.latest_changelog, d.LATEST_CHANGELOG_SQL),
    (d.latest_changelog_materialize, d.LATEST_CHANGELOG_MATERIALIZE_SQL),
    (lk.left_join_versions, lk.LEFT_JOIN_VERSIONS_SQL),
    (lk.left_join_changelog, lk.LEFT_JOIN_CHANGELOG_SQL),
    (lk.changelog_materialize, lk.CHANGELOG_MATERIALIZE_SQL),
    (lk.latest_lookup_join, lk.LATEST_LOOKUP_JOIN_SQL),
    (lk.unmatched_requests, lk.UNMATCHED_REQUESTS_SQL),
    (lk.request_repair_job, lk.REQUEST_REPAIRS_SQL),
    (streams.demand_daily_job, lk.DEMAND_DAYS_SQL),
    (d.shared_codes, d.SHARED_CODES_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql, data_dir)


def test_high_water_mark_unchanged_by_empty_read(spark, sf_small):
    top = d.dict_versions(spark, sf_small).agg({"update_time": "max"}).first()[0]
    row = d.high_water_mark(spark, sf_small, after=top).first()
    assert (row.cursor, row.rows_read) == (top, 0)
    row = d.high_water_mark(spark, sf_small, after=top - 1).first()
    assert row.cursor == top and row.rows_read >= 1


def test_keyset_pages_chain_without_gaps(spark, sf_small):
    rows = sorted((r.id, r.seq) for r in d.dict_versions(spark, sf_small).select("id", "seq").collect())
    paged = {r.seq: r.page for r in d.keyset_scan_all(spark, sf_small).collect()}
    for rank, (_, seq) in enumerate(rows, start=1):
        assert paged[seq] == (rank - 1) // 10 + 1
    first = d.keyset_page(spark, sf_small, after=rows[0][0]).collect()
    assert [r.pos for r in first] == list(range(1, len(first) + 1))
    assert all(r.id > rows[0][0] for r in first)


def test_topic_positions_are_contiguous(spark, sf_mid):
    from tidemark.plans import topic

    for r in topic.topic_positions(spark, sf_mid).collect():
        assert r.records == r.last_offset - r.first_offset + 1


def _running_counts_never_negative(rows, identity):
    counts = {}
    for r in sorted(rows, key=lambda r: (r.seq, r.is_add)):
        k = tuple(getattr(r, c) for c in identity)
        counts[k] = counts.get(k, 0) + (1 if r.is_add else -1)
        assert counts[k] >= 0, f"row {k} retracted before it was added"
    return {k: n for k, n in counts.items() if n}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_changelogs_never_go_negative_and_net_to_tables(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cols = ["id", "data_code", "data_name", "create_time", "update_time"]
    netted = _running_counts_never_negative(d.latest_changelog(spark, data_dir).collect(), cols)
    latest = {tuple(r) for r in d.latest_per_key(spark, data_dir).select(*cols).collect()}
    assert set(netted) == latest and set(netted.values()) == {1}
    join_cols = ["request_seq", "version_seq", "data_code", "data_name", "update_time"]
    netted = _running_counts_never_negative(lk.left_join_changelog(spark, data_dir).collect(), join_cols)
    joined = {tuple(r): 1 for r in lk.left_join_versions(spark, data_dir).select(*join_cols).collect()}
    assert netted == joined
