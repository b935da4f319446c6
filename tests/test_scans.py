"""The two-level ordered scans agree with a brute-force scan on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.scans import global_row_number, lag_by_key, running_max_before

rows_strategy = st.lists(
    st.tuples(
        st.integers(min_value=-(10**12), max_value=10**12),
        st.sampled_from(["a", "b", "hot", None]),
        st.one_of(st.none(), st.integers(min_value=-50, max_value=50)),
    ),
    min_size=1,
    max_size=60,
    unique_by=lambda r: r[0],
)


def frame(spark, rows):
    return spark.createDataFrame(rows, "seq BIGINT, k STRING, v BIGINT")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_lag_and_running_max_match_brute_force(spark, rows):
    df = frame(spark, rows)
    lagged = {r.seq: r.prev_v for r in lag_by_key(df, ["k"], ["seq"], ["v"]).collect()}
    maxed = {r.seq: r.m for r in running_max_before(df, ["k"], ["seq"], "v", "m").collect()}
    numbered = {r.seq: r.n for r in global_row_number(df, ["seq"], "n").collect()}
    last, best = {}, {}
    for pos, (seq, key, value) in enumerate(sorted(rows), start=1):
        assert lagged[seq] == last.get(key)
        assert maxed[seq] == best.get(key)
        assert numbered[seq] == pos
        last[key] = value
        if value is not None:
            best[key] = value if best.get(key) is None else max(best[key], value)
