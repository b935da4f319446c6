"""The closed-form poll replay agrees with a direct simulation of the poller."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import ingest

EPOCH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

history = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=4),  # row id
        st.integers(min_value=0, max_value=90_000_000),  # commit time, micros after the start
        st.sampled_from([None, 0, -1, 5, 10, 10, 15, 20, 30, 40]),  # update time
    ),
    min_size=1,
    max_size=25,
)


def simulate(rows, interval_us=10_000_000):
    """Poll every interval: hold each id's latest committed version, read rows above the cursor."""
    t0 = min(c for _, c, _ in rows)
    t1 = max(c for _, c, _ in rows)
    last = (t1 - t0) // interval_us + 1
    cursor, delivered, trace = 0, [], []
    for k in range(last + 1):
        now = t0 + k * interval_us
        held = {}
        for seq, (rid, c, u) in enumerate(rows):
            if c <= now and (rid not in held or (c, seq) >= (held[rid][0], held[rid][1])):
                held[rid] = (c, seq, u)
        read = [(rid, u) for rid, (_, _, u) in held.items() if u is not None and u > cursor]
        delivered += [(k, rid, u) for rid, u in read]
        cursor = max([cursor] + [u for _, u in read])
        trace.append((k, len(read), cursor))
    return sorted(delivered), trace


def frame(spark, rows):
    data = [
        (seq, rid, f"n{seq}", "D1", "D", 0, u, EPOCH + dt.timedelta(microseconds=c))
        for seq, (rid, c, u) in enumerate(rows)
    ]
    schema = (
        "seq BIGINT, id BIGINT, data_name STRING, data_code STRING, freq STRING, "
        "create_time BIGINT, update_time BIGINT, committed_at TIMESTAMP"
    )
    return spark.createDataFrame(data, schema)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=history)
def test_replay_matches_simulation(spark, rows):
    want_rows, want_trace = simulate(rows)
    df = frame(spark, rows)
    got_rows = sorted((r.poll, r.id, r.update_time) for r in ingest.poll_deliveries(df).collect())
    got_trace = sorted((r.poll, r.rows_read, r.cursor) for r in ingest.poll_trace(spark, df).collect())
    assert got_rows == want_rows
    assert got_trace == want_trace
