"""Incremental ingestion by an update-time cursor, and what such a poller delivers and loses.

The poller model: a database table changes over time (its commit history is a
log of row versions with ``committed_at``).  Every ``interval`` a poll reads the
rows whose update time is strictly greater than a cursor, then moves the
cursor to the greatest update time read.  Everything here is computed in
closed form from the commit history, without looping over polls:

* the cursor after poll k is ``max(0, max update_time of the rows first
  visible at polls j <= k)``, a prefix maximum over polls;
* a version is delivered at the first poll that sees it, and only if its
  update time beats the cursor left by the previous poll; it is never read
  later, because the cursor only grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scans import global_row_number, lag_by_key, running_max_before

MICROS_PER_SECOND = 1_000_000


def incremental_scan(df: DataFrame, after: int = 0, cursor: str = "update_time") -> DataFrame:
    """Rows strictly newer than the cursor (NULL never qualifies); pushed to the scan as a filter."""
    return df.where(F.col(cursor) > F.lit(after))


def high_water_mark(df: DataFrame, after: int = 0, cursor: str = "update_time") -> DataFrame:
    """One row: the new cursor (greatest value read, or ``after`` when nothing was read) and rows_read."""
    read = incremental_scan(df, after, cursor)
    return read.agg(
        F.coalesce(F.max(cursor), F.lit(after)).cast("bigint").alias("cursor"),
        F.count(F.lit(1)).cast("bigint").alias("rows_read"),
    )


def change_order(df: DataFrame, after: int = 0, cursor: str = "update_time") -> DataFrame:
    """Rows newer than the cursor with ``pos``: their place, oldest change first (then id, then seq)."""
    return global_row_number(incremental_scan(df, after, cursor), [cursor, "id", "seq"], "pos")


def strict_cursor_losses(versions: DataFrame) -> DataFrame:
    """Versions a strict update-time cursor never delivers, even when polled after every commit.

    A version is lost when its update time is NULL or not positive
    (``no_time``), or when it is not greater than the update time of some
    version committed strictly earlier (``behind``).  Versions committed at the
    same instant are seen together, so the running maximum runs over distinct
    commit instants (pre-aggregated) and is then joined back.
    """
    instants = versions.groupBy("committed_at").agg(F.max("update_time").alias("_instant_max"))
    instants = instants.withColumn("_c", F.unix_micros("committed_at"))
    before = running_max_before(instants, [], ["_c"], "_instant_max", "_before").select("committed_at", "_before")
    joined = versions.join(before, "committed_at", "left")
    no_time = F.col("update_time").isNull() | (F.col("update_time") <= 0)
    behind = F.col("update_time") <= F.col("_before")
    return joined.where(no_time | behind).select(
        "seq",
        "id",
        "data_code",
        "update_time",
        "committed_at",
        F.when(no_time, F.lit("no_time")).otherwise(F.lit("behind")).alias("reason"),
    )


def poll_schedule(versions: DataFrame, interval_seconds: int = 10) -> tuple[int, int, int]:
    """(first poll time in epoch micros, index of the last poll, last commit in epoch micros).

    Polls run at ``T0 + interval * k`` from the earliest commit until a poll
    time passes the last commit.  One aggregate row reaches the driver.
    """
    row = versions.agg(
        F.unix_micros(F.min("committed_at")).alias("lo"), F.unix_micros(F.max("committed_at")).alias("hi")
    ).first()
    step = interval_seconds * MICROS_PER_SECOND
    return int(row["lo"]), (int(row["hi"]) - int(row["lo"])) // step + 1, int(row["hi"])


def _first_visible(versions: DataFrame, t0: int, step: int, t_last: int) -> DataFrame:
    """Versions held by the table at the first poll after their commit, with that poll as ``poll``.

    At an instant the table holds, per id, its version with the greatest
    commit time not after that instant (the last landed of equal commit
    times); a version overwritten before any poll is never seen.
    """
    held = (
        versions.groupBy("id", "committed_at")
        .agg(F.max_by(F.struct(*[c for c in versions.columns if c not in ("id", "committed_at")]), "seq").alias("_v"))
        .select("id", "committed_at", "_v.*")
        .withColumn("_c", F.unix_micros("committed_at"))
        .withColumn("_neg_c", -F.col("_c"))
    )
    with_next = lag_by_key(held, ["id"], ["_neg_c"], ["_c"], prefix="_next")
    poll = F.expr(f"(_c - {t0} + {step - 1}) div {step}")
    return (
        with_next.withColumn("poll", poll)
        .where(F.col("_next_c").isNull() | (F.col("_next_c") > F.lit(t0) + F.col("poll") * F.lit(step)))
        .drop("_neg_c", "_next_c")
    )


def _cursor_before(visible: DataFrame, last: int) -> DataFrame:
    """Per poll with visible rows: the cursor left by all earlier polls (``_cursor_before``)."""
    per_poll = visible.groupBy("poll").agg(F.max("update_time").alias("_poll_max"))
    prior = running_max_before(per_poll, [], ["poll"], "_poll_max", "_prior")
    return prior.select("poll", "_poll_max", F.greatest(F.col("_prior"), F.lit(0)).alias("_cursor_before"))


def poll_deliveries(versions: DataFrame, interval_seconds: int = 10, overlap_seconds: int = 0) -> DataFrame:
    """Rows each poll delivers: ``poll, id, data_code, data_name, freq, create_time, update_time``.

    With ``overlap_seconds > 0`` each poll re-reads that many seconds behind
    the cursor and drops rows already delivered, so a late commit carrying an
    already-passed time is still caught.  The cursor itself is the same either
    way: rows at or below it never raise it.  Times of 0 or less are never
    delivered.
    """
    t0, last, t_last = poll_schedule(versions, interval_seconds)
    step = interval_seconds * MICROS_PER_SECOND
    visible = _first_visible(versions, t0, step, t_last)
    cursors = _cursor_before(visible, last)
    read = visible.join(cursors, "poll").where(
        F.col("update_time") > F.col("_cursor_before") - F.lit(overlap_seconds)
    )
    cols = ["poll", "id", "data_code", "data_name", "freq", "create_time", "update_time"]
    if overlap_seconds > 0:
        content = [c for c in cols if c != "poll"]
        read = read.where(F.col("update_time") > 0).groupBy(*content).agg(F.min("poll").alias("poll"))
    return read.select(*cols)


def poll_trace(spark: SparkSession, versions: DataFrame, interval_seconds: int = 10) -> DataFrame:
    """One row per poll: ``poll, polled_at, rows_read, cursor`` (the cursor after that poll)."""
    t0, last, t_last = poll_schedule(versions, interval_seconds)
    step = interval_seconds * MICROS_PER_SECOND
    visible = _first_visible(versions, t0, step, t_last)
    cursors = _cursor_before(visible, last)
    read_counts = (
        visible.join(cursors, "poll")
        .where(F.col("update_time") > F.col("_cursor_before"))
        .groupBy("poll")
        .agg(F.count(F.lit(1)).alias("rows_read"), F.max("update_time").alias("_read_max"))
    )
    polls = spark.range(0, last + 1).withColumnRenamed("id", "poll").join(read_counts, "poll", "left")
    after = running_max_before(polls, [], ["poll"], "_read_max", "_earlier")
    return after.select(
        "poll",
        F.timestamp_micros(F.lit(t0) + F.col("poll") * F.lit(step)).alias("polled_at"),
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.greatest(F.col("_read_max"), F.col("_earlier"), F.lit(0)).cast("bigint").alias("cursor"),
    )
