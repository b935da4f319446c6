"""Add/retract changelogs for the latest row per key and for a left join, and their netting.

A changelog row is ``seq, is_add`` plus the row added or retracted, where
``seq`` is the arrival number of the input row that caused the change.
Netting additions against retractions gives the current table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scans import lag_by_key, running_max_before
from tidemark.operators.versions import join_spread


def latest_changelog(
    versions: DataFrame,
    key: str = "data_code",
    version: str = "update_time",
    seq: str = "seq",
    columns: Sequence[str] = ("id", "data_code", "data_name", "create_time", "update_time"),
) -> DataFrame:
    """Changes that keep the latest version per key current, in ``seq`` order.

    A version wins when its key has no winner yet or its ``version`` is strictly
    greater than every earlier version of the key.  A win retracts the previous
    winner and adds itself, both at the winner's ``seq``.
    """
    cols = list(columns)
    rows = versions.select(seq, *dict.fromkeys([key, version, *cols]))
    best = running_max_before(rows, [key], [seq], version, "_best")
    winners = best.where(F.col("_best").isNull() | (F.col(version) > F.col("_best"))).drop("_best")
    with_prev = lag_by_key(winners, [key], [seq], [seq, *[c for c in cols if c != key]], prefix="_old_")
    # Each win yields its retraction (if there was a winner before) and its
    # addition from the same row, so the scan above runs once.
    retract = F.struct(
        F.col(seq).alias(seq),
        F.lit(False).alias("is_add"),
        *[(F.col(key) if c == key else F.col("_old_" + c)).alias(c) for c in cols],
    )
    add = F.struct(F.col(seq).alias(seq), F.lit(True).alias("is_add"), *[F.col(c).alias(c) for c in cols])
    changes = F.when(F.col("_old_" + seq).isNotNull(), F.array(retract, add)).otherwise(F.array(add))
    return with_prev.select(F.inline(changes))


def matched_pairs(
    requests: DataFrame,
    versions: DataFrame,
    key: str = "data_code",
    columns: Sequence[str] = ("data_name", "update_time"),
) -> DataFrame:
    """The addition of every matching (request, version) pair, at the later of their two seqs."""
    return join_spread(requests, versions, key).select(
        F.greatest("request_seq", "version_seq").alias("seq"), F.lit(True).alias("is_add"), "request_seq", "version_seq", key, *columns
    )


def _padded_row(at: str, is_add: bool, key: str, nulls: Sequence[Column]) -> Column:
    row = {"seq": F.col(at), "is_add": F.lit(is_add), "request_seq": F.col("request_seq"), "version_seq": F.lit(None).cast("bigint"), key: F.col(key)}
    return F.struct(*(value.alias(name) for name, value in row.items()), *nulls)


def _nulls(versions: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in columns]


def padded_requests(
    requests: DataFrame,
    versions: DataFrame,
    key: str = "data_code",
    columns: Sequence[str] = ("data_name", "update_time"),
) -> DataFrame:
    """NULL-padded rows of requests whose key has no earlier version, and their retractions.

    A padded row is added at the request's seq and retracted at the seq of the
    key's first version, if there is one.
    """
    first = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("version_seq").alias("_first"))
    padded = requests.join(first, key, "left").where(F.col("_first").isNull() | (F.col("_first") > F.col("request_seq")))
    add = _padded_row("request_seq", True, key, _nulls(versions, columns))
    retract = _padded_row("_first", False, key, _nulls(versions, columns))
    return padded.select(F.inline(F.when(F.col("_first").isNotNull(), F.array(add, retract)).otherwise(F.array(add))))


def withdrawn_requests(
    requests: DataFrame,
    versions: DataFrame,
    key: str = "data_code",
    columns: Sequence[str] = ("data_name", "update_time"),
) -> DataFrame:
    """Retractions of already padded ``requests`` whose key gets its first version among ``versions``."""
    first = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("version_seq").alias("_first"))
    return requests.join(first, key).select(F.inline(F.array(_padded_row("_first", False, key, _nulls(versions, columns)))))


def left_join_changelog(
    requests: DataFrame,
    versions: DataFrame,
    key: str = "data_code",
    columns: Sequence[str] = ("data_name", "update_time"),
) -> DataFrame:
    """Changelog of ``requests LEFT JOIN versions`` when both arrive interleaved by ``seq``.

    ``requests`` has ``request_seq`` and ``key``; ``versions`` has
    ``version_seq``, ``key`` and ``columns``.
    """
    return matched_pairs(requests, versions, key, columns).unionByName(padded_requests(requests, versions, key, columns))


def materialize(changelog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Net a changelog: one row per distinct value of ``columns`` with a positive count, as ``copies``.

    NULLs compare equal (grouping semantics); copies keep real duplicates.
    """
    counted = changelog.groupBy(*columns).agg(
        F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).cast("bigint").alias("copies")
    )
    return counted.where(F.col("copies") > 0)
