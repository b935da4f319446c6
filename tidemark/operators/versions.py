"""Versioned lookup tables: row versions of a keyed table, the latest row per key, lookups and pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scans import global_row_number

# About as many pairs of one key as a task lists in a join.
PAIRS_PER_PART = 1 << 20
VERSION_COLUMNS = ["seq", "id", "data_name", "data_code", "freq", "create_time", "update_time"]


def delivered_versions(versions: DataFrame, version: str = "update_time") -> DataFrame:
    """Versions an update-time poller can ever deliver: ``version`` not NULL and positive."""
    return versions.where(F.col(version).isNotNull() & (F.col(version) > 0))


def latest_per_key(
    versions: DataFrame,
    key: str | Sequence[str] = "data_code",
    version: str = "update_time",
    seq: str = "seq",
) -> DataFrame:
    """Keep, per key, the row with the greatest ``version``; ties go to the lowest ``seq``.

    Written as ``row_number() = 1`` so Catalyst plans a partial top-1
    (``WindowGroupLimit``) before the shuffle: a hot key is reduced to one row
    per input partition map-side, and NULL keys form one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc(), F.col(seq).asc())
    return versions.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def join_spread(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """An inner or left join on ``key`` in which no task has to list all pairs of a hot key.

    Keys with very many pairs are cut into parts: each row of ``left`` belongs to
    one part and meets a copy of every row of ``right``.  Adaptive execution does
    not split them, as it judges a task by the rows it reads, not by its pairs.
    """
    counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("_left")).join(right.groupBy(key).agg(F.count(F.lit(1)).alias("_right")), key)
    parts = F.least(F.ceil(F.col("_left") * F.col("_right") / PAIRS_PER_PART), F.col("_left"))
    hot = F.broadcast(counts.select(key, parts.alias("_parts")).where("_parts > 1"))
    part = F.pmod(F.xxhash64(*left.columns), F.coalesce("_parts", F.lit(1)))
    one_part = left.join(hot, key, "left").withColumn("_part", part).drop("_parts")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))
    copies = right.join(hot, key, "left").withColumn("_part", every_part).drop("_parts")
    return one_part.join(copies, [key, "_part"], how).drop("_part")


def left_join_versions(requests: DataFrame, versions: DataFrame, key: str = "data_code") -> DataFrame:
    """Every request joined to every version of its key; unmatched requests keep NULLs, and NULL keys never match."""
    return join_spread(requests, versions, key, "left")


def newest_first(version: str = "update_time", seq: str = "seq") -> Column:
    """What is greatest for the latest version: the greatest ``version``, of equals the lowest ``seq``."""
    return F.struct(version, -F.col(seq))


def with_valid_to(held: DataFrame) -> DataFrame:
    """Rows that their ``id`` held from ``committed_at`` on, as periods that end at the id's next one."""
    following = F.lead("committed_at").over(Window.partitionBy("id").orderBy("committed_at")).alias("valid_to")
    content = [c for c in held.columns if c not in ("id", "committed_at")]
    return held.select("id", F.col("committed_at").alias("valid_from"), following, *content)


def keyset_page(df: DataFrame, after: int, n: int = 10, key: str = "id", tiebreak: str = "seq") -> DataFrame:
    """The next ``n`` rows with ``key > after`` in (key, tiebreak) order, numbered ``pos`` 1..n.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its
    best ``n`` rows, so only ``n`` rows per partition are shuffled.
    """
    page = df.where(F.col(key) > F.lit(after)).orderBy(F.col(key), F.col(tiebreak)).limit(n)
    return page.withColumn("pos", F.row_number().over(Window.orderBy(key, tiebreak)).cast("bigint"))


def keyset_pages(df: DataFrame, page_size: int = 10, key: str = "id", tiebreak: str = "seq") -> DataFrame:
    """Every row with ``page``: the keyset page (of ``page_size`` rows in (key, tiebreak) order) it lands on.

    Equivalent to fetching pages after the last (key, tiebreak) of the
    previous page until one comes back empty, computed in one distributed pass.
    """
    ranked = global_row_number(df, [key, tiebreak], "_rank")
    return ranked.withColumn("page", (F.floor((F.col("_rank") - 1) / page_size) + 1).cast("bigint")).drop("_rank")


def drop_relanded_copies(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Keep the lowest ``seq`` of each group of rows equal in every other column (NULLs equal).

    An aggregation, so copies are merged map-side before the shuffle.
    """
    others = [c for c in df.columns if c != seq]
    return df.groupBy(*others).agg(F.min(seq).alias(seq)).select(*df.columns)
