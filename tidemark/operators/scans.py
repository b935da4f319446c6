"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to a
single task.  Here rows are sorted into ranges of (key, seq) of about equal
size, so a hot key covers several of them:

1. The scan runs inside each (key, range) group with a window, in parallel.
2. A key that crosses the border between two ranges carries one value over it.
   Their number is bounded by that of the ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.session import stored

SEGMENT = "_segment"
KEY = "_scan_key"


def order_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """(min, max) of an integer ``column`` over ``df``: one aggregate row reaches the driver."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0, 0
    return int(row["lo"]), int(row["hi"])


def place_among(value: Column, bounds: Column, longest: int) -> Column:
    """How many entries of the sorted array ``bounds`` (of at most ``longest``) are not above ``value``."""
    widths = F.array(*(F.lit(1 << i) for i in reversed(range(longest.bit_length()))))

    def step(at: Column, width: Column) -> Column:
        ahead = at + width
        fits = F.when(ahead <= F.size(bounds), F.element_at(bounds, F.least(ahead, F.size(bounds))) <= value)
        return F.when(fits, ahead).otherwise(at)

    return F.aggregate(widths, F.lit(0), step)


def _order(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with its key, stored in ranges of key and order that hold about as many rows each, numbered by ``SEGMENT``."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = df.withColumn(KEY, F.struct(*keys) if keys else F.struct(F.lit(0)))
    return stored(keyed.repartitionByRange(tasks, F.col(KEY), *_order(order)).withColumn(SEGMENT, F.spark_partition_id()), "ranges")


def _carried(ranges: DataFrame, summary: Column, carry: Callable[[str, WindowSpec], Column]) -> DataFrame:
    """What the keys that cross a border between ranges carry into each range, as ``_carry``.

    ``summary`` is taken of a key's rows in one range, and ``carry`` of its
    summaries in earlier ranges.  Only a range's last key can cross its border,
    so there are at most two rows per range.
    """
    last_keys = ranges.groupBy(SEGMENT).agg(F.max(KEY).alias(KEY)).select(KEY).distinct()
    parts = ranges.join(F.broadcast(last_keys), KEY, "left_semi").groupBy(KEY, SEGMENT).agg(summary.alias("_summary"))
    return parts.select(KEY, SEGMENT, carry("_summary", Window.partitionBy(KEY).orderBy(SEGMENT)).alias("_carry"))


def lag_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the previous row of the same key in ``order``.

    NULL keys form one group (the key is compared as a struct, so NULL equals NULL).
    """
    ranges = _ranges(df, keys, order)
    within = Window.partitionBy(KEY, SEGMENT).orderBy(*_order(order))
    previous = F.lag(F.struct(*values)).over(within)
    last = F.max_by(F.struct(*values), F.struct(*order))
    carry = _carried(ranges, last, lambda summary, earlier: F.lag(summary).over(earlier))
    out = ranges.withColumn("_previous", previous).join(F.broadcast(carry), [KEY, SEGMENT], "left")
    found = F.coalesce("_previous", F.when(F.row_number().over(within) == 1, F.col("_carry")))
    out = out.withColumn("_previous", found)
    return out.select(*df.columns, *(F.col("_previous")[v].alias(prefix + v) for v in values))


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same key (NULL if none)."""
    ranges = _ranges(df, keys, order)
    within = Window.partitionBy(KEY, SEGMENT).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, -1)
    carry = _carried(
        ranges, F.max(value), lambda summary, earlier: F.max(summary).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    )
    inner = ranges.withColumn(out, F.max(value).over(within)).join(F.broadcast(carry), [KEY, SEGMENT], "left")
    return inner.withColumn(out, F.greatest(F.col(out), F.col("_carry"))).select(*df.columns, out)


def global_row_number(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` over the whole frame.

    Rows are dealt to partitions by ranges that hold about as many rows each,
    however the order columns are spread, and stored with their place inside
    the partition.  A count per partition then gives each partition's offset.
    """
    ranges = df.repartitionByRange(*_order(order)).sortWithinPartitions(*_order(order))
    # The id holds the partition's number above bit 33 and the row's place below it.
    placed = stored(ranges.withColumn(SEGMENT, F.monotonically_increasing_id()), "ranges")
    part = F.shiftright(SEGMENT, 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.col(SEGMENT).bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_offset") + 1
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out, place.cast("bigint"))
        .drop(SEGMENT, "_part", "_offset")
    )
