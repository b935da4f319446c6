"""Message-topic records: decode, deduplicate re-deliveries, parse series messages and report positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.series import decode_utf8, format_message, series_fields


def decode_records(records: DataFrame) -> DataFrame:
    """Records as delivered with key and value decoded from UTF-8; copies are kept."""
    return records.select(
        "partition",
        "offset",
        "timestamp",
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset): a re-delivered record is the same record."""
    return records.dropDuplicates(["partition", "offset"])


def _parsed(records: DataFrame) -> DataFrame:
    decoded = decode_records(distinct_records(records))
    valid, code, day, number = series_fields(F.col("value"))
    return decoded.select(
        "partition", "offset", "timestamp", "value",
        valid.alias("_valid"), code.alias("code"), day.alias("day"), number.alias("_number"),
    )


def parse_series(records: DataFrame) -> DataFrame:
    """Valid ``code|yyyyMMdd|value`` messages as ``partition, offset, code, day, value``."""
    return _parsed(records).where(F.col("_valid")).select(
        "partition", "offset", "code", "day", F.col("_number").alias("value")
    )


def parse_series_with_time(records: DataFrame) -> DataFrame:
    """Like :func:`parse_series`, keeping the record ``timestamp``."""
    return _parsed(records).where(F.col("_valid")).select(
        "partition", "offset", "timestamp", "code", "day", F.col("_number").alias("value")
    )


def series_rejects(records: DataFrame) -> DataFrame:
    """Distinct records whose message is not a valid series row: ``partition, offset, value``."""
    return _parsed(records).where(~F.coalesce(F.col("_valid"), F.lit(False))).select("partition", "offset", "value")


def series_or_rejects(records: DataFrame) -> DataFrame:
    """Every record once, with its time, as ``kind`` series (code, day, number) or reject (value)."""
    valid = F.coalesce("_valid", F.lit(False))
    return _parsed(records).select(
        "partition",
        "offset",
        "timestamp",
        *(F.when(valid, F.col(c)).alias(n) for c, n in (("code", "code"), ("day", "day"), ("_number", "number"))),
        F.when(~valid, F.col("value")).alias("value"),
        F.when(valid, F.lit("series")).otherwise(F.lit("reject")).alias("kind"),
    )


def series_messages(series: DataFrame) -> DataFrame:
    """Keyless messages for the topic: ``partition, offset, key, value`` of each series row."""
    return series.select(
        "partition",
        "offset",
        F.lit(None).cast("string").alias("key"),
        format_message(F.col("code"), F.col("day"), F.col("value")).alias("value"),
    )


def latest_per_code(series: DataFrame) -> DataFrame:
    """Per code, the row with the latest day; ties go to the later timestamp, partition, offset.

    ``row_number() = 1`` plans a partial top-1 before the shuffle, so a hot
    code is reduced map-side.
    """
    w = Window.partitionBy("code").orderBy(
        F.col("day").desc(), F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()
    )
    top = series.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return top.select("code", "day", "value", "partition", "offset")


def topic_positions(records: DataFrame) -> DataFrame:
    """Per partition: first and last offset and the number of distinct offsets read."""
    return records.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").cast("bigint").alias("records"),
    )


def every_day(days: DataFrame) -> DataFrame:
    """``code, day, value, messages`` for every day from a code's first to its last; 0 messages on days without one."""
    spans = days.groupBy("code").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("code", F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(days, ["code", "day"], "left")
    return filled.select("code", "day", "value", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"))


# Calendar periods by their letter: the unit to cut a day to, and the months or days from one period to the next.
PERIODS = {"W": ("week", "7 days"), "M": ("month", "1 month"), "Q": ("quarter", "3 months"), "Y": ("year", "1 year")}


def by_period(days: DataFrame) -> DataFrame:
    """Weekly, monthly, quarterly and yearly series from ``code, day, value`` with one row per code and day.

    ``change`` compares the last value with that of the calendar period just
    before; it is NULL if that one has no day with a value.
    """
    periods = F.array(
        *(
            F.struct(F.lit(freq).alias("freq"), F.trunc("day", unit).alias("period_start"))
            for freq, (unit, _) in PERIODS.items()
        )
    )
    sums = days.select("code", "day", "value", F.explode(periods).alias("period")).groupBy("code", "period").agg(
        F.count(F.lit(1)).alias("days"), F.max_by("value", "day").alias("last_value"), F.avg("value").alias("mean_value")
    )
    named = sums.select("code", "period.*", "days", "last_value", "mean_value")
    before = F.lag(F.struct("period_start", "last_value")).over(Window.partitionBy("code", "freq").orderBy("period_start"))
    following = F.coalesce(
        *(
            F.when(F.col("freq") == freq, (F.col("before.period_start") + F.expr(f"INTERVAL {step}")).cast("date"))
            for freq, (_, step) in PERIODS.items()
        )
    )
    change = F.when(following == F.col("period_start"), F.col("last_value").cast("long") - F.col("before.last_value"))
    return named.withColumn("before", before).withColumn("change", change).drop("before")
