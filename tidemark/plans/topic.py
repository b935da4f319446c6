"""Message-topic jobs over series records: decode, parse, quarantine, format and summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import topic as ops
from tidemark.sources.tables import SERIES_TOPIC, read_table

# DuckDB statements; records whose bytes are not valid UTF-8 are never valid series rows.
_DISTINCT_SQL = """
SELECT partition, "offset", any_value("timestamp") AS ts, any_value(value) AS value
FROM series_topic GROUP BY partition, "offset"
"""

SERIES_PARSE_SQL = f"""
WITH d AS (SELECT partition, "offset", ts, try(decode(value)) AS v FROM ({_DISTINCT_SQL}) r),
p AS (SELECT partition, "offset", ts, string_split(v, '|') AS f FROM d WHERE v IS NOT NULL),
t AS (SELECT partition, "offset", ts, f[1] AS code, f[2] AS day_text,
             regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS num, len(f) AS n FROM p)
SELECT partition, "offset", code, CAST(try_strptime(day_text, '%Y%m%d') AS DATE) AS day, TRY_CAST(num AS INTEGER) AS value
FROM t
WHERE n = 3 AND length(code) > 0 AND regexp_full_match(day_text, '[0-9]{{8}}')
  AND try_strptime(day_text, '%Y%m%d') IS NOT NULL
  AND strftime(try_strptime(day_text, '%Y%m%d'), '%Y%m%d') = day_text
  AND regexp_full_match(num, '[+-]?[0-9]+') AND TRY_CAST(num AS INTEGER) IS NOT NULL
"""

SERIES_MESSAGES_SQL = f"""
SELECT partition, "offset", CAST(NULL AS VARCHAR) AS key,
       code || '|' || strftime(day, '%Y%m%d') || '|' || CAST(value AS VARCHAR) AS value
FROM ({SERIES_PARSE_SQL}) s
"""

SERIES_LATEST_PER_CODE_SQL = f"""
WITH s AS ({SERIES_PARSE_SQL}),
t AS (SELECT partition, "offset", any_value("timestamp") AS ts FROM series_topic GROUP BY ALL)
SELECT code, day, value, partition, "offset" FROM s JOIN t USING (partition, "offset")
QUALIFY row_number() OVER (PARTITION BY code ORDER BY day DESC, ts DESC, partition DESC, "offset" DESC) = 1
"""

SERIES_DAYS_SQL = f"""
WITH s AS ({SERIES_PARSE_SQL}),
t AS (SELECT partition, "offset", any_value("timestamp") AS ts FROM series_topic GROUP BY ALL),
days AS (SELECT code, day, arg_max(value, row(ts, partition, "offset")) AS value, count(*) AS messages
         FROM s JOIN t USING (partition, "offset") GROUP BY code, day),
calendar AS (SELECT code, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days GROUP BY code)
SELECT code, day, value, coalesce(messages, 0) AS messages FROM calendar LEFT JOIN days USING (code, day)
"""

TOPIC_POSITIONS_SQL = """
SELECT partition, min("offset") AS first_offset, max("offset") AS last_offset, count(DISTINCT "offset") AS records
FROM series_topic GROUP BY partition
"""

SERIES_PERIODS_SQL = f"""
WITH d AS (SELECT code, day, value, unnest(['W', 'M', 'Q', 'Y']) AS freq FROM ({SERIES_DAYS_SQL}) s WHERE value IS NOT NULL),
p AS (SELECT code, freq, CAST(date_trunc(CASE freq WHEN 'W' THEN 'week' WHEN 'M' THEN 'month' WHEN 'Q' THEN 'quarter' ELSE 'year' END, day) AS DATE) AS period_start,
             count(*) AS days, arg_max(value, day) AS last_value, avg(value) AS mean_value FROM d GROUP BY ALL)
SELECT p.*, CAST(p.last_value AS BIGINT) - b.last_value AS change
FROM p LEFT JOIN p b ON b.code = p.code AND b.freq = p.freq AND p.period_start = b.period_start
  + CASE p.freq WHEN 'W' THEN INTERVAL 7 DAY WHEN 'M' THEN INTERVAL 1 MONTH WHEN 'Q' THEN INTERVAL 3 MONTH ELSE INTERVAL 1 YEAR END
"""


def topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERIES_TOPIC)


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as delivered, copies included, with key and value decoded as UTF-8."""
    return ops.decode_records(topic_table(spark, data_dir))


def topic_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: offset range and number of distinct records, for resuming a consumer."""
    return ops.topic_positions(topic_table(spark, data_dir))


def series_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ``code|yyyyMMdd|value`` messages as typed series rows, once per record."""
    return ops.parse_series(topic_table(spark, data_dir))


def series_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose message is not a valid series row, once per record."""
    return ops.series_rejects(topic_table(spark, data_dir))


def series_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed series rows formatted back into keyless topic messages."""
    return ops.series_messages(series_parse(spark, data_dir))


def series_latest_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest series value of each code, by day."""
    return ops.latest_per_code(ops.parse_series_with_time(topic_table(spark, data_dir)))


def series_publish_job(
    spark: SparkSession, data_dir: str, topic: str | None = None, kafka_options: dict | None = None
) -> DataFrame:
    """Publish parsed series rows to a topic as keyless ``code|yyyyMMdd|value`` messages.

    With ``topic`` and ``kafka_options`` (at least ``kafka.bootstrap.servers``)
    the messages are written with every replica acknowledging and no retries;
    the messages are returned either way.
    """
    messages = series_messages(spark, data_dir)
    if topic and kafka_options:
        from tidemark.sources.kafka import publish

        publish(messages, topic, kafka_options)
    return messages
