"""Dictionary-table jobs: cursor scans, pages, filters, copies, poll replay and the latest row per code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changelog, ingest, versions
from tidemark.session import new_run_dir
from tidemark.sources.tables import DICT_VERSIONS, path_exists, read_table

VERSION_COLUMNS = versions.VERSION_COLUMNS
POLL_INTERVAL_SECONDS = 10
PAGE_SIZE = 10

# DuckDB statements stating what each job returns.

INCREMENTAL_SCAN_SQL = """
SELECT seq, id, data_name, data_code, freq, create_time, update_time FROM dict_versions WHERE update_time > 0
"""

HIGH_WATER_MARK_SQL = """
SELECT CAST(coalesce(max(update_time), 0) AS BIGINT) AS cursor, count(*) AS rows_read
FROM dict_versions WHERE update_time > 0
"""

CHANGE_ORDER_SQL = """
SELECT seq, id, data_name, data_code, freq, create_time, update_time,
       row_number() OVER (ORDER BY update_time, id, seq) AS pos
FROM dict_versions WHERE update_time > 0
"""

KEYSET_PAGE_SQL = """
SELECT seq, id, data_name, data_code, freq, create_time, update_time,
       row_number() OVER (ORDER BY id, seq) AS pos
FROM (SELECT * FROM dict_versions WHERE id > 0 ORDER BY id, seq LIMIT 10) t
"""

KEYSET_SCAN_ALL_SQL = """
SELECT seq, id, data_name, data_code, freq, create_time, update_time,
       (row_number() OVER (ORDER BY id, seq) - 1) // 10 + 1 AS page
FROM dict_versions
"""

FILTER_THRESHOLD_SQL = "SELECT seq, id, data_name FROM dict_versions WHERE id > 100"

FILTER_RANGE_SQL = """
SELECT seq, id, data_name, data_code, freq, create_time, update_time FROM dict_versions WHERE id > 50 AND id < 60
"""

DICT_VERSIONS_DEDUP_SQL = """
SELECT min(seq) AS seq, id, data_name, data_code, freq, create_time, update_time, committed_at
FROM dict_versions GROUP BY ALL
"""

STRICT_CURSOR_LOSSES_SQL = """
WITH i AS (SELECT committed_at, max(update_time) AS m FROM dict_versions GROUP BY committed_at),
b AS (SELECT committed_at, max(m) OVER (ORDER BY committed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM i)
SELECT v.seq, v.id, v.data_code, v.update_time, v.committed_at,
       CASE WHEN v.update_time IS NULL OR v.update_time <= 0 THEN 'no_time' ELSE 'behind' END AS reason
FROM dict_versions v JOIN b USING (committed_at)
WHERE v.update_time IS NULL OR v.update_time <= 0 OR v.update_time <= b.before
"""

_POLL_BASE_SQL = """
WITH bounds AS (SELECT min(epoch_us(committed_at)) AS t0, max(epoch_us(committed_at)) AS t1 FROM dict_versions),
held AS (
  SELECT *, epoch_us(committed_at) AS c FROM dict_versions
  QUALIFY row_number() OVER (PARTITION BY id, committed_at ORDER BY seq DESC) = 1),
nxt AS (SELECT *, lead(c) OVER (PARTITION BY id ORDER BY c) AS next_c FROM held),
vis AS (
  SELECT nxt.*, (c - t0 + 9999999) // 10000000 AS poll FROM nxt, bounds
  WHERE next_c IS NULL OR next_c > t0 + ((c - t0 + 9999999) // 10000000) * 10000000),
pp AS (SELECT poll, max(update_time) AS pm FROM vis GROUP BY poll),
cur AS (SELECT poll, pm, greatest(coalesce(max(pm) OVER (ORDER BY poll ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS before
        FROM pp),
readrows AS (SELECT vis.* FROM vis JOIN cur USING (poll) WHERE update_time > before)
"""

DICT_POLL_INGEST_SQL = _POLL_BASE_SQL + """
SELECT poll, id, data_code, data_name, freq, create_time, update_time FROM readrows
"""

POLL_CURSOR_TRACE_SQL = _POLL_BASE_SQL + """,
polls AS (SELECT range AS poll FROM bounds, range(0, (t1 - t0) // 10000000 + 2)),
counts AS (SELECT poll, count(*) AS n, max(update_time) AS rm FROM readrows GROUP BY poll)
SELECT poll, make_timestamp((SELECT t0 FROM bounds) + poll * 10000000) AS polled_at,
       coalesce(n, 0) AS rows_read,
       greatest(coalesce(max(rm) OVER (ORDER BY poll ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0), 0) AS cursor
FROM polls LEFT JOIN counts USING (poll)
"""

LATEST_PER_KEY_SQL = """
SELECT id, data_code, data_name, create_time, update_time FROM dict_versions WHERE update_time > 0
QUALIFY row_number() OVER (PARTITION BY data_code ORDER BY update_time DESC, seq) = 1
"""

DICT_VIEW_LATEST_SQL = """
SELECT data_code, data_name, create_time, update_time FROM dict_versions WHERE update_time > 0
QUALIFY row_number() OVER (PARTITION BY data_code ORDER BY update_time DESC, seq) = 1
"""

DICT_MIRROR_UPSERT_SQL = """
SELECT id, data_name, data_code, freq, create_time, update_time FROM dict_versions WHERE update_time > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_time DESC, seq) = 1
"""

LATEST_CHANGELOG_SQL = """
WITH v AS (SELECT * FROM dict_versions WHERE update_time > 0),
seen AS (SELECT *, max(update_time) OVER (PARTITION BY data_code ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM v),
winners AS (SELECT *, lag(seq) OVER (PARTITION BY data_code ORDER BY seq) AS prev_seq
            FROM seen WHERE best IS NULL OR update_time > best)
SELECT w.seq, true AS is_add, w.id, w.data_code, w.data_name, w.create_time, w.update_time FROM winners w
UNION ALL
SELECT w.seq, false, p.id, p.data_code, p.data_name, p.create_time, p.update_time
FROM winners w JOIN winners p ON p.seq = w.prev_seq
"""

LATEST_CHANGELOG_MATERIALIZE_SQL = """
SELECT id, data_code, data_name, create_time, update_time, CAST(1 AS BIGINT) AS copies FROM dict_versions WHERE update_time > 0
QUALIFY row_number() OVER (PARTITION BY data_code ORDER BY update_time DESC, seq) = 1
"""

DICT_LATEST_JOB_SQL = f"""
SELECT seq, is_add, data_code, data_name, create_time, update_time FROM ({LATEST_CHANGELOG_SQL}) c
"""


DICT_HISTORY_SQL = """
WITH kept AS (SELECT * FROM dict_versions
              QUALIFY row_number() OVER (PARTITION BY id, committed_at ORDER BY seq DESC) = 1)
SELECT id, committed_at AS valid_from, lead(committed_at) OVER (PARTITION BY id ORDER BY committed_at) AS valid_to,
       data_name, data_code, freq, create_time, update_time
FROM kept
"""


def dict_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DICT_VERSIONS)


def delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with a positive update time: the ones a poller can deliver."""
    return versions.delivered_versions(dict_versions(spark, data_dir))


def incremental_scan(spark: SparkSession, data_dir: str, after: int = 0) -> DataFrame:
    """Dictionary rows strictly newer than the cursor ``after``."""
    return ingest.incremental_scan(dict_versions(spark, data_dir), after).select(*VERSION_COLUMNS)


def high_water_mark(spark: SparkSession, data_dir: str, after: int = 0) -> DataFrame:
    """The cursor after reading rows newer than ``after``, and how many were read."""
    return ingest.high_water_mark(dict_versions(spark, data_dir), after)


def change_order(spark: SparkSession, data_dir: str, after: int = 0) -> DataFrame:
    """Rows newer than the cursor with their position, oldest change first."""
    return ingest.change_order(dict_versions(spark, data_dir).select(*VERSION_COLUMNS), after)


def keyset_page(spark: SparkSession, data_dir: str, after: int = 0, n: int = PAGE_SIZE) -> DataFrame:
    """The next page of ``n`` rows after row id ``after``, in id order."""
    return versions.keyset_page(dict_versions(spark, data_dir).select(*VERSION_COLUMNS), after, n)


def keyset_scan_all(spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every row with the number of the keyset page it is fetched on."""
    return versions.keyset_pages(dict_versions(spark, data_dir).select(*VERSION_COLUMNS), page_size)


def filter_threshold(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Id and name of rows whose id exceeds ``threshold``."""
    return dict_versions(spark, data_dir).select("seq", "id", "data_name").where(F.col("id") > threshold)


def filter_range(spark: SparkSession, data_dir: str, low: int = 50, high: int = 60) -> DataFrame:
    """Rows whose id lies strictly between ``low`` and ``high``."""
    df = dict_versions(spark, data_dir).select(*VERSION_COLUMNS)
    return df.where((F.col("id") > low) & (F.col("id") < high))


def dict_versions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions landed more than once, reduced to their first landing."""
    return versions.drop_relanded_copies(dict_versions(spark, data_dir))


def strict_cursor_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions a strict update-time cursor would never deliver, with the reason."""
    return ingest.strict_cursor_losses(dict_versions(spark, data_dir))


def poll_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each 10-second poll of the dictionary delivers, replayed from the commit history."""
    return ingest.poll_deliveries(dict_versions(spark, data_dir), POLL_INTERVAL_SECONDS)


def poll_cursor_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cursor and row count after every 10-second poll of the dictionary."""
    return ingest.poll_trace(spark, dict_versions(spark, data_dir), POLL_INTERVAL_SECONDS)


def incremental_scan_overlap(spark: SparkSession, data_dir: str, overlap_seconds: int = 1) -> DataFrame:
    """Poll deliveries when each poll re-reads ``overlap_seconds`` behind the cursor, dropping repeats."""
    return ingest.poll_deliveries(dict_versions(spark, data_dir), POLL_INTERVAL_SECONDS, overlap_seconds)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of each dictionary code, with its row id."""
    latest = versions.latest_per_key(delivered(spark, data_dir), "data_code", "update_time", "seq")
    return latest.select("id", "data_code", "data_name", "create_time", "update_time")


def latest_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additions and retractions that keep the latest version per code current."""
    return changelog.latest_changelog(delivered(spark, data_dir)).select(
        "seq", "is_add", "id", "data_code", "data_name", "create_time", "update_time"
    )


def latest_changelog_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-version changelog netted back into the current table."""
    return changelog.materialize(
        latest_changelog(spark, data_dir), ["id", "data_code", "data_name", "create_time", "update_time"]
    )


# Spark SQL over the view ``tb_data_dict``: per code, the content of its newest version (the first landed of equals).
DICT_VIEW_SQL = """
SELECT data_code, newest.data_name, newest.create_time, newest.update_time
FROM (
  SELECT data_code,
         max_by(struct(data_name, create_time, update_time), struct(update_time, -seq)) AS newest
  FROM tb_data_dict
  WHERE update_time > 0
  GROUP BY data_code
)
"""


def dict_view_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the version log as view ``tb_data_dict`` and the latest row per code as view ``dict``."""
    dict_versions(spark, data_dir).createOrReplaceTempView("tb_data_dict")
    spark.sql(DICT_VIEW_SQL).createOrReplaceTempView("dict")
    return spark.sql("SELECT * FROM dict")


def merge_into_mirror(rows: DataFrame, mirror_dir: str) -> DataFrame:
    """Add the versions that are newer than what the mirror holds of their id, and return the mirror.

    The mirror is a folder that only grows: of each id, its newest version
    counts.  Merging the same versions again adds nothing.
    """
    spark = rows.sparkSession
    newest = versions.latest_per_key(versions.delivered_versions(rows).select(*VERSION_COLUMNS), "id")
    if path_exists(spark, f"{mirror_dir}/_SUCCESS"):
        rank = versions.newest_first()
        held = spark.read.parquet(mirror_dir).groupBy("id").agg(F.max(rank).alias("held"))
        newest = newest.join(held, "id", "left").where(F.col("held").isNull() | (rank > F.col("held"))).select(*VERSION_COLUMNS)
    newest.write.mode("append").parquet(mirror_dir)
    return versions.latest_per_key(spark.read.parquet(mirror_dir), "id").drop("seq")


def dict_mirror_upsert(spark: SparkSession, data_dir: str, mirror_dir: str | None = None) -> DataFrame:
    """Merge the landed versions into a mirror table keyed by row id, keeping each id's newest version.

    Without ``mirror_dir`` a fresh mirror under the checkpoint root is used.
    """
    mirror = merge_into_mirror(dict_versions(spark, data_dir), mirror_dir or f"{new_run_dir(spark, 'mirror')}/rows")
    return mirror.select("id", "data_name", "data_code", "freq", "create_time", "update_time")


SHARED_CODES_SQL = """
SELECT data_code, count(DISTINCT id) AS ids, count(*) AS versions, min(id) AS first_id, max(id) AS last_id
FROM dict_versions WHERE update_time > 0 AND data_code IS NOT NULL
GROUP BY data_code HAVING count(DISTINCT id) > 1
"""


def shared_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary codes carried by more than one row id, with how many ids and versions.

    A lookup joins on the code, so every such code multiplies the join output;
    this report shows which codes do and by how much.  An aggregation, merged
    map-side before the shuffle.
    """
    rows = delivered(spark, data_dir).where(F.col("data_code").isNotNull())
    counted = rows.groupBy("data_code").agg(
        F.count_distinct("id").cast("bigint").alias("ids"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return counted.where(F.col("ids") > 1)
