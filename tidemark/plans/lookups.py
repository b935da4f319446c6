"""Request-lookup jobs: join lookup requests to dictionary versions, as a table or a changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.tags import random_tag
from tidemark.functions.text import FULL_WIDTH, HALF_WIDTH, typed_alike
from tidemark.operators import changelog, versions
from tidemark.session import new_run_dir
from tidemark.sources.tables import CODE_REQUESTS, DICT_VERSIONS, read_table

_REQ = "SELECT seq AS request_seq, line AS data_code FROM code_requests"
_VER = "SELECT seq AS version_seq, data_code, data_name, update_time FROM dict_versions WHERE update_time > 0"

LEFT_JOIN_VERSIONS_SQL = f"""
SELECT r.request_seq, v.version_seq, r.data_code, v.data_name, v.update_time
FROM ({_REQ}) r LEFT JOIN ({_VER}) v ON r.data_code = v.data_code
"""

LEFT_JOIN_CHANGELOG_SQL = f"""
WITH r AS ({_REQ}), v AS ({_VER}),
f AS (SELECT data_code, min(version_seq) AS first_seq FROM v GROUP BY data_code),
padded AS (SELECT r.request_seq, r.data_code, f.first_seq FROM r LEFT JOIN f ON r.data_code = f.data_code
           WHERE f.first_seq IS NULL OR f.first_seq > r.request_seq)
SELECT greatest(r.request_seq, v.version_seq) AS seq, true AS is_add, r.request_seq, v.version_seq,
       r.data_code, v.data_name, v.update_time
FROM r JOIN v ON r.data_code = v.data_code
UNION ALL
SELECT request_seq, true, request_seq, NULL, data_code, NULL, NULL FROM padded
UNION ALL
SELECT first_seq, false, request_seq, NULL, data_code, NULL, NULL FROM padded WHERE first_seq IS NOT NULL
"""

CHANGELOG_MATERIALIZE_SQL = f"""
SELECT data_code, data_name, update_time, count(*) AS copies FROM ({LEFT_JOIN_VERSIONS_SQL}) j
GROUP BY ALL
"""

LATEST_LOOKUP_JOIN_SQL = f"""
WITH l AS (SELECT id, data_code, data_name, update_time FROM dict_versions WHERE update_time > 0
           QUALIFY row_number() OVER (PARTITION BY data_code ORDER BY update_time DESC, seq) = 1)
SELECT r.request_seq, r.data_code, l.id, l.data_name, l.update_time
FROM ({_REQ}) r LEFT JOIN l ON r.data_code = l.data_code
"""

LOOKUP_AT_REQUEST_SQL = f"""
SELECT r.request_seq, r.data_code, v.seq AS version_seq, v.id, v.data_name, v.update_time
FROM ({_REQ}) r LEFT JOIN (SELECT * FROM dict_versions WHERE update_time > 0) v
  ON v.data_code = r.data_code AND v.seq < r.request_seq
QUALIFY row_number() OVER (PARTITION BY r.request_seq ORDER BY v.update_time DESC NULLS LAST, v.seq) = 1
"""

UNMATCHED_REQUESTS_SQL = f"""
SELECT seq, line FROM code_requests r WHERE NOT EXISTS (SELECT 1 FROM ({_VER}) v WHERE v.data_code = r.line)
"""

_NARROWED = f"translate(text, '{FULL_WIDTH}', '{HALF_WIDTH.replace("'", "''")}')"

REQUEST_REPAIRS_SQL = f"""
WITH u AS (SELECT line, count(*) AS requests FROM ({UNMATCHED_REQUESTS_SQL}) r GROUP BY line),
l AS (SELECT * FROM dict_versions WHERE update_time > 0 AND data_code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY data_code ORDER BY update_time DESC, seq) = 1),
texts AS (SELECT line AS text FROM u UNION SELECT data_code FROM l),
alike AS (SELECT text, translate(trim({_NARROWED}, chr(32) || chr(9) || chr(13) || chr(10)),
                                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form FROM texts),
s AS (SELECT form, data_code, data_name FROM l JOIN alike ON text = data_code
      QUALIFY row_number() OVER (PARTITION BY form ORDER BY update_time DESC, seq) = 1)
SELECT line, requests, data_code, data_name FROM u JOIN alike ON text = line LEFT JOIN s USING (form)
"""

DEMAND_DAYS_SQL = """
WITH l AS (SELECT data_code, freq FROM dict_versions WHERE update_time > 0 AND data_code IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY data_code ORDER BY update_time DESC, seq) = 1)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, data_code IS NOT NULL AS known, freq,
       count(*) AS requests, count(DISTINCT line) AS codes
FROM code_requests LEFT JOIN l ON line = data_code GROUP BY ALL
"""


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup requests: the whole raw line is the requested code, untrimmed."""
    return read_table(spark, data_dir, CODE_REQUESTS).select(
        F.col("seq").alias("request_seq"), F.col("line").alias("data_code")
    )


def delivered_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.delivered_versions(read_table(spark, data_dir, DICT_VERSIONS))


def join_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_versions(spark, data_dir).select(
        F.col("seq").alias("version_seq"), "data_code", "data_name", "update_time"
    )


def left_join_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request joined to every version of its code; unmatched requests keep NULLs."""
    joined = versions.left_join_versions(requests(spark, data_dir), join_versions(spark, data_dir))
    return joined.select("request_seq", "version_seq", "data_code", "data_name", "update_time")


def left_join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request-to-versions left join as a changelog in arrival order."""
    return changelog.left_join_changelog(requests(spark, data_dir), join_versions(spark, data_dir))


def changelog_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left-join changelog netted into the current join result, counting copies."""
    return changelog.materialize(left_join_changelog(spark, data_dir), ["data_code", "data_name", "update_time"])


def latest_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request looked up against only the latest version of its code."""
    latest = versions.latest_per_key(delivered_versions(spark, data_dir)).select(
        "id", "data_code", "data_name", "update_time"
    )
    joined = requests(spark, data_dir).join(latest, "data_code", "left")
    return joined.select("request_seq", "data_code", "id", "data_name", "update_time")


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose code has no version at all (the NULL-padded rows of the join)."""
    reqs = read_table(spark, data_dir, CODE_REQUESTS).select("seq", "line")
    codes = delivered_versions(spark, data_dir).select(F.col("data_code").alias("line"))
    return reqs.join(codes, "line", "left_anti").select("seq", "line")


def request_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested codes that the dictionary lacks, each with its number of requests and the code it probably meant.

    That is the code that differs only in how it was typed; of several, the one updated last.
    """
    asked = unmatched_requests(spark, data_dir).groupBy("line").agg(F.count(F.lit(1)).alias("requests"))
    latest = versions.latest_per_key(delivered_versions(spark, data_dir).where(F.col("data_code").isNotNull()))
    meant = versions.latest_per_key(latest.withColumn("alike", typed_alike(F.col("data_code"))), "alike")
    joined = asked.withColumn("alike", typed_alike(F.col("line"))).join(meant, "alike", "left")
    return joined.select("line", "requests", "data_code", "data_name")


def tagged_requests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the raw request lines, each with a random tag in [0, 100), to the output ``tb_data`` and read it back.

    ``folder`` holds the output; another run with the same one adds to it.
    Without it a fresh folder under the checkpoint root is used.
    """
    output = f"{folder or new_run_dir(spark, 'tagged')}/tb_data"
    tagged = random_tag(read_table(spark, data_dir, CODE_REQUESTS), 100)
    tagged.select("seq", F.lit("tb_data").alias("label"), "id", F.col("line").alias("data_code")).write.mode("append").parquet(output)
    return spark.read.parquet(output)
