"""Streaming jobs over landed input files.

Every job takes streaming DataFrames and a :class:`RunFolders` (outputs and
checkpoints).  Running a job again with the same folders resumes where it
stopped: input already processed is skipped, state carries over, and no output
row is lost or repeated.

The ``(spark, data_dir)`` functions read the input tables as file streams.  By
default they run in a fresh folder under the session's checkpoint root, process
what has landed and stop.  Pass ``folders`` to resume, and ``every`` (such as
``"10 seconds"``) to keep running until the queries are stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.readings import READING_COLUMNS, with_reading_fields
from tidemark.functions.tags import random_tag
from tidemark.operators import changelog as changelog_ops
from tidemark.operators import topic as topic_ops
from tidemark.operators.readings import hourly_sums, parse_readings, reading_rejects, reading_spans, reporting_periods
from tidemark.operators.versions import delivered_versions, newest_first, with_valid_to
from tidemark.operators.versions import latest_per_key as latest_per_key_batch
from tidemark.sources.tables import (
    CODE_REQUESTS,
    DICT_VERSIONS,
    SENSOR_LINES,
    SERIES_TOPIC,
    path_exists,
    read_table,
    stream_table,
)
from tidemark.sources.text import NUMBERED, with_arrival, with_line_numbers
from tidemark.streaming.packs import join_packed, join_packs
from tidemark.streaming.runner import (
    RunFolders,
    buffered_rows,
    new_run,
    read_latest,
    read_output,
    run_together,
    start_append,
    start_updates,
    stream_output,
)
from tidemark.streaming.state import ALERT, alerts_by_key, winners_by_key

THRESHOLD = 10.0
# Seconds without a reading after which a sensor counts as silent.
SILENCE = 86400
LINE = "seq BIGINT, line STRING"
READING_SCHEMA = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"
LATEST_COLUMNS = ["id", "data_code", "data_name", "create_time", "update_time"]
LATEST_CHANGE = (
    "seq BIGINT, is_add BOOLEAN, since BIGINT, data_code STRING, update_time BIGINT, id BIGINT, data_name STRING, create_time BIGINT"
)
JOIN_CHANGE = "seq BIGINT, is_add BOOLEAN, request_seq BIGINT, version_seq BIGINT, data_code STRING, data_name STRING, update_time BIGINT"
FOUND = "request_seq BIGINT, data_code STRING, version_seq BIGINT, id BIGINT, data_name STRING, update_time BIGINT"
ENRICHED_SCHEMA = "request_seq BIGINT, data_code STRING, id BIGINT, data_name STRING, update_time BIGINT"
SERIES_RECORD = "partition INT, offset BIGINT, timestamp TIMESTAMP, code STRING, day DATE, number INT, value STRING, kind STRING"
# Input files taken into one micro-batch, so that a backlog is worked off in parts.
FILES_PER_BATCH = 1000


def _input(spark: SparkSession, data_dir: str, name: str, files_per_batch: int) -> DataFrame:
    return stream_table(spark, data_dir, name, files_per_batch)


# ---------------------------------------------------------------- sensor lines


def run_line_stream(lines: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """Land every line with its arrival number, byte for byte."""
    run_together(every, [lambda: start_append(lines.select("seq", "line"), folders, "lines", every=every)])
    return read_output(lines.sparkSession, folders, "lines", LINE)


def run_parse_readings(lines: DataFrame, folders: RunFolders, every: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse a line stream: readings and a quarantine of malformed lines, one sink split by kind."""
    parsed = with_reading_fields(lines.select("seq", "line"))
    kind = F.when(F.col("_ok"), F.lit("reading")).otherwise(F.lit("reject")).alias("kind")
    both = parsed.select(*READING_COLUMNS, "line", kind)
    run_together(every, [lambda: start_append(both, folders, "parsed", ["kind"], every)])
    out = read_output(lines.sparkSession, folders, "parsed", f"{READING_SCHEMA}, line STRING, kind STRING")
    return out.where("kind = 'reading'").select(*READING_COLUMNS), out.where("kind = 'reject'").select("seq", "line")


def _quarantine(lines: DataFrame, folders: RunFolders, every: str | None) -> Callable[[], StreamingQuery]:
    return lambda: start_append(reading_rejects(lines), folders, "rejects", every=every)


def rejected_lines(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """The quarantine of malformed lines that a sensor job has filled."""
    return read_output(spark, folders, "rejects", LINE)


def first_reading_seq(lines: DataFrame, folders: RunFolders) -> int:
    """The seq of the first well-formed reading among ``lines`` (a batch frame), as it was when the job first started."""
    spark, path = lines.sparkSession, folders.output("first_reading")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        first = parse_readings(lines).agg(F.min("seq").alias("seq")).first()["seq"]
        if first is None:
            raise ValueError("no well-formed reading has landed yet: start the job once one has")
        spark.createDataFrame([(first,)], "seq BIGINT").write.mode("append").parquet(path)
    return spark.read.parquet(path).first()["seq"]


def run_jump_alerts(
    lines: DataFrame,
    folders: RunFolders,
    first_seq: int | None = None,
    threshold: float = THRESHOLD,
    quarantine: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Alerts over a stream of sensor lines, appended once.

    With ``first_seq``, the number of the job's first reading, new sensors are
    compared with 0.0 and only that reading is exempt; without it, each
    sensor's first reading only sets its state.
    """
    readings = parse_readings(lines).where(F.length("id") > 0).select("seq", "id", "temperature")
    alerts = alerts_by_key(readings, threshold, first_seq)
    starts = [lambda: start_append(alerts, folders, "alerts", every=every)]
    run_together(every, starts + ([_quarantine(lines, folders, every)] if quarantine else []))
    return read_output(lines.sparkSession, folders, "alerts", ALERT)


def run_sensor_hours(lines: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """Readings per sensor and hour of measurement, kept current as lines arrive."""
    sums = hourly_sums(parse_readings(lines).where(F.length("id") > 0))
    run_together(every, [lambda: start_updates(sums, folders, "hours", every), _quarantine(lines, folders, every)])
    return read_latest(lines.sparkSession, folders, "hours", ["id", "hour"]).select(
        "id", "hour", "readings", F.col("least").alias("min_temperature"), F.col("greatest").alias("max_temperature"),
        (F.col("total") / F.when(F.col("finite") > 0, F.col("finite"))).alias("mean_temperature"),
    )


def run_sensor_outages(lines: DataFrame, folders: RunFolders, every: str | None = None, silence: int = SILENCE) -> DataFrame:
    """When each sensor was reporting, kept current as lines arrive: a late one may extend, join or add periods.

    A job must be resumed with the ``silence`` it was started with.
    """
    spans = reading_spans(parse_readings(lines).where(F.length("id") > 0), silence)
    run_together(every, [lambda: start_updates(spans, folders, "spans", every), _quarantine(lines, folders, every)])
    return reporting_periods(read_latest(lines.sparkSession, folders, "spans", ["id", "slot"]), silence)


def line_stream(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sensor lines read as a file stream and landed with their arrival numbers."""
    return run_line_stream(_input(spark, data_dir, SENSOR_LINES, files_per_batch), folders or new_run(spark, "line_stream"), every)


def parse_readings_stream(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Readings parsed from the sensor line stream (malformed lines go to the quarantine output)."""
    return run_parse_readings(_input(spark, data_dir, SENSOR_LINES, files_per_batch), folders or new_run(spark, "parse_readings"), every)[0]


def jump_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    quarantine: bool = False,
) -> DataFrame:
    """Jump alerts (job-wide first exemption) computed continuously over the sensor line stream."""
    folders = folders or new_run(spark, "jump_alerts")
    first_seq = first_reading_seq(read_table(spark, data_dir, SENSOR_LINES), folders)
    lines = _input(spark, data_dir, SENSOR_LINES, files_per_batch)
    return run_jump_alerts(lines, folders, first_seq, quarantine=quarantine, every=every)


def jump_alerts_per_key_stream(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Per-sensor jump alerts computed continuously over the sensor line stream."""
    lines = _input(spark, data_dir, SENSOR_LINES, files_per_batch)
    return run_jump_alerts(lines, folders or new_run(spark, "jump_alerts_per_key"), every=every)


def jump_alert_job(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Whole alert job: line stream, parse with quarantine, append alerts, resume after a stop."""
    return jump_alerts_stream(spark, data_dir, folders or new_run(spark, "jump_alert_job"), every, files_per_batch, quarantine=True)


def sensor_hourly_job(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Hourly minimum, maximum and mean temperature of every sensor, however late its readings arrive."""
    return run_sensor_hours(_input(spark, data_dir, SENSOR_LINES, files_per_batch), folders or new_run(spark, "sensor_hours"), every)


def sensor_outage_job(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """When every sensor was reporting and when it fell silent for more than a day, late readings included."""
    return run_sensor_outages(_input(spark, data_dir, SENSOR_LINES, files_per_batch), folders or new_run(spark, "sensor_outages"), every)


def run_text_ingest(lines: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """Land the lines of text files (see :mod:`tidemark.sources.text`) with arrival numbers that never change."""
    run_together(every, [lambda: start_append(with_arrival(lines), folders, "numbered", every=every)])
    return with_line_numbers(read_output(lines.sparkSession, folders, "numbered", NUMBERED))


# ---------------------------------------------------------- dictionary streams


def _data_dict(versions: DataFrame, folders: RunFolders, every: str | None) -> Callable[[], StreamingQuery]:
    """Start the latest-version-per-code changelog as output ``data_dict``."""
    changes = winners_by_key(delivered_versions(versions), columns=("id", "data_name", "create_time"))
    return lambda: start_append(changes, folders, "data_dict", every=every)


def latest_changes(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """The changelog that output ``data_dict`` holds."""
    return read_output(spark, folders, "data_dict", LATEST_CHANGE).select("seq", "is_add", *LATEST_COLUMNS)


def run_latest_changelog(versions: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """Latest-version-per-code changelog over a version stream."""
    run_together(every, [_data_dict(versions, folders, every)])
    return latest_changes(versions.sparkSession, folders)


def run_latest_upsert(versions: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """A table of the latest version per code, kept by upserts without retractions."""
    content = F.struct(*[c for c in LATEST_COLUMNS if c != "data_code"])
    latest = delivered_versions(versions).groupBy("data_code").agg(F.max_by(content, newest_first()).alias("latest"))
    run_together(every, [lambda: start_updates(latest, folders, "latest", every)])
    return read_latest(versions.sparkSession, folders, "latest", ["data_code"]).select("data_code", "latest.*").select(*LATEST_COLUMNS)


# The rows that the changelog at ``path`` has added more often than retracted.  As a view's
# text it is worked out anew for every query, so it shows what has been written by then.
DICT_VIEW_SQL = """
CREATE OR REPLACE TEMPORARY VIEW dict AS
SELECT data_code, data_name, create_time, update_time FROM parquet.`{path}`
GROUP BY id, data_code, data_name, create_time, update_time
HAVING sum(CASE WHEN is_add THEN 1 ELSE -1 END) > 0
"""


def run_dict_latest(versions: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """The latest-row job: views ``tb_data_dict`` (version stream) and ``dict`` (netted latest rows).

    View ``dict`` can be queried while the job runs, once a version has come.
    """
    spark = versions.sparkSession
    versions.createOrReplaceTempView("tb_data_dict")
    start = _data_dict(spark.table("tb_data_dict"), folders, every)

    def start_with_view() -> StreamingQuery:
        query = start()
        while query.isActive and latest_changes(spark, folders).isEmpty():
            query.awaitTermination(1)
        if latest_changes(spark, folders).isEmpty():
            latest_changes(spark, folders).select("data_code", "data_name", "create_time", "update_time").createOrReplaceTempView("dict")
        else:
            spark.sql(DICT_VIEW_SQL.format(path=folders.output("data_dict")))
        return query

    run_together(every, [start_with_view])
    return latest_changes(spark, folders).drop("id")


# Of each code, the row of its last update.  Like the view above, it shows what has been written by then.
SOURCE_VIEW_SQL = """
CREATE OR REPLACE TEMPORARY VIEW dict AS
SELECT data_code, latest.id, latest.data_name, latest.create_time, latest.update_time, rows_read
FROM (SELECT data_code, max_by(latest, batch_number) AS latest, max(rows_read) AS rows_read FROM parquet.`{path}` GROUP BY data_code)
"""


def run_dict_source(rows: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """The latest row per code among the changed rows of a database table, and how many were read.

    View ``dict`` can be queried while the job runs, once rows have come.
    """
    spark, path = rows.sparkSession, folders.output("latest")
    content = F.struct("id", "data_name", "create_time", "update_time")
    latest = F.max_by(content, newest_first(seq="id")).alias("latest")

    def start_with_view() -> StreamingQuery:
        totals = rows.groupBy("data_code").agg(latest, F.count(F.lit(1)).alias("rows_read"))
        query = start_updates(totals, folders, "latest", every)
        while query.isActive and not path_exists(spark, f"{path}/_SUCCESS"):
            query.awaitTermination(1)
        if path_exists(spark, f"{path}/_SUCCESS"):
            spark.sql(SOURCE_VIEW_SQL.format(path=path))
        else:  # there was nothing to read
            totals = spark.createDataFrame([], rows.schema).groupBy("data_code").agg(latest, F.count(F.lit(1)).alias("rows_read"))
            totals.select("data_code", "latest.*", "rows_read").createOrReplaceTempView("dict")
        return query

    run_together(every, [start_with_view])
    return spark.table("dict")


def run_dict_history(versions: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """What every dictionary row held from when to when."""
    content = ["data_name", "data_code", "freq", "create_time", "update_time"]
    held = versions.groupBy("id", "committed_at").agg(F.max_by(F.struct(*content), "seq").alias("held"))
    run_together(every, [lambda: start_updates(held, folders, "history", every)])
    history = read_latest(versions.sparkSession, folders, "history", ["id", "committed_at"])
    return with_valid_to(history.select("id", "committed_at", "held.*"))


def latest_changelog_stream(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Continuous latest-version-per-code changelog over the version log read as a stream."""
    return run_latest_changelog(_input(spark, data_dir, DICT_VERSIONS, files_per_batch), folders or new_run(spark, "latest_changelog"), every)


def latest_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """A table of the latest version per code maintained by upserts from the version stream."""
    return run_latest_upsert(_input(spark, data_dir, DICT_VERSIONS, files_per_batch), folders or new_run(spark, "latest_upsert"), every)


def dict_latest_job(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Whole latest-row job: version stream to a retracting changelog of the ``dict`` view."""
    return run_dict_latest(_input(spark, data_dir, DICT_VERSIONS, files_per_batch), folders or new_run(spark, "dict_latest"), every)


def dict_history_job(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """A history of the dictionary: one period per row id and commit, corrected when a commit arrives late."""
    return run_dict_history(_input(spark, data_dir, DICT_VERSIONS, files_per_batch), folders or new_run(spark, "dict_history"), every)


# ------------------------------------------------------------- lookup streams
#
# Requests and versions may run ahead of each other.  What can no longer change
# is appended; what a request finds if no more versions come is worked out from
# the join's state when the result is read.


def _key(code: Column) -> Column:
    """A join key that is never null, so that requests without a code stay in the join's state."""
    return F.coalesce(F.concat(F.lit("="), code), F.lit("-"))


def _code_of(key: str) -> Column:
    return F.when(F.col(key) != "-", F.expr(f"substring({key}, 2)"))


def _asked(requests: DataFrame) -> DataFrame:
    return requests.select(_key(F.col("line")).alias("key"), F.col("seq").alias("request_seq"))


def _offered(rows: DataFrame) -> DataFrame:
    """Rows of a code by their join key; those without a code answer no request."""
    return rows.where(F.col("data_code").isNotNull()).withColumn("key", _key(F.col("data_code"))).drop("data_code")


def _waiting(spark: SparkSession, folders: RunFolders, name: str) -> DataFrame:
    """``key, request_seq`` of every request in the state of the lookup ``name``."""
    return buffered_rows(spark, folders, name).select("key", F.inline("left"))


def _answers(versions: DataFrame, folders: RunFolders) -> DataFrame:
    """What versions change in the join with requests of their ``key``, by ``kind``; output ``data_dict`` tells the first of each code."""
    changes = stream_output(versions.sparkSession, folders, "data_dict", LATEST_CHANGE)
    # A code's first version withdraws the NULL-padded rows of earlier requests, which are added here as well.
    first = changes.where("is_add and since is null").select(
        F.col("seq").alias("version_seq"), "data_code", F.explode(F.array(F.lit("padded"), F.lit("withdrawn"))).alias("kind")
    )
    every_version = delivered_versions(versions).select(
        F.col("seq").alias("version_seq"), "data_code", "data_name", "update_time", F.lit("matched").alias("kind")
    )
    return _offered(every_version.unionByName(first, allowMissingColumns=True))


def _start_join_changes(requests: DataFrame, versions: DataFrame, folders: RunFolders, every: str | None) -> StreamingQuery:
    """Start output ``join``; it needs output ``data_dict``."""
    pairs = join_packed(_asked(requests), _answers(versions, folders)).where("kind = 'matched' or version_seq > request_seq")
    joined = pairs.select(
        F.when(F.col("kind") == "padded", F.col("request_seq")).otherwise(F.greatest("request_seq", "version_seq")).alias("seq"),
        (F.col("kind") != "withdrawn").alias("is_add"), "request_seq", F.when(F.col("kind") == "matched", F.col("version_seq")).alias("version_seq"),
        _code_of("key").alias("data_code"), "data_name", "update_time",
    )
    return start_append(joined, folders, "join", every=every)


def unanswered(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """The NULL-padded rows of requests in the state of ``join`` whose code has no version so far."""
    known = latest_changes(spark, folders).select(_key(F.col("data_code")).alias("key")).where("data_code is not null").distinct()
    waiting = _waiting(spark, folders, "join").join(known, "key", "left_anti")
    return waiting.select(
        F.col("request_seq").alias("seq"), F.lit(True).alias("is_add"), "request_seq", F.lit(None).cast("bigint").alias("version_seq"),
        _code_of("key").alias("data_code"), F.lit(None).cast("string").alias("data_name"), F.lit(None).cast("bigint").alias("update_time"),
    )


def join_changes(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """The changes of output ``join``, and the NULL-padded rows of requests whose code has no version so far."""
    return read_output(spark, folders, "join", JOIN_CHANGE).unionByName(unanswered(spark, folders))


def run_left_join_changelog(requests: DataFrame, versions: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """Request-to-versions left-join changelog over two streams sharing one seq scale, in ``seq`` order.

    Within one seq, retractions come first.
    """
    run_together(every, [_data_dict(versions, folders, every)], [lambda: _start_join_changes(requests, versions, folders, every)])
    return join_changes(requests.sparkSession, folders).orderBy("seq", "is_add")


def _start_lookups(requests: DataFrame, folders: RunFolders, every: str | None) -> StreamingQuery:
    """Start output ``found``: requests that fall between two winning versions of their code, or before the first."""
    changes = stream_output(requests.sparkSession, folders, "data_dict", LATEST_CHANGE).where("not is_add or since is null")
    # A retraction closes the time of the winner before; a first winner closes the time without one.
    was = [F.when(~F.col("is_add"), F.col(c)).alias(c) for c in ("id", "data_name", "update_time")]
    closed = _offered(changes.select(F.col("since").alias("version_seq"), F.col("seq").alias("until"), "data_code", *was))
    during = "request_seq < until and (version_seq is null or version_seq < request_seq)"
    found = join_packed(_asked(requests), closed).where(during)
    return start_append(found.select("request_seq", _code_of("key").alias("data_code"), "version_seq", "id", "data_name", "update_time"), folders, "found", every=every)


def lookups_at_request(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """The lookups of output ``found``, and those that are right unless an older version still comes."""
    winners = read_output(spark, folders, "data_dict", LATEST_CHANGE).where("is_add and data_code is not null")
    fields = F.struct(F.col("seq").alias("version_seq"), "id", "data_name", "update_time")
    latest = winners.groupBy(_key(F.col("data_code")).alias("key")).agg(F.max_by(fields, "seq").alias("latest"))
    waiting = _waiting(spark, folders, "found").join(latest, "key", "left").where("latest is null or latest.version_seq < request_seq")
    open_ended = waiting.select("request_seq", _code_of("key").alias("data_code"), "latest.*")
    return read_output(spark, folders, "found", FOUND).unionByName(open_ended)


def run_lookup_at_request(requests: DataFrame, versions: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """Each request with the version that was its code's latest when it arrived."""
    run_together(every, [_data_dict(versions, folders, every)], [lambda: _start_lookups(requests, folders, every)])
    return lookups_at_request(requests.sparkSession, folders)


def run_latest_lookup(requests: DataFrame, latest: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """Enrich a request stream from a fixed table of the latest versions (stream-static left join).

    The table is written to the job's folder at its first start and read from
    there ever after.
    """
    spark, snapshot = requests.sparkSession, folders.output("snapshot")
    if not path_exists(spark, f"{snapshot}/_SUCCESS"):
        latest.select("id", "data_code", "data_name", "update_time").write.mode("append").parquet(snapshot)
    fixed = spark.read.parquet(snapshot).dropDuplicates(["data_code"])
    lines = requests.select(F.col("seq").alias("request_seq"), F.col("line").alias("data_code"))
    out = lines.join(fixed, "data_code", "left").select("request_seq", "data_code", "id", "data_name", "update_time")
    run_together(every, [lambda: start_append(out, folders, "enriched", every=every)])
    return read_output(spark, folders, "enriched", ENRICHED_SCHEMA)


def run_dict_lookup(versions: DataFrame, requests: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """Three outputs from two streams, one checkpoint each: data_dict, tb_data and join.

    With ``every``, all three grow side by side; if one fails, the others stop.
    """
    tagged = random_tag(requests, 100).select("seq", F.lit("tb_data").alias("label"), "id", F.col("line").alias("data_code"))
    run_together(
        every,
        [_data_dict(versions, folders, every), lambda: start_append(tagged, folders, "tb_data", every=every)],
        [lambda: _start_join_changes(requests, versions, folders, every)],
    )
    return join_changes(requests.sparkSession, folders).orderBy("seq", "is_add")


NETTED = ["data_code", "data_name", "update_time"]
COUNTED_CHANGE = "is_add BOOLEAN, data_code STRING, data_name STRING, update_time BIGINT, copies BIGINT"


def _start_counted_changes(requests: DataFrame, versions: DataFrame, folders: RunFolders, every: str | None) -> StreamingQuery:
    """Start output ``join`` with equal changes counted: one row for a version and a pack of requests, not for every pair."""
    met = join_packs(_asked(requests), _answers(versions, folders)).select("key", "left", F.inline("right"))
    earlier = F.filter("left", lambda request: request["request_seq"] < F.col("version_seq"))
    copies = F.when(F.col("kind") == "matched", F.size("left")).otherwise(F.size(earlier)).cast("long")
    changes = met.select(
        (F.col("kind") != "withdrawn").alias("is_add"), _code_of("key").alias("data_code"), "data_name", "update_time", copies.alias("copies")
    )
    return start_append(changes.where("copies > 0"), folders, "join", every=every)


def run_netted_join(requests: DataFrame, versions: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """The left join's current rows with their number of copies, kept by adding up its changelog as it grows."""
    spark = requests.sparkSession

    def start_copies() -> StreamingQuery:
        changes = stream_output(spark, folders, "join", COUNTED_CHANGE)
        copies = changes.groupBy(*NETTED).agg(F.sum(F.when(F.col("is_add"), F.col("copies")).otherwise(-F.col("copies"))).alias("copies"))
        return start_updates(copies, folders, "copies", every)

    run_together(
        every, [_data_dict(versions, folders, every)], [lambda: _start_counted_changes(requests, versions, folders, every)], [start_copies]
    )
    return netted_join(spark, folders)


def netted_join(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """The table that :func:`run_netted_join` keeps; requests that found nothing so far count as well."""
    copies = read_latest(spark, folders, "copies", NETTED).where("copies > 0")
    return copies.unionByName(changelog_ops.materialize(unanswered(spark, folders), NETTED))


def run_demand_days(requests: DataFrame, versions: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """Requests and distinct codes per day and frequency of the requested code's latest version."""
    # Days since 1970 in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("day")
    asked = requests.groupBy(F.col("line").alias("data_code"), day).agg(F.count(F.lit(1)).alias("requests"))
    latest = delivered_versions(versions).where(F.col("data_code").isNotNull()).groupBy("data_code")
    winners = latest.agg(F.max_by(F.struct("freq"), newest_first()).alias("latest"))
    run_together(every, [lambda: start_updates(asked, folders, "asked", every), lambda: start_updates(winners, folders, "frequencies", every)])
    return demand_days(requests.sparkSession, folders)


def demand_days(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """The daily table as of the micro-batches done so far; a code's requests move with its latest version."""
    asked = read_latest(spark, folders, "asked", ["data_code", "day"])
    latest = read_latest(spark, folders, "frequencies", ["data_code"])
    joined = asked.join(latest, "data_code", "left")
    return joined.groupBy("day", F.col("latest").isNotNull().alias("known"), F.col("latest.freq").alias("freq")).agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("codes")
    )


def _requests_and_versions(spark: SparkSession, data_dir: str, files_per_batch: int) -> tuple[DataFrame, DataFrame]:
    return _input(spark, data_dir, CODE_REQUESTS, files_per_batch), _input(spark, data_dir, DICT_VERSIONS, files_per_batch)


def left_join_changelog_stream(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Continuous left-join changelog of the request stream against the version stream."""
    streams = _requests_and_versions(spark, data_dir, files_per_batch)
    return run_left_join_changelog(*streams, folders or new_run(spark, "left_join_changelog"), every)


def netted_join_stream(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """The left join of requests to versions as a table of distinct rows and copies, current after every micro-batch."""
    streams = _requests_and_versions(spark, data_dir, files_per_batch)
    return run_netted_join(*streams, folders or new_run(spark, "netted_join"), every)


def demand_daily_job(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """A daily table of lookup requests by the frequency of the requested code, corrected when its latest version changes."""
    streams = _requests_and_versions(spark, data_dir, files_per_batch)
    return run_demand_days(*streams, folders or new_run(spark, "demand_days"), every)


def latest_lookup_join_stream(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Requests streamed against a snapshot of the latest version per code, one row per request."""
    latest = latest_per_key_batch(delivered_versions(read_table(spark, data_dir, DICT_VERSIONS)))
    requests = _input(spark, data_dir, CODE_REQUESTS, files_per_batch)
    return run_latest_lookup(requests, latest, folders or new_run(spark, "latest_lookup"), every)


def asof_lookup_job(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Lookup requests enriched with what the dictionary said when they arrived."""
    streams = _requests_and_versions(spark, data_dir, files_per_batch)
    return run_lookup_at_request(*streams, folders or new_run(spark, "asof_lookup"), every)


def dict_lookup_job(
    spark: SparkSession,
    data_dir: str,
    folders: RunFolders | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Whole lookup job: latest changelog, tagged requests and the join changelog from two streams."""
    requests, versions = _requests_and_versions(spark, data_dir, files_per_batch)
    return run_dict_lookup(versions, requests, folders or new_run(spark, "dict_lookup"), every)


# -------------------------------------------------------------- topic streams


def run_topic_dump(records: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """Record every message as delivered (offset, key, value decoded); offsets live in the checkpoint."""
    run_together(every, [lambda: start_append(topic_ops.decode_records(records), folders, "records", every=every)])
    return read_output(
        records.sparkSession,
        folders,
        "records",
        "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING",
    )


def _series(records: DataFrame, folders: RunFolders, every: str | None) -> Callable[[], StreamingQuery]:
    """Start output ``series``: every record once, by position, as a series row or as a reject."""
    return lambda: start_append(topic_ops.series_or_rejects(records), folders, "series", ["kind"], every)


def _series_records(frame: DataFrame) -> DataFrame:
    return frame.where("kind = 'series'").select("partition", "offset", "timestamp", "code", "day", F.col("number").alias("value"))


def run_series_parse(records: DataFrame, folders: RunFolders, every: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse a topic stream into series rows and a quarantine; re-deliveries are dropped by position."""
    run_together(every, [_series(records, folders, every)])
    out = read_output(records.sparkSession, folders, "series", SERIES_RECORD)
    return _series_records(out).drop("timestamp"), out.where("kind = 'reject'").select("partition", "offset", "value")


def run_valued_days(records: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """The latest value and number of messages of every series and day that has any."""
    spark = records.sparkSession

    def start_days() -> StreamingQuery:
        rows = _series_records(stream_output(spark, folders, "series", SERIES_RECORD))
        latest = F.max_by("value", F.struct("timestamp", "partition", "offset")).alias("value")
        return start_updates(rows.groupBy("code", "day").agg(latest, F.count(F.lit(1)).alias("messages")), folders, "days", every)

    run_together(every, [_series(records, folders, every)], [start_days])
    return read_latest(spark, folders, "days", ["code", "day"])


def run_series_days(records: DataFrame, folders: RunFolders, every: str | None = None) -> DataFrame:
    """The latest value and number of messages of every series and day, days without messages included."""
    return topic_ops.every_day(run_valued_days(records, folders, every))


def topic_source(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    kafka_options: dict | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Topic records as a stream: subscribed from the earliest offset when ``topic`` and
    ``kafka_options`` are given, else replayed from the landed ``series_topic`` table
    (same columns as Spark's Kafka source)."""
    if topic and kafka_options:
        from tidemark.sources.kafka import read_topic_stream

        return read_topic_stream(spark, topic, kafka_options)
    return _input(spark, data_dir, SERIES_TOPIC, files_per_batch)


def topic_dump_job(
    spark: SparkSession, data_dir: str, folders: RunFolders | None = None, every: str | None = None, **source
) -> DataFrame:
    """Consume the topic records from the earliest offset and record each one as delivered."""
    return run_topic_dump(topic_source(spark, data_dir, **source), folders or new_run(spark, "topic_dump"), every)


def series_parse_stream(
    spark: SparkSession, data_dir: str, folders: RunFolders | None = None, every: str | None = None, **source
) -> DataFrame:
    """Series rows parsed from the topic stream, re-deliveries dropped, bad messages quarantined."""
    return run_series_parse(topic_source(spark, data_dir, **source), folders or new_run(spark, "series_parse"), every)[0]


def series_daily_job(
    spark: SparkSession, data_dir: str, folders: RunFolders | None = None, every: str | None = None, **source
) -> DataFrame:
    """One daily table of all series, later messages correcting earlier ones."""
    return run_series_days(topic_source(spark, data_dir, **source), folders or new_run(spark, "series_days"), every)


def series_period_job(
    spark: SparkSession, data_dir: str, folders: RunFolders | None = None, every: str | None = None, **source
) -> DataFrame:
    """Weekly, monthly, quarterly and yearly series from the topic's daily ones, with the change from period to period."""
    return topic_ops.by_period(run_valued_days(topic_source(spark, data_dir, **source), folders or new_run(spark, "series_periods"), every))
