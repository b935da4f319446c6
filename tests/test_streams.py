"""Streaming jobs equal their batch forms, whatever the micro-batch split, and resume without loss."""

from __future__ import annotations

import os
import threading
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_duckdb, rows_of_spark
from tidemark.operators import changelog
from tidemark.plans import dictionary, streams, topic
from tidemark.sources.tables import stream_folder, stream_table, table_path
from tidemark.streaming.runner import new_run, run_together, start_append


def land_parts(data_dir, name, folder, cuts, order="seq"):
    """Copy a table into ``folder`` as one file per slice of ``order``, oldest slice first."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path(data_dir, name))
    table = table.sort_by(order) if order else table
    values = table.column(order).to_numpy()
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        mask = np.ones(len(values), dtype=bool)
        if bounds[i] is not None:
            mask &= values >= bounds[i]
        if bounds[i + 1] is not None:
            mask &= values < bounds[i + 1]
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.filter(pa.array(mask)), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def seq_cuts(data_dir, name, n):
    seqs = sorted(pq.read_table(table_path(data_dir, name), columns=["seq"]).column("seq").to_pylist())
    return [seqs[len(seqs) * k // n] for k in range(1, n)]


def stream_of(spark, data_dir, name, folder):
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    return stream_folder(spark, folder, schema, max_files_per_trigger=1)


# Where each table's files are cut, as shares of its rows: both lookup inputs apart from each other.
CUTS = {"sensor_lines": (0.3, 0.6), "dict_versions": (0.2, 0.7), "code_requests": (0.5, 0.8), "series_topic": (0.4, 0.5)}


@pytest.fixture
def folder_tables(sf_small, tmp_path):
    """A folder of tables, each a folder of files whose last one is landed later by calling the second value."""
    waiting = []
    for name, shares in CUTS.items():
        order = "offset" if name == "series_topic" else "seq"
        values = sorted(pq.read_table(table_path(sf_small, name), columns=[order]).column(order).to_pylist())
        staged, table = str(tmp_path / "staged" / name), str(tmp_path / "tables" / f"{name}.parquet")
        land_parts(sf_small, name, staged, [values[int(len(values) * s)] for s in shares], order=order)
        os.makedirs(table)
        *first, last = sorted(os.listdir(staged))
        for f in first:
            os.link(os.path.join(staged, f), os.path.join(table, f))
        waiting.append((os.path.join(staged, last), os.path.join(table, last)))

    def land(name: str = "") -> None:
        for paths in [w for w in waiting if name in w[1]]:
            os.link(*paths)
            waiting.remove(paths)

    return str(tmp_path / "tables"), land


def test_dict_latest_job_nets_to_view(spark, sf_small):
    changes = streams.dict_latest_job(spark, sf_small)
    assert rows_of_spark(changes) == rows_of_spark(
        dictionary.latest_changelog(spark, sf_small).drop("id")
    )
    want = dictionary.latest_per_key(spark, sf_small).drop("id")
    assert rows_of_spark(spark.table("dict")) == rows_of_spark(want)


def test_retractions_come_first_within_a_seq(spark, sf_small):
    rows = [(r.seq, r.is_add) for r in streams.left_join_changelog_stream(spark, sf_small).select("seq", "is_add").collect()]
    assert rows == sorted(rows) and not all(is_add for _, is_add in rows)


def test_dict_view_follows_the_running_job(spark, folder_tables):
    folders, (data_dir, land_rest) = new_run(spark, "dict-live"), folder_tables
    job = threading.Thread(target=streams.dict_latest_job, args=(spark, data_dir, folders, "200 milliseconds"))
    spark.catalog.dropTempView("dict")
    job.start()
    try:
        assert wait_for(lambda: spark.table("dict").count() > 0)
        before = spark.table("dict").agg(F.max("update_time")).first()[0]
        land_rest()
        assert wait_for(lambda: spark.table("dict").agg(F.max("update_time")).first()[0] > before)
    finally:
        for query in spark.streams.active:
            query.stop()
        job.join(60)


@pytest.mark.parametrize(
    "landed",
    [
        [("requests", 0, 20), ("versions", 0, 20)],
        [("versions", 0, 20), ("requests", 0, 20)],
        [("requests", 0, 6), ("versions", 0, 3), ("requests", 6, 20), ("versions", 3, 20)],
    ],
)
def test_one_input_runs_ahead_of_the_other(spark, landed):
    """Requests landed before and after the versions that answer them, with a restart after each file."""
    requests = spark.createDataFrame([(1, "a"), (3, "b"), (5, "a"), (8, "c"), (9, None), (12, "d"), (13, "=")], "seq LONG, line STRING")
    versions = spark.createDataFrame(
        [(2, 7, "a", 10), (4, 8, "b", 0), (6, 8, "b", 11), (7, 9, "a", 12), (10, 9, "c", 5), (11, 9, None, 5)], "seq LONG, id LONG, data_code STRING, update_time LONG"
    ).withColumns({"data_name": F.lit("n"), "create_time": F.lit(None).cast("long")})
    want = rows_of_spark(
        changelog.left_join_changelog(
            requests.select(F.col("seq").alias("request_seq"), F.col("line").alias("data_code")),
            versions.where("update_time > 0").select(F.col("seq").alias("version_seq"), "data_code", "data_name", "update_time"),
        )
    )
    found = {1: None, 3: None, 5: 2, 8: None, 9: None, 12: None, 13: None}
    source, job, lookup = (new_run(spark, name) for name in ("low", "low-join", "low-lookup"))
    tables = {"requests": requests, "versions": versions}
    for name, table in tables.items():
        table.limit(0).write.parquet(source.output(name))
    for side, low, high in landed:
        tables[side].where(F.col("seq").between(low, high - 1)).coalesce(1).write.mode("append").parquet(source.output(side))
        read = [spark.readStream.schema(t.schema).parquet(source.output(n)) for n, t in tables.items()]
        joined = streams.run_left_join_changelog(*read, job)
        looked_up = streams.run_lookup_at_request(*read, lookup)
    assert rows_of_spark(joined) == want
    assert {r.request_seq: r.version_seq for r in looked_up.collect()} == found


def test_long_numbers_next_to_nulls_keep_their_digits(spark):
    big = (1 << 62) + 1
    rows = [(big + i, big + i, "a", None if i % 2 else big, f'say "{i}"\n', big + i) for i in range(4)]
    source = new_run(spark, "digits")
    spark.createDataFrame(rows, "seq LONG, id LONG, data_code STRING, create_time LONG, data_name STRING, update_time LONG").write.parquet(source.output("v"))
    stream = spark.readStream.schema(spark.read.parquet(source.output("v")).schema).parquet(source.output("v"))
    added = streams.run_latest_changelog(stream, new_run(spark, "digits-job")).where("is_add")
    assert sorted((r.seq, r.id, r.data_code, r.create_time, r.data_name, r.update_time) for r in added.collect()) == rows


def test_lookup_job_fills_all_outputs(spark, sf_small):
    folders = new_run(spark, "lookup-test")
    streams.dict_lookup_job(spark, sf_small, folders)
    assert rows_of_spark(streams.latest_changes(spark, folders)) == rows_of_spark(dictionary.latest_changelog(spark, sf_small))
    tagged = spark.read.parquet(folders.output("tb_data"))
    lines = spark.read.parquet(table_path(sf_small, "code_requests"))
    assert rows_of_spark(tagged.select("seq", "data_code")) == rows_of_spark(lines.select("seq", "line"))
    assert tagged.where("label != 'tb_data' or id not between 0 and 99").count() == 0


def wait_for(condition, seconds=90):
    end = time.monotonic() + seconds
    while time.monotonic() < end:
        try:
            if condition():
                return True
        except Exception:  # an output may not exist yet
            pass
        time.sleep(0.5)
    return False


def test_lookup_job_grows_all_outputs_until_stopped(spark, folder_tables):
    folders, (data_dir, land_rest) = new_run(spark, "lookup-live"), folder_tables
    outputs = ("data_dict", "tb_data", "join")
    job = threading.Thread(target=streams.dict_lookup_job, args=(spark, data_dir, folders, "200 milliseconds"))
    job.start()

    def sizes():
        return [spark.read.parquet(folders.output(name)).count() for name in outputs]

    try:
        assert wait_for(lambda: min(sizes()) > 0)
        before = sizes()
        land_rest()
        assert wait_for(lambda: all(now > then for now, then in zip(sizes(), before, strict=True)))
    finally:
        mine = [q for q in spark.streams.active if q.name.endswith(folders.root.rsplit("-", 1)[-1])]
        for query in mine:
            query.stop()
        job.join(60)
    assert len(mine) == 3 and not job.is_alive()


def test_a_failing_query_stops_the_others(spark, sf_small):
    folders = new_run(spark, "failing")
    lines = stream_table(spark, sf_small, "sensor_lines").select("seq", "line")
    broken = lines.where(F.raise_error(F.lit("made to fail")).isNull())
    with pytest.raises(Exception, match="made to fail"):
        run_together("1 second", [lambda: start_append(lines, folders, "good", every="1 second"), lambda: start_append(broken, folders, "bad", every="1 second")])
    assert not [q for q in spark.streams.active if q.name.endswith(folders.root.rsplit("-", 1)[-1])]


def test_state_does_not_grow_with_the_number_of_batches(spark, tmp_path):
    """Ten micro-batches leave as many values in the state as one: the last of each sensor."""
    folder = str(tmp_path / "lines")
    for i in range(10):
        spark.range(20).select((F.col("id") + 20 * i).alias("seq"), F.concat(F.lit("s"), F.col("id"), F.lit(f",{i},{i}.5")).alias("line")).coalesce(1).write.mode("append").parquet(folder)
    folders = new_run(spark, "state-size")
    lines = stream_folder(spark, folder, spark.read.parquet(folder).schema, max_files_per_trigger=1)
    assert streams.run_jump_alerts(lines, folders).count() == 0
    assert spark.read.format("statestore").load(folders.checkpoint("alerts")).count() == 20


def test_series_stream_drops_redelivery_in_later_batch(spark, sf_small, tmp_path):
    folder = str(tmp_path / "topic")
    land_parts(sf_small, "series_topic", folder, [], order="offset")
    # The same records landed again later: every one is a re-delivery.
    os.link(os.path.join(folder, "part-0000.parquet"), os.path.join(folder, "part-0001.parquet"))
    os.utime(os.path.join(folder, "part-0001.parquet"), (2_000_000, 2_000_000))
    series, rejects = streams.run_series_parse(stream_of(spark, sf_small, "series_topic", folder), new_run(spark, "s"))
    assert rows_of_spark(series) == rows_of_spark(topic.series_parse(spark, sf_small))
    assert rows_of_spark(rejects) == rows_of_spark(topic.series_rejects(spark, sf_small))


def test_series_jobs_read_low_offsets_that_land_late(spark, sf_small, tmp_path):
    offsets = sorted(pq.read_table(table_path(sf_small, "series_topic"), columns=["offset"]).column("offset").to_pylist())
    folder = str(tmp_path / "topic")
    land_parts(sf_small, "series_topic", folder, [offsets[len(offsets) // 3], offsets[len(offsets) // 2]], order="offset")
    # The file with the lowest offsets comes after the others, and then once more.
    first, again = (os.path.join(folder, name) for name in ("part-0000.parquet", "part-0003.parquet"))
    pq.write_table(pq.read_table(first), again)
    os.utime(first, (2_000_000, 2_000_000))
    os.utime(again, (3_000_000, 3_000_000))
    series, rejects = streams.run_series_parse(stream_of(spark, sf_small, "series_topic", folder), new_run(spark, "s"))
    assert rows_of_spark(series) == rows_of_spark(topic.series_parse(spark, sf_small))
    assert rows_of_spark(rejects) == rows_of_spark(topic.series_rejects(spark, sf_small))
    days = streams.run_series_days(stream_of(spark, sf_small, "series_topic", folder), new_run(spark, "d"))
    assert rows_of_spark(days) == rows_of_duckdb(topic.SERIES_DAYS_SQL, sf_small)
