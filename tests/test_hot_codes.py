"""Codes with very many requests and versions, and very many codes: right rows, with few entries in the state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from tidemark.operators import changelog
from tidemark.operators import versions as versions_module
from tidemark.plans import streams
from tidemark.streaming import state
from tidemark.streaming.runner import buffered_rows, new_run, read_output

VERSION = "seq LONG, id LONG, data_code STRING, data_name STRING, create_time LONG, update_time LONG"


def landed(spark, name, *parts):
    """A stream that reads one part after the other."""
    folder = new_run(spark, name).output("rows")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(parts[0].schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_codes_share_states(spark, monkeypatch):
    monkeypatch.setattr(state, "KEY_GROUPS", 4)
    rows = [(i, i, None if i % 50 == 0 else f"c{i * i % 97}", f"n{i}", None, 1 + i * 37 % 101) for i in range(900)]
    parts = [spark.createDataFrame(rows[at : at + 300], VERSION) for at in (0, 300, 600)]
    folders = new_run(spark, "shared-states")
    got = streams.run_latest_changelog(landed(spark, "many-codes", *parts), folders)
    assert rows_of_spark(got) == rows_of_spark(changelog.latest_changelog(spark.createDataFrame(rows, VERSION)))
    assert spark.read.format("statestore").load(folders.checkpoint("data_dict")).count() == 4


def hot_tables(spark):
    """1,000 requests of one code and 300 versions of it, both sides early and late, and a few of other codes."""
    requests = [(3 * i + 1000, "hot") for i in range(1000)] + [(5, "rare"), (6, "none"), (7, None)]
    versions = [(3 * i + 2001, i, "hot", f"n{i}", None, 1 + i * 37 % 101) for i in range(300)] + [(8, 900, "rare", None, None, 4), (9, 901, None, "x", None, 4)]
    return spark.createDataFrame(requests, "seq LONG, line STRING"), spark.createDataFrame(versions, VERSION)


def join_changelog(requests, versions):
    return changelog.left_join_changelog(
        requests.select(F.col("seq").alias("request_seq"), F.col("line").alias("data_code")),
        versions.select(F.col("seq").alias("version_seq"), "data_code", "data_name", "update_time"),
    )


def test_lookup_job_keeps_a_hot_code_in_packs(spark):
    requests, versions = hot_tables(spark)
    folders = new_run(spark, "hot-job")
    got = streams.run_dict_lookup(landed(spark, "hot-versions", versions), landed(spark, "hot-requests", requests), folders)
    assert rows_of_spark(got) == rows_of_spark(join_changelog(requests, versions))
    assert buffered_rows(spark, folders, "join").count() < 10


def test_join_stream_keeps_a_hot_code_in_packs(spark):
    requests, versions = hot_tables(spark)
    parts = [requests.where("seq < 2500"), requests.where("seq >= 2500")]
    folders = new_run(spark, "hot-stream")
    got = streams.run_left_join_changelog(landed(spark, "hot-requests", *parts), landed(spark, "hot-versions", versions), folders)
    assert rows_of_spark(got) == rows_of_spark(join_changelog(requests, versions))
    assert buffered_rows(spark, folders, "join").count() < 12


def test_netted_join_keeps_a_hot_code_in_packs(spark):
    requests, versions = hot_tables(spark)
    folders = new_run(spark, "hot-netted")
    got = streams.run_netted_join(landed(spark, "hot-requests", requests), landed(spark, "hot-versions", versions), folders)
    assert rows_of_spark(got) == rows_of_spark(changelog.materialize(join_changelog(requests, versions), streams.NETTED))
    assert buffered_rows(spark, folders, "join").count() < 10


def test_netted_join_counts_changes_of_a_hot_code(spark):
    requests, versions = hot_tables(spark)
    parts = [requests.where("seq < 2500"), requests.where("seq >= 2500")]
    folders = new_run(spark, "hot-counts")
    got = streams.run_netted_join(landed(spark, "hot-requests", *parts), landed(spark, "hot-versions", versions), folders)
    assert rows_of_spark(got) == rows_of_spark(changelog.materialize(join_changelog(requests, versions), streams.NETTED))
    # 300,000 pairs, but only a row for each version and pack of requests.
    assert read_output(spark, folders, "join", streams.COUNTED_CHANGE).count() < 5000


def test_lookup_at_request_keeps_a_hot_code_in_packs(spark):
    requests, versions = hot_tables(spark)
    folders = new_run(spark, "hot-lookup")
    got = streams.run_lookup_at_request(landed(spark, "hot-requests", requests), landed(spark, "hot-versions", versions), folders)
    known = [v for v in versions.collect() if v.data_code is not None]
    want = {}
    for r in requests.collect():
        earlier = [v for v in known if v.data_code == r.line and v.seq < r.seq]
        want[r.seq] = max(earlier, key=lambda v: (v.update_time, -v.seq)).seq if earlier else None
    assert sorted((r.request_seq, r.version_seq) for r in got.collect()) == sorted(want.items())
    assert buffered_rows(spark, folders, "found").count() < 10


def test_latest_job_shares_states(spark, monkeypatch):
    monkeypatch.setattr(state, "KEY_GROUPS", 4)
    versions = spark.createDataFrame([(i, i, f"c{i % 60}", "n", None, 1 + i * 37 % 101) for i in range(300)], VERSION)
    folders = new_run(spark, "latest-job")
    got = streams.run_dict_latest(landed(spark, "job-versions", versions), folders)
    assert rows_of_spark(got) == rows_of_spark(changelog.latest_changelog(versions).drop("id"))
    assert spark.read.format("statestore").load(folders.checkpoint("data_dict")).count() == 4


def most_rows_of_a_task(joined):
    """The greatest number of rows of the hot code that come out of one partition."""
    return joined.where("data_code = 'hot'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def plain_shuffles(spark, monkeypatch):
    """Joins that shuffle even small tables, with one task for each partition."""
    monkeypatch.setattr(versions_module, "PAIRS_PER_PART", 5000)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_left_join_spreads_a_hot_code(spark, plain_shuffles):
    requests, versions = hot_tables(spark)
    asked = requests.select(F.col("seq").alias("request_seq"), F.col("line").alias("data_code"))
    joined = versions_module.left_join_versions(asked, versions)
    assert rows_of_spark(joined) == rows_of_spark(asked.join(versions, "data_code", "left"))
    assert most_rows_of_a_task(joined) < 150_000


def test_join_changelog_spreads_a_hot_code(spark, plain_shuffles):
    requests, versions = hot_tables(spark)
    changes = join_changelog(requests, versions)
    pairs = changes.where("version_seq is not null")
    asked = requests.withColumnsRenamed({"seq": "request_seq", "line": "data_code"})
    plain = asked.join(versions.withColumnRenamed("seq", "version_seq"), "data_code")
    assert rows_of_spark(pairs.select("request_seq", "version_seq")) == rows_of_spark(plain.select("request_seq", "version_seq"))
    assert most_rows_of_a_task(pairs) < 150_000
