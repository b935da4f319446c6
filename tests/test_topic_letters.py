"""Topic records, series messages and letter files against DuckDB statements and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from tidemark.functions.series import series_fields
from tidemark.operators import topic as topic_ops
from tidemark.plans import streams, topic


def test_records_split_between_parse_and_rejects(spark, sf_mid):
    distinct = topic_ops.distinct_records(topic.topic_table(spark, sf_mid)).count()
    assert topic.series_parse(spark, sf_mid).count() + topic.series_rejects(spark, sf_mid).count() == distinct


def test_topic_records_keep_copies_and_decode(spark, sf_mid):
    raw = topic.topic_table(spark, sf_mid)
    rec = topic.topic_records(spark, sf_mid)
    assert rec.count() == raw.count()
    want = {
        (r.partition, r.offset): (None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        for r in raw.collect()
    }
    got = {(r.partition, r.offset): r.value for r in rec.collect()}
    assert got == want


def test_series_rules(spark):
    # Made-up messages, some deliberately malformed.
    values = [
        "code_7|20260101|12", "code_7|20260230|1", "code_7|2026-01-01|1", "code_7|20260101|4.5e3",
        "code_7|20260101| -5 ", "|20260101|5", "code_7|20260101|", "code_7,20260101,5", None,
        "code_7|20260101|1|x", "CODE_7|20260101|2147483648", "CODE_7|20260101|2147483647",
    ]
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    valid, code, day, number = series_fields(F.col("value"))
    got = [(r.v, r.n) for r in df.select(valid.alias("v"), number.alias("n")).collect()]
    assert [g[0] for g in got] == [True, False, False, False, True, False, False, False, False, False, False, True]
    assert got[4][1] == -5


def test_messages_parse_back(spark, sf_mid):
    msgs = topic.series_messages(spark, sf_mid)
    valid, code, day, number = series_fields(F.col("value"))
    back = msgs.select(
        "partition", "offset", code.alias("code"), day.alias("day"), number.alias("value"), valid.alias("ok")
    )
    assert back.where(~F.col("ok")).count() == 0
    assert rows_of_spark(back.drop("ok")) == rows_of_spark(topic.series_parse(spark, sf_mid))
