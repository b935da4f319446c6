"""Tables that grow by appending: the mirror of newest versions and the tagged requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidemark.operators.scans import global_row_number
from tidemark.plans import dictionary, lookups
from tidemark.session import new_run_dir


@pytest.fixture
def folder(spark):
    return f"{new_run_dir(spark, 'mirror-test')}/rows"


@pytest.mark.parametrize("parts", [1, 3])
def test_mirror_in_batches_matches_newest_per_id(spark, sf_small, folder, parts):
    rows = dictionary.dict_versions(spark, sf_small)
    cuts = rows.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    for low, high in zip([-1, *cuts], [*cuts, 1 << 62], strict=True):
        dictionary.merge_into_mirror(rows.where((F.col("seq") > low) & (F.col("seq") <= high)), folder)
    held = spark.read.parquet(folder).count()
    mirror = dictionary.merge_into_mirror(rows, folder)
    assert spark.read.parquet(folder).count() == held  # merging again adds nothing
    assert_same_rows(
        mirror.select("id", "data_name", "data_code", "freq", "create_time", "update_time"),
        dictionary.DICT_MIRROR_UPSERT_SQL,
        sf_small,
    )


def test_tagged_requests_are_appended(spark, sf_small, folder):
    once = lookups.tagged_requests(spark, sf_small, folder).count()
    assert lookups.tagged_requests(spark, sf_small, folder).count() == 2 * once > 0


def test_new_files_show_in_the_same_session(spark, tmp_path):
    path = f"{tmp_path}/code_requests.parquet"
    spark.createDataFrame([(1, "a")], "seq LONG, line STRING").write.parquet(path)
    assert lookups.requests(spark, str(tmp_path)).count() == 1
    spark.createDataFrame([(2, "b")], "seq LONG, line STRING").write.mode("append").parquet(path)
    assert lookups.requests(spark, str(tmp_path)).count() == 2
    plan = lookups.requests(spark, str(tmp_path)).where("request_seq = 2")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(seq,2)" in plan


def test_positions_hold_with_one_very_old_row(spark):
    rows = spark.range(2000).select(F.when(F.col("id") == 0, 1).otherwise(F.col("id") + 10**9).alias("at"), "id")
    numbered = {r.at: r.n for r in global_row_number(rows, ["at", "id"], "n").collect()}
    assert [numbered[at] for at in sorted(numbered)] == list(range(1, 2001))
