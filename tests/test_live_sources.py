"""Text files and a database table as streams: numbers that stay, a cursor that survives a stop."""

from __future__ import annotations

import os
import sqlite3

import pytest

from tidemark.plans import streams
from tidemark.sources.changes import stream_changes
from tidemark.sources.text import stream_text_files
from tidemark.streaming.runner import new_run

COLUMNS = "id BIGINT, data_code STRING, data_name STRING, create_time BIGINT, update_time BIGINT"


def land(folder, day, text):
    os.makedirs(f"{folder}/day={day}")
    with open(f"{folder}/day={day}/lines.txt", "w", newline="", encoding="utf-8") as file:
        file.write(text)


@pytest.fixture
def small_blocks(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "50", "spark.sql.files.openCostInBytes": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_lines_keep_their_numbers(spark, tmp_path, small_blocks):
    folder, folders = str(tmp_path), new_run(spark, "text-test")
    texts = {
        "2026-01-02": "".join(f"s{i},{i},{i}\n" for i in range(200)),
        "2026-01-01": "a\r\n\n\nb\rc\n  d é  \r\r\nno line feed at the end",
        "2026-01-03": "\n",
    }
    want, before = [], {}
    for day in ("2026-01-02", "2026-01-01", "2026-01-03"):
        land(folder, day, texts[day])
        lines = texts[day].removesuffix("\n").split("\n")
        want = sorted(want + [(day, place + 1, line.removesuffix("\r")) for place, line in enumerate(lines)])
        # Each pass restarts the job; the files of earlier passes are not read again.
        rows = streams.run_text_ingest(stream_text_files(spark, folder, 1), folders).orderBy("day", "line_no").collect()
        assert [(str(r.day), r.line_no, r.line) for r in rows] == want
        arrivals = {(r.day, r.line_no): r.arrival for r in rows}
        assert list(arrivals.values()) == sorted(set(arrivals.values()))
        assert before.items() <= arrivals.items()
        before = arrivals


def test_changed_rows_are_read_once(spark, tmp_path):
    path, folders = str(tmp_path / "db.sqlite"), new_run(spark, "source-test")
    database = sqlite3.connect(path)
    database.execute("CREATE TABLE d (id, data_code, data_name, create_time, update_time)")

    def poll():
        rows = stream_changes(spark, "sqlite3", {"database": path}, "d", COLUMNS, partitions=3)
        return {(r.data_code, r.id, r.update_time, r.rows_read) for r in streams.run_dict_source(rows, folders).collect()}

    def put(*rows):
        with database:
            database.executemany("INSERT INTO d VALUES (?, ?, 'n', NULL, ?)", rows)

    assert poll() == set()
    put((1, "a", 10), (2, "a", 10), (3, "b", None), (4, "b", 0), (5, None, 3))
    assert poll() == {("a", 1, 10, 2), (None, 5, 3, 1)}
    assert poll() == {("a", 1, 10, 2), (None, 5, 3, 1)}  # nothing new, nothing twice
    put(*((i, "c", i) for i in range(11, 60)), (60, "a", 12))
    assert poll() == {("a", 60, 12, 3), (None, 5, 3, 1), ("c", 59, 59, 49)}
    assert spark.table("dict").count() == 3
    database.close()
