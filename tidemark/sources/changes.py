"""A database table as a stream of changed rows, for any database with a Python driver.

Spark's checkpoint holds the cursor, so a stopped stream goes on where it was.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType


class ChangedRange(InputPartition):
    """Rows with ``after < cursor <= until``."""

    def __init__(self, after: int, until: int):
        self.after, self.until = after, until


class ChangedRowsReader(DataSourceStreamReader):
    """Reads the rows whose cursor column has passed the last offset, in ranges of that column."""

    def __init__(self, schema: StructType, options: dict):
        self.columns = ", ".join(f'"{name}"' for name in schema.names)
        self.table, self.cursor = options["table"], f'"{options["cursor"]}"'
        self.driver, self.connection = options["driver"], json.loads(options["connection"])
        self.parts = int(options.get("partitions", 8))
        self.reached = 0

    def _query(self, statement: str) -> list[tuple]:
        connection = importlib.import_module(self.driver).connect(**self.connection)
        try:
            rows = connection.cursor()
            rows.execute(statement)
            return rows.fetchall()
        finally:
            connection.close()

    def initialOffset(self) -> dict:
        return {"cursor": 0}

    def latestOffset(self) -> dict:
        found = self._query(f"SELECT max({self.cursor}) FROM {self.table}")[0][0]
        self.reached = max(self.reached, found or 0)
        return {"cursor": self.reached}

    def partitions(self, start: dict, end: dict) -> list[ChangedRange]:
        after, until = start["cursor"], end["cursor"]
        if until <= after:
            return [ChangedRange(after, after)]
        # The first range reaches up to the least value there is, so that the others share what lies above it.
        least = self._query(f"SELECT min({self.cursor}) FROM {self.table} WHERE {self.cursor} > {after}")[0][0] or until
        bounds = sorted({after, *(least + (until - least) * i // self.parts for i in range(1, self.parts)), until})
        return [ChangedRange(*pair) for pair in zip(bounds, bounds[1:], strict=False)]

    def read(self, partition: ChangedRange) -> Iterator[tuple]:
        where = f"{self.cursor} > {partition.after} AND {self.cursor} <= {partition.until}"
        yield from self._query(f"SELECT {self.columns} FROM {self.table} WHERE {where}")


class ChangedRows(DataSource):
    """Stream source ``changed_rows``; options are those of :func:`stream_changes`."""

    @classmethod
    def name(cls) -> str:
        return "changed_rows"

    def streamReader(self, schema: StructType) -> ChangedRowsReader:
        return ChangedRowsReader(schema, self.options)


def stream_changes(
    spark: SparkSession, driver: str, connection: dict, table: str, schema: str, cursor: str = "update_time", partitions: int = 8
) -> DataFrame:
    """Rows of ``table`` whose ``cursor`` column is above what was read before, starting from 0.

    ``driver`` names a Python module with the usual ``connect`` function, and
    ``connection`` its arguments; every executor connects by itself.  A row that
    is changed to a value at or below the cursor is not read again.
    """
    spark.dataSource.register(ChangedRows)
    options = {"driver": driver, "connection": json.dumps(connection), "table": table, "cursor": cursor, "partitions": str(partitions)}
    return spark.readStream.format("changed_rows").schema(schema).options(**options).load()
