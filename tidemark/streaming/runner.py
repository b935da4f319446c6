"""Run streaming queries into Parquet folders, each with a checkpoint of its own."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidemark.session import new_run_dir

BATCH = "batch_number"


@dataclass(frozen=True)
class RunFolders:
    """Where one job keeps its outputs and checkpoints; reuse it to resume after a stop."""

    root: str

    def output(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoint/{name}"


def new_run(spark: SparkSession, job: str) -> RunFolders:
    return RunFolders(new_run_dir(spark, job))


def _start(writer: DataStreamWriter, folders: RunFolders, name: str, every: str | None) -> StreamingQuery:
    """Without ``every`` the query processes what has landed and stops; with it it runs until it is stopped."""
    writer = writer.option("checkpointLocation", folders.checkpoint(name)).queryName(f"{name}_{folders.root.rsplit('-', 1)[-1]}")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def start_append(
    stream: DataFrame, folders: RunFolders, name: str, partition_by: Sequence[str] = (), every: str | None = None
) -> StreamingQuery:
    """Append a stream to the output ``name``, every row exactly once."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", folders.output(name))
    return _start(writer.partitionBy(*partition_by) if partition_by else writer, folders, name, every)


def start_updates(totals: DataFrame, folders: RunFolders, name: str, every: str | None = None) -> StreamingQuery:
    """Append each changed row of a streaming aggregation to the output ``name``, with the number of its micro-batch.

    A micro-batch that runs again after a failure appends the same rows again,
    which :func:`read_latest` does not notice.
    """

    def append(rows: DataFrame, number: int) -> None:
        rows.withColumn(BATCH, F.lit(number).cast("long")).write.mode("append").parquet(folders.output(name))

    return _start(totals.writeStream.outputMode("update").foreachBatch(append), folders, name, every)


def watch(*queries: StreamingQuery) -> None:
    """Wait until all queries have ended; if one fails, stop the others and raise its error."""
    try:
        while running := [q for q in queries if q.isActive]:
            for query in running:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    except BaseException:
        for query in queries:
            query.stop()
        raise


def run_together(every: str | None, *stages: Sequence[Callable[[], StreamingQuery]]) -> None:
    """Run queries whose later stages read what earlier ones write.

    Without ``every``, a stage starts once those before it have processed what
    had landed.  With it, all run side by side until they are stopped.
    """
    started: list[StreamingQuery] = []
    try:
        for stage in stages:
            for start in stage:
                started.append(start())
            if not every:
                watch(*started)
    except BaseException:
        for query in started:
            query.stop()
        raise
    watch(*started)


def read_output(spark: SparkSession, folders: RunFolders, name: str, schema: StructType | str) -> DataFrame:
    """The rows that a query has appended; its log of files leaves out what was not committed."""
    return spark.read.schema(schema).parquet(folders.output(name))


def stream_output(spark: SparkSession, folders: RunFolders, name: str, schema: StructType | str) -> DataFrame:
    """What another query appends, as a stream; that query must have been started."""
    return spark.readStream.schema(schema).parquet(folders.output(name))


def read_latest(spark: SparkSession, folders: RunFolders, name: str, keys: Sequence[str]) -> DataFrame:
    """The table kept by :func:`start_updates`: of each key, the row as it was last updated."""
    updates = spark.read.parquet(folders.output(name))
    content = F.struct(*[c for c in updates.columns if c not in (*keys, BATCH)])
    return updates.groupBy(*keys).agg(F.max_by(content, BATCH).alias("content")).select(*keys, "content.*")


def buffered_rows(spark: SparkSession, folders: RunFolders, name: str, side: str = "left") -> DataFrame:
    """The rows of one side that the stream-stream join of query ``name`` holds in its state."""
    state = spark.read.format("statestore").option("joinSide", side).load(folders.checkpoint(name))
    return state.select("value.*")
