"""Plain text files as a stream of numbered lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NUMBERED = "day DATE, arrival BIGINT, block BIGINT, place BIGINT, line STRING"
# Bits of an arrival number that hold the place in a day's file; the day is above them.
PLACE_BITS = 44


def stream_text_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """``day, value`` and the block of every line in the text files landed under ``folder/day=yyyy-MM-dd``, one file a day.

    Only a line feed ends a line.
    """
    reader = spark.readStream.schema("value STRING, day DATE").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.text(folder).select("day", "value", F.col("_metadata.file_block_start").alias("block"))


def with_arrival(lines: DataFrame) -> DataFrame:
    """Give every line its arrival number: columns ``NUMBERED``.

    A large file is read in blocks by several tasks, each of which counts the
    lines of its block.  A line's number is made of its day, the byte at which
    its block starts and its place in it.  No block has more lines than bytes,
    so numbers are unique and rise from line to line, without any task having
    to know what others found.  A carriage return before the line feed is dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            day, block = (batch.column(i).cast(kind).to_numpy() for i, kind in ((0, pa.int32()), (1, pa.int64())))
            starts = np.flatnonzero(np.append(True, (day[1:] != day[:-1]) | (block[1:] != block[:-1]))[: len(day)])
            place = np.arange(len(day)) - np.repeat(starts, np.diff(np.append(starts, len(day))))
            if len(day):
                if last == (day[0], block[0]):  # the block goes on from the batch before
                    place[: starts[1] if len(starts) > 1 else None] += seen
                last, seen = (day[-1], block[-1]), place[-1] + 1
            arrival = (day.astype(np.int64) << PLACE_BITS) + block + place
            columns = [batch.column(0), pa.array(arrival), batch.column(1), pa.array(place), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, names=["day", "arrival", "block", "place", "line"])

    value = F.col("value")
    line = F.when(value.endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(value)
    return lines.select("day", "block", line.alias("line")).mapInArrow(run, NUMBERED)


def with_line_numbers(numbered: DataFrame) -> DataFrame:
    """``day, line_no, arrival, line``: each line's position in its day's file, from 1.

    Only the number of lines in each block is needed for that.
    """
    blocks = numbered.groupBy("day", "block").agg(F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("day").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("day", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return numbered.join(offsets, ["day", "block"]).select("day", (F.col("before") + F.col("place") + 1).alias("line_no"), "arrival", "line")
