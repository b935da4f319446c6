"""Stream-stream joins of keys with very many rows on both sides.

A plain join reads every matching row from its state once for every row of the
other side.  Here rows of a key travel and wait in packs, so the state is read
pack by pack, and the pairs are spread over all tasks before they are listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Most rows of one pack; two packs make at most as many pairs as its square.
PACK_ROWS = 256
# Bytes that a task gathers before it packs them.
GATHERED_BYTES = 1 << 25


def _packs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    keys, rows = (pa.concat_arrays([b.column(i) for b in batches]) for i in (0, 1))
    codes = keys.dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    place = np.arange(len(codes)) - np.repeat(first, np.diff(np.append(first, len(codes))))
    starts = np.flatnonzero(place % PACK_ROWS == 0)
    packs = pa.ListArray.from_arrays(pa.array(np.append(starts, len(codes)), pa.int32()), rows.take(pa.array(order)))
    return pa.RecordBatch.from_arrays([keys.take(pa.array(order[starts])), packs], names=["key", "pack"])


def packed(rows: DataFrame, name: str) -> DataFrame:
    """Rows of a stream with a ``key`` that is never null, as ``key`` and ``name``: an array of their other columns."""
    content = rows.select("key", F.struct(*[c for c in rows.columns if c != "key"]).alias(name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.nbytes for b in waiting) > GATHERED_BYTES:
                yield _packs(waiting)
                waiting = []
        if waiting:
            yield _packs(waiting)

    schema = StructType().add("key", "string").add(name, ArrayType(content.schema[name].dataType))
    return content.repartition("key").mapInArrow(run, schema)


def join_packs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of packs of the same ``key`` from two streams, as arrays ``left`` and ``right``; the state holds them by these names."""
    return packed(left, "left").join(packed(right, "right"), "key").repartition("left", "right")


def join_packed(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of rows with the same ``key`` from two streams."""
    return join_packs(left, right).select("key", "left", F.inline("right")).select("*", F.inline("left")).drop("left")
