"""Stateful steps: what Spark keeps for each key between micro-batches, and what new rows make of it.

Rows of a key must arrive in ``seq`` order from one micro-batch to the next;
inside a micro-batch they may come in any order.  State is never expired.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERT = "seq BIGINT, id STRING, previous DOUBLE, temperature DOUBLE"
# States that the keys of a changelog share.
KEY_GROUPS = 4096


def _in_order(parts: Iterable[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(list(parts)).sort_values("seq", ignore_index=True)


def alerts_by_key(readings: DataFrame, threshold: float, first_seq: int | None) -> DataFrame:
    """Alerts of a stream of readings ``seq, id, temperature``; the state is each id's last temperature.

    An id's first reading is compared with 0.0, except the one with number
    ``first_seq``; without that number, it only sets the state.
    """

    def step(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _in_order(parts)
        rows["previous"] = rows["temperature"].shift()
        if state.exists:
            rows.loc[0, "previous"] = state.get[0]
        elif first_seq is not None:
            rows.loc[0, "previous"] = 0.0
        state.update((float(rows["temperature"].iloc[-1]),))
        jumps = (rows["previous"] - rows["temperature"]).abs() > threshold
        alerts = rows[jumps & (rows["seq"] != first_seq)]
        if len(alerts):
            yield alerts[["seq", "id", "previous", "temperature"]]

    return readings.groupBy("id").applyInPandasWithState(step, ALERT, "last DOUBLE", "append", GroupStateTimeout.NoTimeout)


def winners_by_key(versions: DataFrame, key: str = "data_code", version: str = "update_time", columns: tuple[str, ...] = ()) -> DataFrame:
    """Changelog of the latest version per key of a stream; the state is each key's winning version.

    A version wins if its key has none yet or if it is strictly greater.  It
    retracts the winner before it and adds itself, in this order.  Beside
    ``seq, is_add``, the key, the version and ``columns``, rows have ``since``:
    the number of the winner before, null for a key's first.

    Keys share ``KEY_GROUPS`` states, because a call for each of very many keys
    would take far longer than the work on its few versions.
    """
    # The content travels as one text, so that whole numbers next to nulls keep their digits.
    content = F.to_json(F.struct(*columns)).alias("content")
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).alias("group")
    packed = versions.select("seq", F.col(key).alias("key"), F.col(version).alias("version"), content, group)
    kept = "seq ARRAY<BIGINT>, key ARRAY<STRING>, version ARRAY<BIGINT>, content ARRAY<STRING>"

    def step(group: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _in_order(parts)
        held = state.get if state.exists else ([], [], [], [])
        n_held = len(held[0])
        # Each key's winner so far, then its new versions in order.
        numbers = [np.append(np.array(old, dtype=np.int64), rows[name].to_numpy()) for old, name in ((held[0], "seq"), (held[2], "version"))]
        texts = [np.append(np.array(old, dtype=object), rows[name].to_numpy(dtype=object)) for old, name in ((held[1], "key"), (held[3], "content"))]
        codes = pd.factorize(texts[0], use_na_sentinel=False)[0]
        order = np.argsort(codes, kind="stable")
        codes, (seq, number), (keys, contents) = codes[order], (x[order] for x in numbers), (x[order] for x in texts)
        greatest = pd.Series(number).groupby(codes).cummax().to_numpy()
        first = np.append(True, codes[1:] != codes[:-1])
        wins = np.flatnonzero(first | np.append(True, number[1:] > greatest[:-1]))
        seq, number, keys, contents, first, is_new = (x[wins] for x in (seq, number, keys, contents, first, order >= n_held))
        if not is_new.any():
            return
        last = np.append(first[1:], True)
        state.update(tuple(x[last].tolist() for x in (seq, keys, number, contents)))
        # A new winner retracts the one before it, if there is one, and adds itself.
        at, is_add = np.repeat(np.flatnonzero(is_new), 2), np.tile([False, True], is_new.sum())
        at, is_add = at[is_add | ~first[at]], is_add[is_add | ~first[at]]
        row = np.where(is_add, at, at - 1)
        since = pd.arrays.IntegerArray(seq[at - 1], first[at])
        yield pd.DataFrame({"seq": seq[at], "is_add": is_add, "since": since, "key": keys[row], "version": number[row], "content": contents[row]})

    changed = packed.groupBy("group").applyInPandasWithState(
        step, "seq BIGINT, is_add BOOLEAN, since BIGINT, key STRING, version BIGINT, content STRING", kept, "append", GroupStateTimeout.NoTimeout
    )
    fields = F.from_json("content", versions.select(*columns).schema)
    return changed.withColumn("fields", fields).select("seq", "is_add", "since", F.col("key").alias(key), F.col("version").alias(version), "fields.*")
