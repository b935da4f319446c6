"""Random tags for rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def random_tag(
    df: DataFrame, n: int = 100, column: str = "id", seed: int | None = None, stable_on: str | None = None
) -> DataFrame:
    """Add an INT tag drawn uniformly from [0, n) per row; tags are not unique.

    With ``stable_on`` the tag is a hash of that column instead, so replays of
    the same rows agree.
    """
    if stable_on:
        tag = F.pmod(F.xxhash64(F.col(stable_on)), F.lit(n))
    else:
        tag = F.floor(F.rand(seed) * n)
    return df.withColumn(column, tag.cast("int"))
