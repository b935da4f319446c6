"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_path

# The six white-space characters that separate words everywhere in this package.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


ODD_A, ODD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each unsigned 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * ODD_A
    values = (values ^ (values >> np.uint64(29))) * ODD_B
    return values ^ (values >> np.uint64(32))


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def id_remainder(doc_id: str, modulus: int):
    """CRC-32 of the id written as text, modulo ``modulus``: a split that is the same in every run."""
    return F.crc32(F.col(doc_id).cast("string")) % modulus
