"""Document fingerprints with Order MinHash, whose likeness follows edit distance.

Every k-mer of a text is numbered by its occurrence, so repeats count.  Hashes
deal the numbered k-mers to the fingerprint's components; each component keeps
its smallest ones, puts them back in text order and hashes that tuple.  Two
fingerprints agree where both texts hold the same k-mers in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import ODD_A, ODD_B, mixed, read_corpus
from tidemark.operators.scans import place_among

COMPONENTS_LOG2 = 6
KMER_BYTES = 8
# Bits that hold a position beside a k-mer's hash.
PLACE_BITS = np.uint64(24)
# Numbered k-mers expected in each component before the two smallest are taken.
KEPT = 12
RANGES_PER_TASK = 6


def numbered_kmers(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every (k-mer, occurrence) and its position in the text."""
    data = data.ljust(KMER_BYTES, b"\0")
    n = len(data) - KMER_BYTES + 1
    kmers = np.ndarray((n,), dtype="<u8", buffer=data, strides=(1,))
    place = np.arange(n, dtype=np.uint64)
    hashed = mixed(kmers) >> PLACE_BITS
    if n < 1 << int(PLACE_BITS):
        # Sorting hash and position as one number groups equal k-mers in text order.
        order = np.sort((hashed << PLACE_BITS) | place)
        kmer, places = order >> PLACE_BITS, order & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))
    else:
        places = np.argsort(hashed, kind="stable").astype(np.uint64)
        kmer = hashed[places]
    first = np.ones(n, dtype=bool)
    first[1:] = kmer[1:] != kmer[:-1]
    occurrence = place - np.maximum.accumulate(np.where(first, place, np.uint64(0)))
    return mixed(kmer + occurrence * ODD_B), places


def fingerprint(data: bytes) -> np.ndarray:
    """One 32-bit value per component; 0 where the text has no k-mer for it."""
    components = 1 << COMPONENTS_LOG2
    out = np.zeros(components, dtype="<u4")
    if not data:
        return out
    hashes, places = numbered_kmers(data)
    rank_bits = np.uint64(64 - COMPONENTS_LOG2)
    if len(hashes) > 4 * KEPT * components:
        limit = np.uint64((KEPT * components << int(rank_bits)) // len(hashes))
        low = np.flatnonzero((hashes & ((np.uint64(1) << rank_bits) - np.uint64(1))) < limit)
        if (np.bincount((hashes[low] >> rank_bits).astype(np.int64), minlength=components) >= 2).all():
            hashes, places = hashes[low], places[low]
    order = np.argsort(hashes)
    hashes, places = hashes[order], places[order]
    part = (hashes >> rank_bits).astype(np.int64)
    start = np.searchsorted(part, np.arange(components))
    size = np.diff(np.append(start, len(part)))
    one, two = np.flatnonzero(size == 1), np.flatnonzero(size >= 2)
    out[one] = mixed(hashes[start[one]]).astype(np.uint32) | np.uint32(1)
    a, b = start[two], start[two] + 1
    before, after = np.where(places[a] < places[b], a, b), np.where(places[a] < places[b], b, a)
    out[two] = mixed(hashes[before] * ODD_A + mixed(hashes[after])).astype(np.uint32) | np.uint32(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal components among those that either text fills; 1 for two empty texts."""
    filled = (a != 0) | (b != 0)
    return float((a[filled] == b[filled]).mean()) if filled.any() else 1.0


def fingerprint_documents(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Append the fingerprint of ``text`` as hex digits; a null text counts as empty."""

    @F.pandas_udf("string")
    def convert(texts):
        return texts.map(lambda value: fingerprint((value or "").encode()).tobytes().hex())

    return docs.withColumn(name, convert(F.col(text)))


def _block(value: Column, firsts: list[int]) -> Column:
    """1-based place of the last entry of ``firsts`` that is not above ``value``; 1 for a null."""
    return F.greatest(place_among(value, F.array(*(F.lit(v).cast("long") for v in firsts)), len(firsts)), F.lit(1))


def neighbour_blocks(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Deal documents to tasks by ranges of ids, each followed by the first document of the next range.

    Two passes over the ids alone find ranges of about equal size and their
    first ids, a few per task, so that tasks even out.  The texts are shuffled once.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges_wanted = RANGES_PER_TASK * n
    key = F.col(doc_id)
    cuts = docs.agg(F.percentile_approx(key, [i / ranges_wanted for i in range(ranges_wanted)], 10 * ranges_wanted)).first()[0] or []
    ranges = docs.where(key.isNotNull()).groupBy(_block(key, sorted(set(cuts)) or [0])).agg(F.min(key).alias("first"))
    firsts = sorted(r["first"] for r in ranges.collect()) or [0]
    block = _block(key, firsts)
    leads = F.element_at(F.array(*(F.lit(v).cast("long") for v in firsts)), block) == key
    before = F.when(block == 1, len(firsts)).otherwise(block - 1)
    own = F.struct(block.alias("block"), F.lit(False).alias("ahead"))
    copy = F.struct(before.alias("block"), F.lit(True).alias("ahead"))
    targets = F.explode(F.when(leads, F.array(own, copy)).otherwise(F.array(own)))
    dealt = docs.select(targets.alias("target"), key.cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("body")).select(
        "target.block", "target.ahead", F.col("key").alias("doc_id"), F.col("body").alias("text")
    )
    return dealt.repartition(n, "block").sortWithinPartitions("block", "ahead", "doc_id", F.xxhash64("text"))


REPORT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, the next one by id, and an edited text made of both.

    The edit replaces the last quarter of the characters by as many from the
    start of the next document (or all of it).  The last document is followed
    by the first; a lone one by itself.  A null text counts as empty; rows
    repeated with one id follow each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        last = None

        def compared(this, following) -> tuple:
            _, key, value, own = this
            replaced = len(value) // 4
            edited = (value[: len(value) - replaced] + following[2][:replaced]).encode()
            changed = fingerprint(edited)
            return (
                key, len(value), hashlib.sha256(edited).hexdigest(), own.tobytes().hex(), changed.tobytes().hex(),
                likeness(own, changed), likeness(own, following[3]),
            )

        def packed() -> pa.RecordBatch:
            columns = zip(*out, strict=True)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            names = [part.split()[0] for part in REPORT.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names
            )

        for batch in batches:
            for block, ahead, key, value in zip(*batch.columns, strict=True):
                value = value.as_py()
                this = (block.as_py(), key.as_py(), value, fingerprint(value.encode()))
                if last is not None:
                    out.append(compared(last, this if last[0] == this[0] else last))
                last = None if ahead.as_py() else this
                if len(out) >= 500:
                    yield packed()
                    out.clear()
        if last is not None:
            out.append(compared(last, last))
        if out:
            yield packed()

    return neighbour_blocks(docs, doc_id, text).mapInArrow(run, REPORT)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(read_corpus(spark, data_dir))
