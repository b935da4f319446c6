"""Remove passages that other documents already hold, by hashing lines and sentences.

Texts are cut into units at line and sentence ends.  Units are normalised and
their digests grouped over the whole corpus; the earliest ranked occurrence of
each stays.  Neighbouring repeated units form a passage, and only passages of a
certain length go, so a licence line or a stock phrase stays where it is.
Verse, lists and menus have short units only, which repeat by chance one by one;
of these, whole stretches are hashed too, so that only repeats in the same order
count.
Passages carry their position in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidemark.llm.corpus import read_corpus
from tidemark.session import release_shuffles, stored

UNIT = re.compile(r"[^\n.!?。！？]+[.!?。！？]*")
# Scripts without spaces: about as many characters as a word has in Chinese and Japanese, and in those of South East Asia.
UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{1,2}|[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff]{1,4}")
LEAST_WORDS = 20
# One-word sentences repeat by chance; a passage needs a unit of at least this many words, or a repeated stretch
# of shorter ones with as many different words.
LONGEST_UNIT_WORDS = 5
UNITS_AT_ONCE = 50_000
DIGEST = ["digest_a", "digest_b"]
UNITS = "doc_id long, unit int, last int, start int, end int, words int, different int, digest_a long, digest_b long"


def word_count(text: str, words: list[str]) -> int:
    """The number of ``words`` in ``text``, or what its characters amount to in scripts without spaces."""
    return len(words) if text.isascii() else max(len(words), len(UNSPACED.findall(text)))


def stretches(words: list[int], least_words: int) -> Iterator[tuple[int, int]]:
    """First and last of neighbouring units that just hold ``least_words``: the shortest from each unit on and up to each."""
    first = total = 0
    for last, n in enumerate(words):
        total += n
        met = total >= least_words
        while total >= least_words:
            yield first, last
            total -= words[first]
            first += 1
        if first and not met:
            yield first - 1, last


def text_units(docs: DataFrame, doc_id: str, text: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every unit with a word: its number, position in code points, words and 128-bit digest of its folded words.

    Stretches of short units have rows too, from ``unit`` to ``last``, with their number of ``different`` words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        digests: list[bytes] = []

        def packed() -> pa.RecordBatch:
            columns = np.array(rows, dtype=np.int64).reshape(-1, 7).T
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2).T
            small = [pa.array(c, pa.int32()) for c in columns[1:]]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), *small, *map(pa.array, halves)],
                names=[u.split()[0] for u in UNITS.split(", ")],
            )

        def add_stretches(short: list[tuple]) -> None:
            for first, last in stretches([row[5] for row, _ in short], least_words):
                if first < last:
                    (key, unit, _, start, *_), (_, end_unit, _, _, end, *_) = short[first][0], short[last][0]
                    held = [folded for _, folded in short[first : last + 1]]
                    different = len(set(" ".join(held).split()))
                    rows.append((key, unit, end_unit, start, end, sum(row[5] for row, _ in short[first : last + 1]), different))
                    digests.append(xxhash.xxh3_128_digest("\n".join(held).encode()))

        for batch in batches:
            for key, value in zip(*batch.columns, strict=True):
                key, number, short = key.as_py(), 0, []
                for match in UNIT.finditer(value.as_py()):
                    words = match[0].lower().split()
                    if words:
                        n, folded = word_count(match[0], words), " ".join(words)
                        rows.append((key, number, number, match.start(), match.end(), n, 0))
                        digests.append(xxhash.xxh3_128_digest(folded.encode()))
                        number += 1
                        if n < LONGEST_UNIT_WORDS:
                            short.append((rows[-1], folded))
                        elif short:
                            add_stretches(short)
                            short = []
                add_stretches(short)
                if len(rows) > UNITS_AT_ONCE:
                    yield packed()
                    rows.clear()
                    digests.clear()
        yield packed()

    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
    return texts.select(F.col(doc_id).cast("long"), text).mapInArrow(run, UNITS)


def repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """Passages to remove: ``doc_id, start, end, words, first_doc_id``.

    Occurrences rank by ``doc_id``, then by position; ``first_doc_id`` is the
    smallest id that keeps a unit of the passage.  A null text, or a row
    without an id, has no passages.  Rows repeated with one id count once.
    In scripts without spaces, ``words`` follows from the number of characters.
    """
    units = text_units(docs, doc_id, text, least_words)
    firsts = units.groupBy(*DIGEST).agg(F.min(F.struct("doc_id", "unit")).alias("first"), F.count(F.lit(1)).alias("n"))
    # Stored apart, so that the join can split a line that very many documents hold.
    firsts = stored(firsts.where("n > 1").drop("n"), "units")
    # A stretch does not repeat one that it overlaps.  Each unit of a repeated stretch is repeated itself, so a unit's
    # own row is always there and has the least end and words.
    later = (
        units.join(firsts, DIGEST)
        .where((F.col("doc_id") > F.col("first.doc_id")) | (F.col("unit") - F.col("first.unit") > F.col("last") - F.col("unit")))
        .groupBy("doc_id", "unit")
        .agg(
            *(F.min(c).alias(c) for c in ("start", "end", "words")),
            F.max("last").alias("last"),
            F.max("different").alias("different"),
            F.min("first.doc_id").alias("first_doc_id"),
        )
    )
    # Numbers of neighbouring units rise in step with their rank, so their difference names the passage.
    passage = F.col("unit") - F.row_number().over(W.partitionBy("doc_id").orderBy("unit"))
    run = W.partitionBy("doc_id", "passage")
    reached = F.max(F.when(F.col("last") > F.col("unit"), F.col("last"))).over(run.orderBy("unit"))
    # Among short units only, those outside a repeated stretch stay.
    kept = (
        later.withColumn("passage", passage)
        .withColumn("longest", F.max("words").over(run))
        .withColumn("reached", reached)
        .where((F.col("longest") >= LONGEST_UNIT_WORDS) | (F.col("reached") >= F.col("unit")))
    )
    return (
        kept.withColumn("passage", passage)
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
            F.greatest(F.max("longest"), F.max("different")).alias("longest"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .where((F.col("words") >= least_words) & (F.col("longest") >= LONGEST_UNIT_WORDS))
        .select("doc_id", "start", "end", "words", "first_doc_id")
    )


def _cut(docs: DataFrame, passages: DataFrame, doc_id: str, text: str, how: str) -> DataFrame:
    """Each ``row`` of the documents with its ``cuts`` in order and the ``rest`` of its text."""
    spans = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "words", "first_doc_id"))).alias("cuts")
    )
    keyed = docs.select(
        F.col(doc_id).cast("long").alias("cut_id"), F.col(text).alias("whole"), F.struct("*").alias("row")
    )
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def cut(done, span):
        kept = F.substring("whole", done["at"] + 1, span["start"] - done["at"])
        return F.struct(span["end"].alias("at"), F.concat(done["kept"], kept).alias("kept"))

    rest = F.aggregate(
        "cuts",
        begin,
        cut,
        lambda done: F.concat(done["kept"], F.substring("whole", done["at"] + 1, F.length("whole"))),
    )
    joined = keyed.join(spans, "cut_id", how)
    return joined.withColumn("rest", F.when(F.col("cuts").isNull(), F.col("whole")).otherwise(rest))


def without_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the given passages cut out of their texts; all columns and rows are kept."""
    cut = _cut(docs, passages, doc_id, text, "left")
    return cut.select(*(F.col("rest").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def removal_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove the repeated passages and list them, each with what is left of its document.

    The columns are those of :func:`repeated_passages`, then ``left_chars`` and
    ``left_sha256`` (lowercase hex, UTF-8) of the document's remaining text.
    Documents without repeated passages stay as they are and have no row.
    """
    passages = stored(repeated_passages(docs, doc_id, text), "passages")
    release_shuffles(docs.sparkSession)
    cut = _cut(docs.select(doc_id, text), passages, doc_id, text, "inner")
    left = cut.select(
        F.col("cut_id").alias("doc_id"), "cuts", F.length("rest").cast("long").alias("left_chars"), F.sha2(F.encode("rest", "UTF-8"), 256).alias("left_sha256")
    )
    return left.select("doc_id", F.inline("cuts"), "left_chars", "left_sha256")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from all documents and report them."""
    return removal_report(read_corpus(spark, data_dir))
