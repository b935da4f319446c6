"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source and compared with the source's target.  Each
document is emitted ``floor(rate)`` times, plus once more with a probability
equal to the fraction, decided by a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import WORD_PATTERN, read_corpus
from tidemark.operators.scans import global_row_number
from tidemark.session import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Seeds tried per source; the one whose total comes closest to the target is used.
SEEDS = 64


def word_count(text: str):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Size and target of every source: ``source``, ``source_size``, ``target``.

    Sources in code-point order (null last) take the ``weights`` in turn and
    share the size of all of them.  A target above ``most`` times its source's
    size is cut off there, and the excess is shared by weight among the others
    until no target is above.  Only sums reach the driver.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_number(totals.withColumn("last", F.col("source").isNull()), ["last", "source"], "place")
    choices = F.array(*(F.lit(float(w)) for w in weights))
    turn = ((F.col("place") - 1) % len(weights) + 1).cast("int")
    shares = stored(
        ranked.select(
            "source",
            "source_size",
            F.element_at(choices, turn).alias("weight"),
            (F.col("source_size") * float(most)).alias("limit"),
        ),
        "shares",
    )
    level, target = 0.0, F.least("limit", F.lit(0.0))
    while True:
        cut = F.col("limit") < F.lit(level) * F.col("weight")
        sums = shares.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(cut, F.col("limit"))).alias("cut"),
            F.sum(F.when(~cut, F.col("weight"))).alias("weight"),
        ).first()
        if not sums["weight"]:
            break
        raised = (sums["all"] - (sums["cut"] or 0.0)) / sums["weight"]
        if raised <= level:
            break
        level = raised
    target = F.least(F.col("limit"), F.lit(level) * F.col("weight"))
    return shares.select("source", "source_size", target.alias("target"))


def _copies(seed, rate):
    """Times a document is taken: the whole part of ``rate``, and once more if its draw is below the fraction."""
    draw = F.pmod(F.xxhash64("doc_key", seed), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def mixing_plan(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MOST_REPEATS,
) -> tuple[DataFrame, DataFrame]:
    """The stored size of every document, and the rate and seed of every source.

    Every document's draw depends on its id and its source's seed only, so
    reruns agree and rows repeated with one id are taken equally often.  A few
    large documents can carry a small source's total away from its target;
    of ``SEEDS`` seeds, each source uses the one that comes closest.
    """
    sizes = stored(
        docs.select(F.col(doc_id).alias("doc_key"), F.col(source).alias("source"), word_count(text).alias("size")),
        "sizes",
    )
    rates = source_targets(sizes, weights, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    )
    drawn = sizes.join(rates, sizes["source"].eqNullSafe(rates["source"])).select(rates["source"], "target", "rate", "source_size", "doc_key", "size")
    misses = drawn.groupBy("source", "source_size", "target", "rate").agg(
        *(F.sum(_copies(F.lit(seed), F.col("rate")) * F.col("size")).alias(f"taken{seed}") for seed in range(SEEDS))
    )
    ranked = F.array_min(
        F.array(*(F.struct(F.abs(F.col(f"taken{seed}") - F.col("target")).alias("miss"), F.lit(seed).alias("seed")) for seed in range(SEEDS))),
    )
    return sizes, stored(
        misses.select(F.col("source").alias("of_source"), "source_size", "target", "rate", ranked["seed"].alias("seed")),
        "rates",
    )


def mixing_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    sizes, rates = mixing_plan(docs)
    taken = _copies(F.col("seed"), F.col("rate")) * F.col("size")
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("of_source"))).select(
        F.col("doc_key").alias("doc_id"), "size", "source_size", "target", taken.alias("taken")
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MOST_REPEATS,
) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with all its columns.

    A null or empty text has no words; its document is emitted at its source's
    rate like any other, or not at all if the whole source has no words.  A
    null source is a source of its own.
    """
    _, rates = mixing_plan(docs, doc_id, text, source, weights, most)
    keyed = docs.select(F.col(doc_id).alias("doc_key"), F.col(source).alias("source"), F.struct("*").alias("row"))
    copies = _copies(F.col("seed"), F.col("rate"))
    return (
        keyed.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
        .select("row", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select("row.*")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source, weights 5, 2 and 1 in turn."""
    return mixing_report(read_corpus(spark, data_dir))
