"""Find secrets in texts: known patterns, and strings that pass for random.

Long unbroken strings are written in some encoding (hex, base32, base36,
base64).  A battery of tests over that encoding's alphabet tells keys from
ordinary text: chi-squared uniformity of the symbols, the number of runs in the
alphabet's lower and upper half, and the correlation of neighbours.  Ordinary
text is the null hypothesis, and the share of false finds is controlled among
all strings of similar length in the corpus.  Everything runs as column
expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidemark.llm.corpus import read_corpus
from tidemark.session import stored

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, group whose length counts, least length; in the order that breaks ties of position.
KINDS = (
    ("assign", ASSIGNED, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# Encodings from the narrowest alphabet to the widest: name, pattern of a whole string, symbols.
ENCODINGS = (
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", string.digits + "abcdef"),
    ("base32", "^[A-Z2-7]+$", string.ascii_lowercase + "234567"),
    ("base36", "^([0-9a-z]+|[0-9A-Z]+)$", string.digits + string.ascii_lowercase),
    ("base64", "^.+$", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"),
)
# Chance that two letters of ordinary text are equal.
TEXT_COINCIDENCE = 0.066
FALSE_SHARE = 0.01
# A string is no candidate if the runs or the correlation are this many deviations off.
MOST_DEVIATION = 3.3
BINS_PER_DECADE = 4


def _located(df: DataFrame, text: str, name: str, pattern: str, group: int) -> DataFrame:
    """Append ``name``: start, end and value of every match, in code points.

    The texts between the matches give the positions; they are only cut where
    there is a match.
    """
    df = df.withColumn(f"{name}_hits", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    found = F.size(f"{name}_hits") > 0
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else F.col(f"{name}_hits")
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    df = df.withColumn(
        f"{name}_steps",
        F.when(
            found,
            F.arrays_zip(F.col(f"{name}_hits").alias("hit"), values.alias("value"), F.slice(gaps, 1, F.size(f"{name}_hits")).alias("gap")),
        ),
    )
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found")
    )

    def step(seen: Column, match: Column) -> Column:
        begin = seen["at"] + match["gap"]
        end = begin + F.length(match["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["found"], F.array(span)).alias("found"))

    steps = F.coalesce(F.col(f"{name}_steps"), F.array().cast(df.schema[f"{name}_steps"].dataType))
    return df.withColumn(name, F.aggregate(steps, start, step, lambda seen: seen["found"])).drop(f"{name}_hits", f"{name}_steps")


def _long_enough(finds: str, least: int) -> Column:
    return F.filter(finds, lambda s: F.length(s["value"]) >= least)


def _spans(finds: Column, rank: int, kind: str) -> Column:
    """Finds as structs that sort by start, then by the order of kinds."""
    return F.transform(
        finds,
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def _of_kind(kind: str) -> Column:
    return F.filter("found", lambda s: s["kind"] == kind)


def _count(text: Column, part: Column | str) -> Column:
    """Occurrences of a string that cannot overlap itself."""
    part = F.lit(part) if isinstance(part, str) else part
    return (F.length(text) - F.length(F.replace(text, part, F.lit("")))) / F.length(part)


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0))))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def randomness(value: Column, symbols: str) -> Column:
    """``strength`` against ordinary text (-log10 of its chance) and the ``deviation`` from a random order."""
    size, half = len(symbols), len(symbols) // 2
    n = F.length(value).cast("double")
    squares = F.aggregate(
        F.array(*(F.lit(s) for s in symbols)), F.lit(0.0), lambda total, symbol: total + F.pow(_count(value, symbol), F.lit(2.0))
    )
    uniformity = squares * size / n - n
    in_text = (1 + (n - 1) * TEXT_COINCIDENCE) * size - n
    spread = F.sqrt(F.lit(2.0 * (size - 1)) * (n - 1) / n) * (in_text / (size - 1))
    strength = -F.log10(_tail((in_text - uniformity) / spread))

    halves = F.translate(value, symbols, "L" * half + "H" * (size - half))
    low, high = _count(halves, "L"), _count(halves, "H")
    runs = 1 + _count(halves, "LH") + _count(halves, "HL")
    expected = 1 + 2 * low * high / n
    # A string of this length with symbols from one half only is in no random order.
    runs_off = F.coalesce(F.try_divide(F.abs(runs - expected), F.sqrt((expected - 1) * (expected - 2) / (n - 1))), F.lit(float("inf")))

    codes = F.transform(F.split(value, ""), lambda s: F.instr(F.lit(symbols), s) - (size + 1) / 2)
    pairs = F.zip_with(codes, F.slice(codes, 2, F.length(value)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    correlation_off = F.abs(_total(pairs) / _total(F.transform(codes, lambda a: a * a))) * F.sqrt(n)
    return F.struct(strength.alias("strength"), F.greatest(runs_off, correlation_off).alias("deviation"))


def _tested(value: Column) -> Column:
    """The battery for the narrowest encoding that can hold ``value``; null for strings without a letter."""
    tests = F.when(value.rlike("^[0-9_/+-]+$"), None)
    for name, pattern, symbols in ENCODINGS:
        spelled = F.translate(value, "-_", "+/") if name == "base64" else F.lower(value)
        tests = tests.when(value.rlike(pattern), randomness(spelled, symbols))
    return tests


def scan_secrets(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", false_share: float = FALSE_SHARE
) -> DataFrame:
    """Per document: its id and ``found``, the secrets' kind, start and end in order of position.

    Positions are code points, the end is exclusive.  Kinds are those of
    ``KINDS`` and ``random`` for strings found by the test battery that lie in
    no other find.  A null or empty text has none.
    """
    scanned = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    for name, pattern, group, _ in KINDS:
        scanned = _located(scanned, "text", name, pattern, group)
    scanned = _located(scanned, "text", "random", CANDIDATE, 0)
    known = F.concat(*(_spans(_long_enough(name, least), rank, name) for rank, (name, _, _, least) in enumerate(KINDS)))
    scanned = scanned.select("doc_id", known.alias("known"), "random")
    apart = F.filter(
        "random", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    )
    tested = F.transform(
        apart,
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _tested(s["value"]).alias("tests")),
    )
    results = stored(
        scanned.select("doc_id", "known", F.filter(tested, lambda s: s["tests"]["strength"].isNotNull()).alias("tested")), "secrets"
    )

    limits = strength_limits(results.select(F.explode("tested").alias("s")), false_share)
    # At most one entry for each doubling of the length.
    by_length = limits.agg(F.map_from_entries(F.collect_list(F.struct("length_class", "least"))).alias("limits"))
    random = F.filter(
        "tested",
        lambda s: (s["tests"]["deviation"] <= MOST_DEVIATION)
        & (s["tests"]["strength"] >= F.coalesce(F.element_at("limits", _length_class(s)), F.lit(float("inf")))),
    )
    spans = _spans(random, len(KINDS), "random")
    return results.crossJoin(F.broadcast(by_length)).select("doc_id", F.sort_array(F.concat("known", spans)).alias("found"))


def _length_class(span: Column) -> Column:
    return F.floor(F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def strength_limits(candidates: DataFrame, false_share: float) -> DataFrame:
    """The least strength that counts as a find, for each doubling of the length.

    Benjamini-Hochberg over a histogram: going down from the strongest, the
    chance of a string under ordinary text may not exceed the wanted share of
    false finds times the share of strings at least as strong.
    """
    step = F.floor(F.least(F.col("s.tests.strength"), F.lit(250.0)) * BINS_PER_DECADE)
    bins = candidates.groupBy(_length_class(F.col("s")).alias("length_class"), step.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    of_class = W.partitionBy("length_class")
    stronger = F.sum("n").over(of_class.orderBy(F.desc("bin")))
    ranked = bins.withColumn("share", stronger / F.sum("n").over(of_class)).withColumn("least", F.col("bin") / BINS_PER_DECADE)
    return ranked.where(F.pow(F.lit(10.0), -F.col("least")) <= F.col("share") * false_share).groupBy("length_class").agg(F.min("least").alias("least"))


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: finds by known kind, a digest of those, and all spans as ``kind:start:end``."""
    known = F.filter("found", lambda s: s["kind"] != "random")
    return scan_secrets(docs).select(
        "doc_id",
        *(F.size(_of_kind(name)).cast("long").alias(f"n_{name}") for name, *_ in KINDS),
        F.sha2(_joined(known).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(read_corpus(spark, data_dir))
