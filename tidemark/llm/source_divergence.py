"""How differently the sources of each language use its words.

A ``CountVectorizer`` finds every language's terms, those in enough of its
documents, and turns each document into an exact sparse count vector.  The
vectors are summed per source, and every two sources of a language are compared
term by term.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.session import stored

# What lies between terms: every ASCII character that is not a letter.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 30
# Added to every count, so that no term has a share of nothing.
SMOOTHING = 5
# Shares are whole numbers of this part.
SHARE = 1_000_000_000
LISTED_TERMS = 50
# Terms compared at once; a task holds their shares for every source of one language.
BLOCK_TERMS = 4096

# DuckDB statement stating what document_divergence returns.
DIVERGENCE_SQL = rf"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= {MIN_DOCUMENTS}),
v AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
full_counts AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c ON (c.lang, c.source, c.term) = (g.lang, g.source, k.term)),
p AS (
  SELECT lang, source, term, n,
         1 + ({SHARE}::HUGEINT * (n + {SMOOTHING})) // (sum(n) OVER (PARTITION BY lang, source) + {SMOOTHING} * v) AS p
  FROM full_counts JOIN v USING (lang)),
q AS (
  SELECT lang, term, 1 + ({SHARE}::HUGEINT * (n + {SMOOTHING})) // (sum(n) OVER (PARTITION BY lang) + {SMOOTHING} * v) AS q
  FROM (SELECT lang, term, sum(n) AS n FROM full_counts GROUP BY ALL) JOIN v USING (lang)),
sums AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN sums s ON (s.lang, s.source, s.item) = (a.lang, a.source, b.source)),
terms AS (
  SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms)
QUALIFY part = 'pair' OR rank <= {LISTED_TERMS}
"""


def terms_of(text: Column) -> Column:
    """The terms of a text in order, with only A to Z lower-cased."""
    # Lower-casing as a whole is the same for pure ASCII, and much faster.
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, BETWEEN_TERMS), "")


def fit_terms(docs: DataFrame, min_documents: int) -> CountVectorizerModel:
    """The terms in at least ``min_documents`` documents of their language, for all languages in one pass.

    Words in ``docs`` carry their language in front, so a document counts only
    for its own.  The empty word is added to keep the vocabulary from being empty.
    """
    filler = docs.sparkSession.range(min_documents).select(F.array(F.lit("")).alias("words"))
    counter = CountVectorizer(inputCol="words", outputCol="counts", minDF=min_documents, vocabSize=2**31 - 1)
    return counter.fit(docs.select("words").unionByName(filler))


def vocabulary_table(spark: SparkSession, model: CountVectorizerModel) -> DataFrame:
    """``place, lang, term`` of every term of the model."""
    words = [(place, *word.rpartition("\0")[::2]) for place, word in enumerate(model.vocabulary) if word]
    table = pd.DataFrame(words, columns=["place", "lang", "term"])
    return spark.createDataFrame(table, "place int, lang string, term string")


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count in the total of all ``terms``, as a whole number."""
    part = (count + SMOOTHING).cast("decimal(20,0)") * SHARE
    return F.lit(1) + F.call_function("div", part, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def _block_differences(cells: pd.DataFrame) -> pd.DataFrame:
    """Sums of share differences over one block of terms, for every two sources of a language.

    Rows with a negative place hold a source's share of a term that it lacks.
    """
    names, source = np.unique(cells["source"].to_numpy(), return_inverse=True)
    place, value = cells["place"].to_numpy(), cells["share"].to_numpy()
    lacking = place < 0
    without = np.zeros(len(names), dtype=np.int64)
    without[source[lacking]] = value[lacking]
    terms, term = np.unique(place[~lacking], return_inverse=True)
    shares = np.repeat(without[:, None], len(terms), axis=1)
    shares[source[~lacking], term] = value[~lacking]
    sums = np.array([np.abs(shares - row).sum(axis=1) for row in shares])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": cells["lang"].iloc[0], "source": names[a], "item": names[b], "value": sums[a, b]})


def source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    listed_terms: int = LISTED_TERMS,
) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` ranks a source's distance to every other source of its
    language, summed over all terms; part ``term`` ranks the terms that it uses
    more than the language as a whole.  Nulls count as empty.  A repeated row is
    another document.  A language without terms has distances of 0, and an
    empty table gives no rows.  All sums are exact.
    """
    spark = docs.sparkSession
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    worded = named.select("lang", "source", F.transform(terms_of(F.col("text")), lambda t: F.concat("lang", F.lit("\0"), t)).alias("words"))
    model = fit_terms(worded, min_documents)
    vocabulary = vocabulary_table(spark, model)

    vectors = model.transform(worded).select("lang", "source", F.unwrap_udt("counts").alias("v"))
    entries = vectors.select("lang", "source", F.inline(F.arrays_zip("v.indices", "v.values")).alias("place", "n"))
    cells = stored(entries.groupBy("lang", "source", "place").agg(F.sum(F.col("n").cast("long")).alias("n")), "term-counts")

    # Sizes of every group and language, those without terms included.
    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["total", "terms"]),
        "sources",
    )
    shares = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "place", "terms", share(F.col("n"), F.col("total"), F.col("terms")).alias("share")
    )

    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    lacking = groups.select(
        "lang",
        "source",
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
        F.lit(-1).alias("place"),
        F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0).alias("share"),
    )
    dealt = shares.select("lang", "source", (F.col("place") % blocks).alias("block"), "place", "share").unionByName(lacking)
    differences = dealt.groupBy("lang", "block").applyInPandas(_block_differences, "lang string, source string, item string, value long")
    pairs = differences.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    overall = cells.groupBy("lang", "place").agg(F.sum("n").alias("n"))
    languages = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    expected = overall.join(languages, "lang").select("place", share(F.col("n"), F.col("total"), F.col("terms")).alias("expected"))
    favoured = shares.join(expected, "place").where("share > expected").select("lang", "source", "place", (F.col("share") - F.col("expected")).alias("value"))
    terms = favoured.join(vocabulary.select("place", F.col("term").alias("item")), "place").drop("place")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked_pairs = pairs.withColumn("rank", F.row_number().over(order))
    ranked_terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed_terms)
    columns = ("lang", "source", "part", "item", "value", "rank")
    return ranked_pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(
        ranked_terms.withColumn("part", F.lit("term")).select(*columns)
    )


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ."""
    return source_divergence(read_corpus(spark, data_dir))
