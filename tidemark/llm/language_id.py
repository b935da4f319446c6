"""Language identification with a sparse logistic regression on TF-IDF character n-grams.

Character trigrams are hashed to a fixed number of features.  Document
frequencies are counted over the whole training corpus; the weights are fitted
on a bounded sample with the follow-the-regularised-leader update (elastic
net), and a temperature is fitted on a part of the sample that the weights have
not seen, so scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import id_remainder, read_corpus

FEATURES = 1 << 14
# Most documents per language that the weights are fitted on.
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"
LETTER = r"\p{L}"


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features present in the text and how often: hashed byte trigrams of the lower-cased text."""
    data = np.frombuffer(f"  {text.lower()}  ".encode(), dtype=np.uint8).astype(np.uint32)
    codes = ((data[:-2] * 0x9E3779B1) ^ (data[1:-1] * 0x85EBCA6B) ^ (data[2:] * 0xC2B2AE35)) >> np.uint32(18)
    counts = np.bincount(codes, minlength=FEATURES)
    present = np.flatnonzero(counts)
    return present, counts[present]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        present, counts = trigram_counts(text)
        values = np.log1p(counts) * self.idf[present]
        return present, values / (np.sqrt(values @ values) or 1.0)

    def probabilities(self, text: str) -> np.ndarray:
        present, values = self.features(text)
        return softmax(values @ self.weights[present] / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_weights(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    n_languages: int,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.01,
    passes: int = 3,
) -> np.ndarray:
    """FTRL-proximal: every weight is the closed-form minimum of its past gradients plus the elastic net."""
    pulls = np.zeros((FEATURES, n_languages))
    squares = np.zeros((FEATURES, n_languages))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1.0 + np.sqrt(n)) / rate + l2), 0.0)

    for _ in range(passes):
        for present, values, language in examples:
            z, n = pulls[present], squares[present]
            weights = solved(z, n)
            error = softmax(values @ weights)
            error[language] -= 1.0
            gradient = values[:, None] * error
            grown = n + gradient**2
            pulls[present] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
            squares[present] = grown
    return solved(pulls, squares)


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature on a grid that gives the true languages the highest likelihood."""
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(languages)), languages] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """Number of documents with each feature, and of all documents: one fixed-size vector per task, then summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            for value in batch.column(0):
                seen[trigram_counts(value.as_py() or "")[0]] += 1
                total += 1
        yield pa.RecordBatch.from_pydict({"feature": np.arange(-1, FEATURES), "n": np.concatenate([[total], seen])})

    rows = docs.select(text).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(FEATURES + 1, dtype=np.int64)
    found[rows["feature"].to_numpy(dtype=np.int64) + 1] = rows["n"].to_numpy(dtype=np.int64)
    return found[1:], int(found[0])


def labelled_sample(docs: DataFrame, doc_id: str, text: str, lang: str, per_language: int) -> pd.DataFrame:
    """About ``per_language`` documents of each language, chosen by a hash of their id."""
    sizes = {r["lang"]: r["n"] for r in docs.groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return pd.DataFrame({"text": [], "lang": []})
    share = F.create_map(*(F.lit(v) for name, n in sizes.items() for v in (name, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1 << 30)) / float(1 << 30)
    picked = docs.where(draw < share[F.col(lang)]).select(F.col(doc_id).alias("key"), F.coalesce(text, F.lit("")).alias("text"), F.col(lang).alias("lang"))
    return picked.toPandas().sort_values(["key", "text"]).sample(frac=1.0, random_state=7)


def fit_language_model(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit on labelled documents; rows without a language or text are left out."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(LETTER))
    frequency, total = document_frequencies(labelled, text)
    sample = labelled_sample(labelled, doc_id, text, lang, per_language)
    languages = sorted(sample["lang"].unique())
    model = LanguageModel(
        languages, np.log((1 + total) / (1 + frequency)) + 1, np.zeros((FEATURES, max(1, len(languages))))
    )
    place = {name: i for i, name in enumerate(languages)}
    examples = [(*model.features(t), place[name]) for t, name in zip(sample["text"], sample["lang"], strict=True)]
    if examples:
        held = examples[: max(1, len(examples) // 5)]
        model.weights = fit_weights(examples[len(held) :] or held, len(languages))
        scores = np.array([values @ model.weights[present] for present, values, _ in held])
        model.temperature = fit_temperature(scores, np.array([language for *_, language in held]))
    return model


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and its probability ``score``, from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has seen no language.  Existing columns of these
    names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known = bool(model.languages)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        names, scores = [], []
        for value in texts:
            if value is None:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            chances = model.probabilities(value)
            best = int(chances.argmax())
            names.append(model.languages[best])
            scores.append(float(chances[best]))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    judged = F.when(F.col(text).rlike(LETTER) & F.lit(known), F.col(text))
    return kept.withColumn("_language", predict(judged)).select(*kept.columns, "_language.*")


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, by a model that has not seen one id in five."""
    held_out = id_remainder("doc_id", 5) == 0
    model = fit_language_model(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose text has a letter; where ``lang`` is null, it becomes the predicted language.

    Without any labelled document there is nothing to predict, and ``lang`` stays null.
    """
    kept = docs.where(F.col("text").rlike(LETTER))
    predicted = predict_language(kept.select(F.struct("*").alias("row"), "text"), fit_language_model(docs))
    known = F.coalesce("row.lang", F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred")))
    return predicted.select(*(known.alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    return language_report(read_corpus(spark, data_dir))
