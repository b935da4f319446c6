"""Score texts with a Brown class-based bigram model.

The exchange algorithm puts words into classes so that neighbouring classes
tell as much about each other as possible.  A text's probability is that of its
class sequence times that of each word within its class.

The exchange works on a matrix of fixed size: the most frequent words move one by
one, all others together with the words that share their ending.  Spark then
counts which classes stand next to each further frequent word, and the word joins
the class that fits them best.  Word counts stay a distributed table: only words
with at least a fixed share of all tokens, whose number that share bounds, are
broadcast, and the rest are joined.  Those rarer words, like unseen ones, have the
class of their ending.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import id_remainder, read_corpus
from tidemark.session import stored

# The token after the last word; no word contains white space.
END = b"\n"
# Words with at least this share of all tokens are broadcast, so there are at most as many.
FREQUENT_SHARE = 1 / (1 << 19)
OWN_UNITS = 512
ENDING_UNITS = 511
UNITS = OWN_UNITS + ENDING_UNITS + 1
CLASSES = 64
SWEEPS = 8
# Added to every count within a class, the unseen word's included.
ADDED = 0.5
# Weight of a class's overall share against its share after the class before.
SMOOTHING = 0.02
COUNTER_WORDS = 300_000
PAIRS_AT_ONCE = 1 << 20
# Words whose neighbours are summed up together.
BLOCK_WORDS = 512


def tokens_of(text: str | None) -> list[bytes]:
    """Words in lower-case ASCII letters, then the end; bytes split and fold only ASCII characters."""
    return [*(text or "").encode().lower().split(), END]


@dataclass
class ClassModel:
    """Frequent words with their counts and classes, the class of every unit and the class statistics."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    types: int
    classes: np.ndarray = field(default_factory=lambda: np.zeros(UNITS, dtype=np.int64))
    word_classes: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((CLASSES, CLASSES)))
    class_tokens: np.ndarray = field(default_factory=lambda: np.zeros(CLASSES))
    class_types: np.ndarray = field(default_factory=lambda: np.zeros(CLASSES))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "places"}

    def places_of(self, tokens: list[bytes]) -> np.ndarray:
        """Place of each token among the frequent words, or -1."""
        if "places" not in self.__dict__:
            self.places = {word: i for i, word in enumerate(self.words)}
        return np.fromiter(map(self.places.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))

    def units_of(self, tokens: list[bytes], places: np.ndarray) -> np.ndarray:
        """The clustered unit of each token: its own, that of its ending, or the end's."""
        units = np.where(places >= 0, places, UNITS)
        others = np.flatnonzero((places < 0) | (places >= OWN_UNITS))
        units[others] = _ending_units(tokens, others)
        units[-1] = UNITS - 1
        return units

    def classes_of(self, tokens: list[bytes], places: np.ndarray) -> np.ndarray:
        """The class of each token; the last one is the end."""
        classes = self.word_classes[places] if len(self.words) else np.zeros(len(places), dtype=np.int64)
        others = np.flatnonzero(places < 0)
        classes[others] = self.classes[_ending_units(tokens, others)]
        classes[-1] = self.classes[UNITS - 1]
        return classes


def _ending_units(tokens: list[bytes], which: np.ndarray) -> np.ndarray:
    return np.fromiter((OWN_UNITS + crc32(tokens[i][-3:]) % ENDING_UNITS for i in which), dtype=np.int64, count=len(which))


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word`` and ``n`` for every token of the corpus; each task sums before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(tokens_of(value.as_py()))
                if len(seen) > COUNTER_WORDS:
                    yield packed(seen)
                    seen.clear()
        yield packed(seen)

    def packed(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"]
        )

    return docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


ROWS = "number long, row binary"


def _rows(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"number": pa.array(rows.keys(), pa.int64()), "row": pa.array([r.astype(np.int64).tobytes() for r in rows.values()], pa.binary())}
    )


def _summed(rows: DataFrame, finish: Callable = lambda row: row, unpack: Callable = lambda row: row) -> Iterator[tuple[int, np.ndarray]]:
    """Add up the rows of each number in Spark, unpacked, and apply ``finish`` to the sums; what is left reaches the driver."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, row in zip(*batch.columns, strict=True):
                sums[number.as_py()] = sums.get(number.as_py(), 0) + unpack(np.frombuffer(row.as_py(), dtype=np.int64))
        yield _rows({number: finish(row) for number, row in sums.items()})

    for number, row in rows.repartition("number").mapInArrow(total, ROWS).toLocalIterator():
        yield number, np.frombuffer(row, dtype=np.int64)


def _pair_counts(docs: DataFrame, text: str, size: int, numbers: Callable[[list[bytes]], np.ndarray]) -> np.ndarray:
    """How often each number follows each other one in the texts, of ``size`` numbers that ``numbers`` gives the tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, waiting, waits = np.zeros(size * size, dtype=np.int64), [], 0
        for batch in batches:
            for value in batch.column(0):
                found = numbers(tokens_of(value.as_py()))
                waiting.append(np.roll(found, 1) * size + found)
                waits += len(found)
                if waits > PAIRS_AT_ONCE:
                    pairs += np.bincount(np.concatenate(waiting), minlength=len(pairs))
                    waiting, waits = [], 0
        if waiting:
            pairs += np.bincount(np.concatenate(waiting), minlength=len(pairs))
        yield _rows({number: row for number, row in enumerate(pairs.reshape(size, size)) if row.any()})

    matrix = np.zeros((size, size), dtype=np.int64)
    for number, row in _summed(docs.select(text).mapInArrow(count, ROWS)):
        matrix[number] = row
    return matrix


def unit_pairs(docs: DataFrame, text: str, model: ClassModel) -> np.ndarray:
    """How often each unit follows each other one: a matrix of fixed size."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _pair_counts(docs, text, UNITS, lambda tokens: shared.value.units_of(tokens, shared.value.places_of(tokens)))


def class_pairs(docs: DataFrame, text: str, model: ClassModel) -> np.ndarray:
    """How often each class follows each other one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _pair_counts(docs, text, CLASSES, lambda tokens: shared.value.classes_of(tokens, shared.value.places_of(tokens)))


def fitting_classes(docs: DataFrame, text: str, model: ClassModel, between: np.ndarray) -> np.ndarray:
    """Class of every frequent word: for those without a unit of their own, the one that best fits their neighbours' classes.

    ``between`` counts the pairs of classes.  A task counts neighbours in a table
    of ``2 * CLASSES`` small numbers per frequent word.
    """
    classes = model.word_classes.copy()
    if len(classes) <= OWN_UNITS:
        return classes
    shared = docs.sparkSession.sparkContext.broadcast(model)
    width, n_blocks = 2 * CLASSES, -(-len(classes) // BLOCK_WORDS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = shared.value, np.zeros(n_blocks * BLOCK_WORDS * width, dtype=np.int32)
        for batch in batches:
            for value in batch.column(0):
                tokens = tokens_of(value.as_py())
                places = model.places_of(tokens)
                near = model.classes_of(tokens, places)
                which = places >= OWN_UNITS
                at = places[which] * width
                np.add.at(counts, at + np.roll(near, 1)[which], 1)
                np.add.at(counts, at + CLASSES + np.roll(near, -1)[which], 1)
        for number, block in enumerate(counts.reshape(n_blocks, -1)):
            # Only what is there, so that a task writes no more than its tokens ask for.
            at = np.flatnonzero(block)
            if len(at):
                yield _rows({number: at << 32 | block[at]})

    def unpack(packed: np.ndarray) -> np.ndarray:
        block = np.zeros(BLOCK_WORDS * width, dtype=np.int64)
        block[packed >> 32] = packed & 0xFFFFFFFF
        return block

    tokens = np.log(between.sum(0) + 1)
    follows = np.log(between + ADDED)

    def best(block: np.ndarray) -> np.ndarray:
        before, after = np.split(block.reshape(-1, width), 2, axis=1)
        return np.argmax(before @ follows + after @ follows.T - 2 * before.sum(1, keepdims=True) * tokens, axis=1)

    for number, found in _summed(docs.select(text).mapInArrow(count, ROWS), best, unpack):
        start = max(number * BLOCK_WORDS, OWN_UNITS)
        end = min((number + 1) * BLOCK_WORDS, len(classes))
        classes[start:end] = found[start - number * BLOCK_WORDS : end - number * BLOCK_WORDS]
    return classes


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, n_classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of every unit: each in turn moves to the class that raises the bigram likelihood most."""
    n = len(pairs)
    before, after = pairs.sum(1), pairs.sum(0)
    order = np.argsort(-(before + after), kind="stable")
    classes = np.empty(n, dtype=np.int64)
    classes[order] = np.arange(n) % n_classes
    between = np.zeros((n_classes, n_classes), dtype=np.int64)
    np.add.at(between, (classes[:, None], classes[None, :]), pairs)
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            if not before[unit] + after[unit]:
                continue
            old, own = classes[unit], pairs[unit, unit]
            out = np.bincount(classes, weights=pairs[unit], minlength=n_classes).astype(np.int64)
            into = np.bincount(classes, weights=pairs[:, unit], minlength=n_classes).astype(np.int64)
            out[old] -= own
            into[old] -= own
            between[old] -= out
            between[:, old] -= into
            between[old, old] -= own
            log_between, diagonal = _x_log_x(between), np.diagonal(between)
            gain = (_x_log_x(between + out) - log_between).sum(1) + (_x_log_x(between + into[:, None]) - log_between).sum(0)
            gain += _x_log_x(diagonal + out + into + own) + _x_log_x(diagonal) - _x_log_x(diagonal + out) - _x_log_x(diagonal + into)
            for sums, added in ((between.sum(1), before[unit]), (between.sum(0), after[unit])):
                gain -= _x_log_x(sums + added) - _x_log_x(sums)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-9 else old
            moved += new != old
            classes[unit] = new
            between[new] += out
            between[:, new] += into
            between[new, new] += own
        if not moved:
            break
    return classes


def fit_class_model(docs: DataFrame, text: str = "text") -> tuple[ClassModel, DataFrame]:
    """The class model of a corpus, and its stored table of all word counts."""
    spark = docs.sparkSession
    counts = stored(word_counts(docs, text), "words")
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    frequent = counts.where(F.col("n") >= total * FREQUENT_SHARE).where(F.octet_length("word") <= 100).toPandas()
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True])
    model = ClassModel(
        [bytes(w) for w in frequent["word"]], frequent["n"].to_numpy(dtype=np.int64), int(total), int(types)
    )
    if not total:
        return model, counts
    pairs = unit_pairs(docs, text, model)
    model.classes = exchange(pairs)
    between = np.zeros((CLASSES, CLASSES), dtype=np.int64)
    np.add.at(between, (model.classes[:, None], model.classes[None, :]), pairs)
    model.word_classes = model.classes[model.units_of([*model.words, END], np.arange(len(model.words) + 1))[:-1]]
    model.word_classes[[w == END for w in model.words]] = model.classes[UNITS - 1]
    if len(model.words) > OWN_UNITS:
        model.word_classes = fitting_classes(docs, text, model, between)
        between = class_pairs(docs, text, model)
    model.class_tokens = between.sum(0)
    follows = between / np.maximum(between.sum(1, keepdims=True), 1)
    overall = (model.class_tokens + 1) / (model.class_tokens.sum() + CLASSES)
    model.transitions = np.log10((1 - SMOOTHING) * follows + SMOOTHING * overall)
    shared = spark.sparkContext.broadcast(model)

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            words = batch.column(0).to_pylist()
            classes = shared.value.classes_of([*words, END], shared.value.places_of([*words, END]))
            classes = np.where([w == END for w in [*words, b""]], classes[-1], classes)[:-1]
            types += np.bincount(classes, minlength=CLASSES)
        yield pa.RecordBatch.from_pydict({"class": np.arange(CLASSES), "n": types})

    for number, n in counts.select("word").mapInArrow(classed, "class long, n long").groupBy("class").agg(F.sum("n")).collect():
        model.class_types[number] = n
    return model, counts


PARTS = "doc_id long, text_key long, word binary, times long, headers long, n_tokens long, n_known long, base_score double, score double"


def _parts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """What each text's score needs: a row of sums over frequent words, and its other words with their number."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [part.split()[0] for part in PARTS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        within = np.log10(model.class_tokens + ADDED * (model.class_types + 1))
        log_added, log_one = np.log10(model.counts + ADDED), np.log10(model.counts + 1)
        out: tuple[list, ...] = tuple([] for _ in names)

        def add(*row) -> None:
            for column, value in zip(out, row, strict=True):
                column.append(value)

        for batch in batches:
            for doc_id, text_key, text in zip(*batch.columns, strict=True):
                doc_id, text_key, tokens = doc_id.as_py(), text_key.as_py(), tokens_of(text.as_py())
                places = model.places_of(tokens)
                classes = model.classes_of(tokens, places)
                frequent = places[places >= 0]
                score = model.transitions[np.roll(classes, 1), classes].sum() - within[classes].sum() + log_added[frequent].sum()
                base = log_one[frequent].sum() - len(tokens) * np.log10(model.tokens + model.types + 1)
                mark = b"\n%d %d" % (doc_id or 0, text_key)
                add(doc_id, text_key, mark, 0, 1, len(tokens), len(frequent), float(base), float(score))
                for word, times in Counter([tokens[i] for i in np.flatnonzero(places < 0)]).items():
                    add(doc_id, text_key, word, times, 0, 0, 0, 0.0, 0.0)
                if len(out[0]) > 50_000:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names=names
                    )
                    out = tuple([] for _ in names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names=names)

    return docs.mapInArrow(run, PARTS)


def score_texts(
    docs: DataFrame, model: ClassModel, counts: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: ``n_tokens``, ``n_known``, ``base_score`` (add-one unigrams), ``score`` and ``perplexity``.

    Scores are log10 probabilities of the whole text with its end.  A null text
    counts as empty.  Rows repeated with the same id and text are scored alike.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    parts = _parts(docs.select(F.col(doc_id).cast("long"), F.xxhash64(body), body), model)
    n = F.coalesce(F.col("n"), F.lit(0))
    joined = parts.join(counts, "word", "left")
    sums = joined.groupBy("doc_id", "text_key").agg(
        F.sum("headers").alias("rows"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + F.col("times") * F.log10(n + 1)).alias("base_score"),
        F.sum(F.col("score") + F.col("times") * F.log10(n + ADDED)).alias("score"),
    )
    each = [(F.col(c) / F.col("rows")).cast(k).alias(c) for c, k in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))]
    per_row = sums.select("doc_id", *each, F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("copy")).drop("copy")
    return per_row.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def score_report(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document with a model of those that are not held out."""
    model, counts = fit_class_model(docs.where(~held_out))
    return score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one id in seven is held out of the training."""
    return score_report(read_corpus(spark, data_dir), id_remainder("doc_id", 7) == 2)
