"""Whiten vectors along the leading eigenvectors of their exact covariance, found by slicing its spectrum.

Moments are summed in whole numbers on the executors.  The driver then works on
one matrix, as large as the vectors are long: an LDLᵀ factorisation of the
covariance less a shift tells how many eigenvalues lie above the shift, and so
isolates and numbers them; Rayleigh quotient iteration converges to each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.llm.vectors import as_matrix, whole_numbers
from tidemark.session import stored

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
# Eigenvalues below this part of the largest possible one cannot be told from 0.
SMALLEST = 1e-12
# Whole numbers up to this one are exact in floating point.
EXACT = 1 << 53


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of LDLᵀ, by Sylvester's law.

    Pivots are single entries of the diagonal, or 2 by 2 blocks where the
    diagonal is too small; such a block has one eigenvalue of each sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        place = int(np.argmax(size.diagonal()))
        row, column = divmod(int(np.argmax(size)), len(rest))
        if size[row, column] == 0:
            break
        single = size[place, place] >= 0.64 * size[row, column]
        pivots = [place] if single else [row, column]
        above += int(rest[place, place] > 0) if single else 1
        others = np.delete(np.arange(len(rest)), pivots)
        links = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - links @ np.linalg.solve(rest[np.ix_(pivots, pivots)], links.T)
    return above


def _towards(matrix: np.ndarray, shift: float, vector: np.ndarray, known: np.ndarray) -> np.ndarray:
    """One step of inverse iteration, at right angles to the ``known`` eigenvectors."""
    try:
        vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
        vector = np.linalg.solve(matrix - (shift + np.spacing(np.abs(matrix).max())) * np.eye(len(matrix)), vector)
    for _ in range(2):
        vector = vector - known.T @ (known @ vector)
        vector = vector / np.linalg.norm(vector)
    return vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues in falling order and their unit eigenvectors as rows.

    Stops before eigenvalues that cannot be told from 0.  Each eigenvector's
    largest entry is positive.
    """
    size = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    if size == 0:
        return values, vectors
    lowest = SMALLEST * size
    # How many eigenvalues lie above each shift tried so far.
    above = {lowest: eigenvalues_above(matrix, lowest), 2 * size: 0}
    random = np.random.default_rng(0)
    for number in range(1, min(most, above[lowest]) + 1):
        while True:
            low = max(s for s, count in above.items() if count >= number)
            high = min(s for s, count in above.items() if count < number)
            middle = (low + high) / 2
            together = high - low <= SMALLEST * size  # equal eigenvalues: any basis will do
            if above[low] - above[high] == 1 or together:
                vector = random.standard_normal(len(matrix))
                for _ in range(3):
                    vector = _towards(matrix, middle, vector, vectors)
                value = vector @ matrix @ vector
                for _ in range(8):
                    if np.linalg.norm(matrix @ vector - value * vector) <= 4 * np.finfo(float).eps * size:
                        break
                    vector = _towards(matrix, value, vector, vectors)
                    value = vector @ matrix @ vector
                # The counts on both sides certify the eigenvalue's number.
                if together or low < value <= high:
                    break
            above[middle] = eigenvalues_above(matrix, middle)
        values, vectors = np.append(values, value), np.vstack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return values, vectors


def _products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of every two columns of whole numbers."""
    step = EXACT // max(1, int(np.abs(rows).max(initial=0)) ** 2)
    if not step:
        return rows.T @ rows
    parts = (rows[i : i + step].astype(float) for i in range(0, len(rows), step))
    return sum(((p.T @ p).astype(np.int64) for p in parts), np.zeros((rows.shape[1],) * 2, dtype=np.int64))


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "long") -> list:
    """Sums over all rows of the numbers that ``measure`` gives for a matrix of vectors; whole ones are exact."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(as_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

    part = F.col("part").cast("decimal(38,0)" if kind == "long" else kind)
    sums = vectors.select("vector").mapInArrow(run, f"place long, part {kind}").groupBy("place").agg(F.sum(part).alias("total"))
    return [int(total) if kind == "long" else total for _, total in sorted(sums.collect())]


def exact_moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of vectors, the whole numbers next to their mean, what their sums exceed those by, and their covariance.

    Vectors are centred before they are multiplied.  All sums are exact, so the
    covariance is off by its last rounding only.
    """
    *sums, n = _totals(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    centre = [(2 * s + n) // (2 * n) for s in sums]
    excess = [s - n * c for s, c in zip(sums, centre, strict=True)]
    near = np.array(centre, dtype=np.int64)
    products = _totals(vectors, lambda rows: _products(rows - near).ravel())
    pairs = zip(products, ((a, b) for a in excess for b in excess), strict=True)
    covariance = np.array([(n * product - a * b) / (n * n) for product, (a, b) in pairs])
    return n, near, np.array(excess, dtype=np.int64), covariance.reshape(len(sums), -1)


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Project vectors of whole numbers onto their leading components, scaled to variance 1: columns ``WHITENED``.

    ``vectors`` has ``vec_id`` and ``vector``.  The result has one row per vector
    and component, numbered by falling eigenvalue.  ``deviation`` is the sum of
    (n * x - sum of x)^2 over a vector's components x, ``explained`` the
    component's share of the whole variance, and ``identity_error`` the greatest
    distance of the result's own covariance from the identity.

    Vectors of another length than most are left out, and so are components
    without variance; equal vectors, or a single one, therefore give no rows.
    A repeated row counts each time.
    """
    spark = vectors.sparkSession
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None or not lengths["length"]:
        return spark.createDataFrame([], WHITENED)
    vectors = vectors.where(F.size("vector") == lengths["length"])
    n, near, excess, covariance = exact_moments(vectors)
    values, axes = leading_eigenpairs(covariance, most)
    if not len(values):
        return spark.createDataFrame([], WHITENED)
    scaled = axes.T / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = as_matrix(batch.column(1)) - near
                deviation = ((n * rows - excess) ** 2).sum(axis=1)
                whitened = (rows - excess / n) @ scaled
                columns = [batch.column(0), pa.array(deviation), pa.array(list(whitened))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "vector"])

    whitened = stored(vectors.select("vec_id", "vector").mapInArrow(project, "vec_id long, deviation long, vector array<double>"), "whitened")
    sums = np.array(_totals(whitened, lambda rows: np.vstack([rows.T @ rows, rows.sum(axis=0)]).ravel(), "double")).reshape(-1, len(values)) / n
    error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(values))).max())
    explained = F.array(*(F.lit(float(v)) for v in values / np.trace(covariance)))
    return whitened.select("vec_id", "deviation", F.posexplode("vector").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, in steps of 1/64, on their leading components."""
    return whiten(whole_numbers(read_corpus(spark, data_dir, "embeddings"), "vec_id", "embedding", SCALE, OFFSET))
