"""Score document quality with a regularised quadratic discriminant.

Every text becomes a few statistics, transformed to be roughly normal. Each class
gets a mean and a covariance, shrunk towards its diagonal. The score compares the
two log densities, whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.tables import documents, keep, slices
from tripkit.session import read_table

SPACE = b" \t\n\v\f\r"
CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "letter": string.ascii_letters.encode() + bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "mark": string.punctuation.encode(),
    "end": b".,",
}


def _log_odds(part: float, whole: float, usual: float, weight: float = 20) -> float:
    """Log odds of a share; short texts stay near the ``usual`` share of prose."""
    return float(np.log((part + weight * usual) / (max(whole - part, 0) + weight * (1 - usual))))


def statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text; defined for the empty text, too."""
    data = text.encode()
    counts = {name: len(data) - len(data.translate(None, members)) for name, members in CLASSES.items()}
    visible = len(data.translate(None, SPACE))
    words = data.split()
    n, distinct = len(words), len(set(words))
    with_letters = sum(map(bytes.isalpha, (w[:1] for w in words)))
    repeated = sum(map(eq, words, words[1:]))
    marks = counts["mark"] - counts["end"]
    return [
        float(np.log1p(n)),
        _log_odds(counts["upper"], counts["letter"], 0.03),
        _log_odds(counts["digit"], visible, 0.005),
        _log_odds(marks, visible, 0.005),
        _log_odds(counts["end"], visible, 0.03),
        _log_odds(with_letters, n, 0.98),
        _log_odds(repeated, n, 0.01),
        float(np.log((distinct + 20) / (n + 20))),
        float(np.log((visible + 120) / (n + 20))),
        float(np.log((len(zlib.compress(data, 1)) + 200) / (len(data) + 400))),
    ]


SIZE = len(statistics(""))


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row; a NULL text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [statistics(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, statistics array<double>")


class Discriminant:
    """Two Gaussian classes with shrunk covariances, from their counts, sums and sums of products."""

    def __init__(self, moments: dict[int, np.ndarray], shrinkage: float):
        self.classes = {}
        total = sum(m[0, 0] for m in moments.values())
        for label, m in moments.items():
            n, mean = m[0, 0], m[0, 1:] / m[0, 0]
            covariance = m[1:, 1:] / n - np.outer(mean, mean)
            shrunk = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 1e-3 * np.eye(len(mean))
            factor = np.linalg.cholesky(shrunk)
            constant = np.log(n / total) - np.log(np.diag(factor)).sum()
            self.classes[label] = (mean, np.linalg.inv(factor), constant)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        if len(self.classes) < 2:
            return np.full(len(x), float(next(iter(self.classes), 1)))
        density = {label: constant - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1) for label, (mean, whiten, constant) in self.classes.items()}
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(examples: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on all rows of ``examples`` (``statistics`` and ``quality``, 0 or 1; others are ignored).

    Tasks add up products of the statistics; only two small matrices reach Spark's driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {0: np.zeros((SIZE + 1, SIZE + 1)), 1: np.zeros((SIZE + 1, SIZE + 1))}
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, SIZE)
            quality = batch.column("quality").to_numpy()
            x = np.column_stack([np.ones(len(x)), x])
            for label, total in sums.items():
                total += x[quality == label].T @ x[quality == label]
        for label, total in sums.items():
            cells = np.arange(total.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, label, np.int32)), pa.array(cells), pa.array(total.ravel())], ["quality", "cell", "value"])

    parts = examples.where("quality in (0, 1)").select("statistics", F.col("quality").cast("int")).mapInArrow(add, "quality int, cell int, value double")
    moments: dict[int, np.ndarray] = {}
    for row in parts.groupBy("quality", "cell").agg(F.sum("value").alias("value")).collect():
        moments.setdefault(row.quality, np.zeros((SIZE + 1) ** 2))[row.cell] = row.value
    return Discriminant({label: m.reshape(SIZE + 1, -1) for label, m in moments.items() if m[0]}, shrinkage)


def score(described: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score``, the probability that a described text is of good quality."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, SIZE)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(x))], ["doc_id", "score"])

    kind = described.schema["doc_id"].dataType.simpleString()
    return described.select("doc_id", "statistics").mapInArrow(compute, f"doc_id {kind}, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for evaluation: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every row, learnt from the labels that are not held out.

    NULL and empty texts get a score as well. Without labels of both classes all
    documents score alike: as the only class, or 1 without any label. A text whose
    id repeats is scored in each row; repeated labels count once.
    """
    described = keep(describe(docs))
    known = labels.where(~held_out()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    return score(described, fit(described.join(known, "doc_id")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether its label was held out of the fit."""
    scored = quality_scores(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
