"""Whitening of embeddings: decorrelated components of unit variance.

Vectors are turned into whole numbers first, so that their count, sums and squared
distances from the mean are exact.  The covariance is added up by tasks, centred
before multiplying; only sums of the size of one vector or one covariance matrix
leave a task.  The matrix is as wide as a vector, whatever the number of rows, and
``eigen`` extracts its main components.

All vectors of a table have one length: the one that most vectors have, the longer
one if two are as frequent.  Left out are vectors of other lengths, null and empty
ones, and those that hold a null, NaN or infinite entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.eigen import largest_eigenpairs
from quarry.sources.tables import read_table

SCALE, OFFSET = 1024, 100_000
#: Larger entries are taken as this, so that sums stay exact.
LARGEST = float(1 << 40)


def whole_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a proper vector of ``width`` entries, and these as whole numbers."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == width)
    entries = column.take(pa.array(rows)).flatten()
    entries = entries.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, width)
    proper = np.isfinite(entries).all(axis=1)
    entries = np.clip(entries[proper], -LARGEST, LARGEST)
    return rows[proper], np.floor(SCALE * entries).astype(np.int64) + OFFSET


@dataclass
class Whitening:
    """Means and components of a table of vectors."""

    n: int
    #: Sum of the whole numbers of every dimension.
    sums: list[int]
    #: Eigenvalues of the covariance, falling, and their share of all variance.
    values: np.ndarray
    explained: np.ndarray
    #: Unit eigenvectors as columns.
    vectors: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - np.array([s / self.n for s in self.sums])

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """The components of whole vectors, each with variance 1."""
        return self.centred(vectors) @ self.vectors / np.sqrt(self.values)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The exact sum of ``(n x - sum)^2`` of each vector; None if it needs more than 64 bits."""
        sums = np.array(self.sums, dtype=object)
        rough = (self.centred(vectors) * self.n)**2 @ np.ones(len(self.sums))
        if rough.max(initial=0) < 2.0**62 and max(map(abs, self.sums)) < 1 << 62:
            return ((self.n * vectors - np.array(self.sums))**2).sum(axis=1).tolist()
        exact = [int((((self.n * row.astype(object)) - sums)**2).sum()) for row in vectors]
        return [value if value < 1 << 63 else None for value in exact]


def _sum_of_tasks(embeddings: DataFrame, width: int, size: int, figures) -> np.ndarray:
    """``figures(vectors)``, an array of ``size`` numbers per batch, added up over all vectors of the table."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((figures(whole_vectors(batch.column(0), width)[1]) for batch in batches), np.zeros(1))
        if len(total) == size:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total.astype(float))], ["at", "value"])

    rows = embeddings.mapInArrow(add, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros(size)
    for at, value in rows.collect():
        out[at] = value
    return out


def fit_whitening(embeddings: DataFrame, components: int = 8, column: str = "embedding") -> Whitening | None:
    """Find the main components of all proper vectors.

    There are fewer than ``components`` if the vectors have fewer entries or vary
    in fewer directions, and None comes back if no vector is proper.
    """
    vectors = embeddings.select(F.col(column).cast("array<double>").alias("vector"))
    lengths = vectors.groupBy(F.size("vector").alias("width")).count().where("width > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    width = common.width

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, dtype=np.int64)
        for batch in batches:
            own = whole_vectors(batch.column(0), width)[1]
            total += np.append(own.sum(axis=0), len(own))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(total)], ["at", "value"])

    rows = vectors.mapInArrow(sums, "at bigint, value bigint").groupBy("at").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    total = {row.at: int(row.value) for row in rows}
    n, total = total.get(width, 0), [total.get(i, 0) for i in range(width)]
    if not n:
        return None
    fit = Whitening(n, total, np.zeros(0), np.zeros(0), np.zeros((width, 0)))

    def products(own: np.ndarray) -> np.ndarray:
        centred = fit.centred(own)
        return (centred.T @ centred).ravel()

    covariance = _sum_of_tasks(vectors, width, width * width, products).reshape(width, width) / n
    values, found = largest_eigenpairs(covariance, components)
    some = values > width * np.finfo(float).eps * np.trace(covariance)
    return Whitening(n, total, values[some], values[some] / np.trace(covariance) if some.any() else values[some],
                     found[:, some])


def identity_error(embeddings: DataFrame, fit: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(fit.values)

    def products(own: np.ndarray) -> np.ndarray:
        whitened = fit.whiten(own)
        return np.append(whitened.T @ whitened, whitened.sum(axis=0))

    vectors = embeddings.select(F.col(column).cast("array<double>").alias("vector"))
    total = _sum_of_tasks(vectors, len(fit.sums), k * k + k, products) / fit.n
    means = total[k * k:]
    return float(np.abs(total[:k * k].reshape(k, k) - np.outer(means, means) - np.eye(k)).max(initial=0))


def whiten(embeddings: DataFrame, fit: Whitening, column: str = "embedding") -> DataFrame:
    """The rows with a proper vector, with ``whitened`` (array) and ``deviation``.

    ``deviation`` is ``n^2`` times the squared distance from the mean, in whole
    numbers; null if it needs more than 64 bits.  Input columns with these two names
    are replaced.
    """
    new = {"whitened": "array<double>", "deviation": "bigint"}
    columns = [c for c in embeddings.columns if c not in new]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, own = whole_vectors(batch.column("vector"), len(fit.sums))
            whitened = pa.array(list(fit.whiten(own)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(rows)), whitened, pa.array(fit.deviations(own), pa.int64())],
                ["row", *new])

    row = embeddings.select(F.struct(*[embeddings[c] for c in columns]).alias("row"),
                            embeddings[column].cast("array<double>").alias("vector"))
    schema = row.select("row", *[F.expr(f"CAST(NULL AS {kind})").alias(name) for name, kind in new.items()]).schema
    return row.mapInArrow(transform, schema).select("row.*", *new)


def _element(values: np.ndarray, place: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values.tolist())), F.col(place))


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight main components of every embedding, one row each, with the quality of the fit."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fit = fit_whitening(embeddings)
    if fit is None or not len(fit.values):
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    error = identity_error(embeddings, fit)
    return whiten(embeddings, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        _element(fit.explained, "component").alias("explained"), F.lit(error).alias("identity_error"))
