"""Whitening of embeddings: decorrelated components of unit variance.

Blocks of centred rows are reduced by QR to one small triangle, which has the
singular values and right singular vectors of all rows together. Squaring never
happens before that, so directions of little variance keep their accuracy. The
triangle is as wide as a vector, however many rows there are; only it and the
column sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.bidiagonal import right_vectors
from flowmetrics.llm.packing import record
from flowmetrics.llm.store import keep, table
from flowmetrics.llm.top_k_search import whole_numbers

#: Triangles that are stacked and reduced at once.
FAN_IN = 64
WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


@dataclass
class Whitening:
    """What was fitted: number of rows, exact column sums, directions as columns and their variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(Fraction(s, self.n)) for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of ``x``; NaN where a component has no variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return (x - self.mean) @ self.directions / np.where(self.variances > 0, np.sqrt(self.variances), np.nan)


def _rows(column: pa.Array) -> np.ndarray:
    """Lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sum per place; the halves of the numbers are added apart, so that none overflows."""
    for batch in batches:
        if len(batch):
            x = _rows(batch.column(0))
            high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
            yield record([(i, str((int(h) << 32) + int(l))) for i, (h, l) in enumerate(zip(high, low))], "place int, total string")


def _triangle(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """R of the QR factorisation of all rows in ``blocks``."""
    r = None
    for block in blocks:
        r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
    if r is not None:
        yield record([(r.tobytes(),)], "triangle binary")


def _reduced(triangles: DataFrame, width: int) -> np.ndarray:
    """One triangle for all, reduced in rounds of FAN_IN."""
    unpacked = lambda b: (np.frombuffer(x, float).reshape(-1, width) for batch in b for x in batch.column(0).to_pylist())
    triangles = keep(triangles, "triangles")
    while (count := triangles.count()) > FAN_IN:
        triangles = keep(triangles.repartition(-(-count // FAN_IN)).mapInArrow(lambda b: _triangle(unpacked(b)), "triangle binary"), "triangles")
    stacked = np.vstack([np.frombuffer(r.triangle, float).reshape(-1, width) for r in triangles.collect()])
    r = np.linalg.qr(stacked, mode="r")
    return np.vstack([r, np.zeros((width - len(r), width))])


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Fit to the rows of ``vectors`` (vector array<long>), all of one length."""
    sums = vectors.mapInArrow(_column_sums, "place int, total string").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = np.array([int(r.total) for r in sums.orderBy("place").collect()], object)
    found = Whitening(vectors.count(), sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    mean = found.mean
    centred = vectors.mapInArrow(lambda b: _triangle(_rows(x.column(0)) - mean for x in b if len(x)), "triangle binary")
    values, found.directions = right_vectors(_reduced(centred, len(sums)), components)
    variances = values / found.n
    noise = variances[0] * (len(sums) * np.finfo(float).eps) ** 2
    found.variances, found.total = np.where(variances > noise, variances, 0.0)[:components], float(variances.sum())
    return found


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``vectors`` and the identity.

    A leading column of ones takes the mean out before anything is multiplied.
    """
    used = model.variances > 0
    if not used.any():
        return 0.0

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = (model.apply(_rows(x.column(0)))[:, used] for x in batches if len(x))
        return _triangle(np.column_stack([np.ones(len(w)), w]) for w in own)

    r = _reduced(vectors.mapInArrow(whitened, "triangle binary"), int(used.sum()) + 1)[1:, 1:]
    return float(np.abs(r.T @ r / model.n - np.eye(len(r))).max())


def _apply(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    k, share = len(model.variances), model.variances / (model.total or 1.0)
    for batch in batches:
        if len(batch):
            x = _rows(batch.column(1))
            # Python's whole numbers, as n * x outgrows 64 bits in a large table
            deviation = ((x.astype(object) * model.n - model.sums) ** 2).sum(axis=1)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * k, model.n)),
                    pa.array([str(d) for d in deviation for _ in range(k)]).cast(pa.decimal128(38, 0)),
                    pa.array(model.apply(x).ravel(), from_pandas=True),
                    pa.array(np.tile(share, len(x))),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"],
            )


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whitened leading components of ``vectors`` (vec_id, vector array<long>).

    Fitted to each distinct vector once, so copies do not pull the axes. Returns per row
    and component (from 1, by falling variance; fewer if vectors are shorter): vec_id,
    component, n (distinct vectors), deviation (sum of squares of n * x - column sums,
    exact), whitened, explained (share of all variance) and identity_error (see there).

    Null and repeated vec_ids pass through. A component without variance has whitened
    null and explained 0. Vectors take part if they are as long as most distinct ones
    (the longer ones, if tied); others, empty and null ones give no row, and an empty
    table gives none. Other columns are ignored.
    """
    distinct = keep(vectors.filter(F.size("vector") > 0).select("vector").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], f"{WHITENED}, identity_error double")
    usual = F.size("vector") == lengths.size
    model = fit(distinct.filter(usual), components)
    error = identity_error(distinct.filter(usual), model)
    rows = vectors.filter(usual).select("vec_id", "vector").mapInArrow(lambda b: _apply(b, model), WHITENED)
    return rows.withColumn("identity_error", F.lit(error))


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four whitened components of every embedding, read in steps of 1/256; a deviation beyond 64 bits is null."""
    found = whiten(whole_numbers(table(spark, source_dir, "embeddings")), 4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
