"""Whitening of embeddings along their main directions, found by Chebyshev-filtered subspace iteration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.storage import stored

LARGEST = np.iinfo(np.int64).max


@dataclass
class Whitening:
    n: int                   # distinct vectors it was fitted on
    sums: list[int]          # their exact sum per dimension
    components: np.ndarray   # one unit eigenvector of the covariance per column
    variances: np.ndarray    # their eigenvalues, falling
    total: float             # trace of the covariance
    identity_error: float    # largest entry of the whitened vectors' covariance minus the identity

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    return column.flatten().to_numpy().reshape(len(column), -1)


def covariance_times(points: DataFrame, n: int, mean: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """Covariance of points (x array<long>) times a narrow block, and its trace, from one pass over the points.

    Every task centres its vectors before it multiplies and sends one partial sum
    of the block's size; Spark adds them up.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, squares = np.zeros(block.shape), 0.0
        for batch in batches:
            centred = matrix(batch) - mean
            product += centred.T @ (centred @ block)
            squares += np.einsum("ij,ij->", centred, centred)
        yield pa.RecordBatch.from_arrays([np.arange(product.size + 1), np.append(product, squares)], ["at", "value"])

    sums = points.mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = np.zeros(block.size + 1)
    for at, value in sums.collect():
        found[at] = value / n
    return found[:-1].reshape(block.shape), found[-1]


def main_directions(points: DataFrame, n: int, mean: np.ndarray, count: int, guard: int, degree: int, tolerance: float,
                    seed: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The `count` largest eigenvalues of the covariance with their eigenvectors, and its trace.

    A block of count + guard directions goes through a Chebyshev polynomial of
    the covariance, which damps everything below the block's smallest Ritz
    value; QR and Rayleigh-Ritz then renew the block. It ends when every residual
    is below tolerance times the largest eigenvalue, or no longer falls because
    rounding is reached.
    """
    width = min(len(mean), count + guard)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(mean), width)))[0]
    best, last = None, np.inf
    while True:
        image, total = covariance_times(points, n, mean, block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        largest = max(values[0], np.finfo(float).tiny)
        residual = np.linalg.norm(image - block * values, axis=0)[:count].max() / largest
        if best is None or residual < last:
            best = values[:count], block[:, :count], total
        if residual <= tolerance or width == len(mean) or (residual < 1e-10 and residual > last / 2):
            return best
        last = min(last, residual)
        middle = max(values[-1], 1e-6 * largest) / 2
        scale = first = middle / (largest - middle)
        before, block = block, (image - middle * block) * scale / middle
        for _ in range(degree - 1):
            image = covariance_times(points, n, mean, block)[0]
            following = 1 / (2 / first - scale)
            before, block = block, 2 * (image - middle * block) * following / middle - scale * following * before
            scale = following
        block = np.linalg.qr(block)[0]


def fit_whitening(points: DataFrame, count: int = 4, guard: int = 28, degree: int = 12, tolerance: float = 1e-13,
                  seed: int = 7) -> Whitening | None:
    """Fit on points (x array<long>, all of one length): their mean and main directions.

    Directions without variance are left out, so there can be fewer than count.
    None if there are no points.
    """
    sums = points.select(F.posexplode("x")).groupBy("pos").agg(
        F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("pos").collect()
    if not sums:
        return None
    n, totals = sums[0]["n"], [int(row["total"]) for row in sums]
    mean = np.array([total / n for total in totals])
    values, components, total = main_directions(points, n, mean, count, guard, degree, tolerance, seed)
    kept = values > 1e-12 * total
    values, components = values[kept], components[:, kept]
    components = components * np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(values))])
    scaled = components / np.sqrt(values)
    covariance = scaled.T @ covariance_times(points, n, mean, scaled)[0]
    error = float(np.abs(covariance - np.eye(len(values))).max()) if len(values) else 0.0
    return Whitening(n, totals, components, values, total, error)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Each row of vectors (vec_id, x array<long>) on each component of the fit.

    Returns vec_id, component (from 1), deviation (the exact squared length of n * x minus
    the sums; null beyond 64 bits) and whitened, the centred vector's length
    along the component over the standard deviation there.
    """
    scaled = fitted.components / np.sqrt(fitted.variances)
    mean, n, count = fitted.mean, fitted.n, len(fitted.variances)
    sums = np.array(fitted.sums, dtype=object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch)
            reach = n * float(np.abs(x).max(initial=0)) + max(map(abs, fitted.sums))
            if reach ** 2 * len(mean) < LARGEST / 2:
                apart = n * x - sums.astype(np.int64)
                deviations = np.einsum("ij,ij->i", apart, apart).tolist()
            else:
                apart = n * x.astype(object) - sums
                deviations = [value if value <= LARGEST else None for value in (apart * apart).sum(axis=1)]
            rows = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(deviations, pa.int64()).take(pa.array(rows)), pa.array(((x - mean) @ scaled).ravel())],
                ["vec_id", "component", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(project, "vec_id long, component int, deviation long, whitened double")


def whitened_embeddings(vectors: DataFrame, count: int = 4) -> DataFrame:
    """Whiten vectors (vec_id, embedding) in steps of 1/256 along their `count` main directions.

    Rows with a null vector or null or non-finite entries are left out, as are
    rows whose length is not the most common one (the longest of equals). The fit
    takes every distinct vector once, so copies don't pull the mean; repeated
    rows still give a row each. Vectors without any spread, and an empty table, give no rows.

    Returns vec_id, component, n, deviation, whitened, explained (the
    component's share of all variance) and identity_error.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("long"))
    usable = vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", steps.alias("x"))
    common = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    usable = usable.where(F.size("x") == (common["width"] if common else 0))
    fitted = fit_whitening(stored(usable.select("x").distinct(), "distinct-vectors"), count)
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                                        "whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(value / fitted.total)) for value in fitted.variances])
    return whiten(usable, fitted).select(
        "vec_id", "component", F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four main directions."""
    return whitened_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
