"""Whitened principal components of vectors, by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix that never leaves the executors. A pass over it
gathers its Gram matrix, whose Cholesky factor R makes the rows more orthogonal once they are
divided by it; the first pass shifts the diagonal, so that the factor exists whatever the matrix.
After a few passes the rows are orthonormal to double precision, and the product of the factors
holds all there is to know about their covariance: its singular values and vectors are
those of the whole matrix. Unlike the eigenvectors of a Gram matrix they don't suffer from squaring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.storage import new_folder, read_table, write_table

#: Passes after which rows that span fewer dimensions than they have are left as they are.
MOST_PASSES = 6


def on_grid(vector: Column, steps: int = 256) -> Column:
    """The numbers of `vector` as whole numbers of 1/steps, rounded down."""
    return F.transform(vector, lambda x: F.floor(steps * x.cast("double")))


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its numbers are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _block(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of `part`, a flat array of numbers, over all blocks of rows. Each task adds up its
    own blocks; the driver gets a single array."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_block(batch.column(0), size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})
    rows = (vectors.mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
            .orderBy("at").toArrow())
    return rows["value"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """What the fitted vectors share: their number, the sum of each dimension, the unit vectors
    and variances of the leading components and each one's part of the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, block: np.ndarray) -> np.ndarray:
        """Each row's whitened place on each component; not a number on one without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return (block - self.sums / self.n) @ self.components.T * scale

    def deviations(self, block: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n x - sum)^2, exactly; null where it exceeds 64 bits."""
        largest = self.n * int(np.abs(block).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        whole = np.int64 if block.shape[1] * largest**2 < 2**63 else object
        found = ((self.n * block.astype(whole) - self.sums.astype(whole)) ** 2).sum(axis=1)
        return [int(x) if x < 2**63 else None for x in found]


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening | None:
    """Fit the leading components of `vectors`, a table of whole-number arrays of `size`
    numbers. Without rows there is none."""
    counted = _total(vectors, size, lambda x: np.append(len(x), x.sum(axis=0)), "long")
    if not len(counted):
        return None
    n, sums = int(counted[0]), counted[1:]
    centre, factor = sums / n, np.eye(size)
    for number in range(MOST_PASSES):
        def gram(x: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            rows = np.linalg.solve(factor.T, (x - centre).T)
            return (rows @ rows.T).ravel()
        squares = _total(vectors, size, gram).reshape(size, size)
        if not squares.any():
            factor = squares  # all vectors are equal
            break
        if np.abs(squares - np.eye(size)).max() < 1e-13 * size:
            break
        shift = 100 * size * np.finfo(float).eps * np.trace(squares) * np.eye(size)
        try:
            triangle = np.linalg.cholesky(squares + shift if number == 0 else squares)
        except np.linalg.LinAlgError:
            triangle = np.linalg.cholesky(squares + shift)
        factor = triangle.T @ factor
    _, lengths, directions = np.linalg.svd(factor)
    variances = lengths**2 / n
    total = variances.sum()
    variances = np.where(variances > 1e-14 * size * total, variances, 0)[:components]
    fitted = Whitening(n, sums, directions[:components], variances,
                       variances / total if variances.any() else np.zeros(len(variances)), 0.0)
    used = np.flatnonzero(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = fitted.project(x)[:, used]
        return np.append(white.sum(axis=0), (white.T @ white).ravel())
    found = _total(vectors, size, moments) / n if len(used) else np.zeros(0)
    mean, squares = found[:len(used)], found[len(used):].reshape(len(used), len(used))
    error = np.abs(squares - np.outer(mean, mean) - np.eye(len(used))).max(initial=0)
    return Whitening(fitted.n, sums, fitted.components, variances, fitted.explained, float(error))


def whiten(rows: DataFrame, vector: str, components: int = 4) -> DataFrame:
    """Place each row on the leading principal components of all different vectors.

    Vectors are first put on a grid of 1/256. Returns for each row and component, numbered from
    1 by falling variance: `row`, a struct of the row's columns but the vector, so that no name
    can clash; `component`; `n`, the number of different vectors; `deviation`, the exact sum of
    (n x - sum)^2 over dimensions; `whitened`; `explained`, the component's part of all
    variance; and `identity_error`, how far the whitened vectors' covariance is from the identity.

    Rows whose vector is null or holds a null or no finite number are left out, and so are those
    whose vector is not of the commonest length (of equally common ones, the longest). A component without
    variance has null as `whitened`. Repeated rows stay, but count once in the fit.
    """
    kept = rows.where(is_finite(F.col(vector))).select(
        F.struct(*[c for c in rows.columns if c != vector]).alias("row"), on_grid(F.col(vector)).alias("x"))
    lengths = kept.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    size = (lengths.where("size > 0").first() or [1])[0]
    kept = kept.where(F.size("x") == size)
    # Read by every pass, so written once.
    path = new_folder(rows.sparkSession, "vectors")
    different = kept.select("x").distinct()
    write_table(different, path)
    model = fit_whitening(read_table(rows.sparkSession, path, different.schema), size, components)

    def place(vectors: pa.Array) -> pa.Array:
        block = _block(vectors, size)
        white = model.project(block)
        k = white.shape[1]
        values = pa.StructArray.from_arrays(
            [pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(block))),
             pa.array([x for x in model.deviations(block) for _ in range(k)], pa.int64()),
             pa.array(white.ravel(), from_pandas=True),
             pa.array(np.tile(model.explained, len(block)))], ["component", "deviation", "whitened", "explained"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * k), values)

    placed = F.arrow_udf(place, "array<struct<component: int, deviation: long, whitened: double, explained: double>>")
    return kept.select("row", F.inline(placed("x"))).select(
        "row", "component", F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        "explained", F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def embedding_components(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding's place on the four leading whitened components."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet").select("vec_id", "embedding")
    return whiten(vectors, "embedding").select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
