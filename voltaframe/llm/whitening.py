"""Whitening of embedding vectors by spectral divide and conquer.

Whitened vectors have no correlated dimensions and unit variance along each of the
leading components, so that distances between them treat all components alike.

1. Entries are put on a grid of 1 / ``GRID``. Each different vector counts once in what
   follows, and sums of whole numbers are exact, so the result depends neither on copies
   nor on the order of additions.
2. Tasks add up products of centred vectors; one number per pair of dimensions reaches
   the driver, however many vectors there are.
3. The eigenvectors of this covariance are found without an eigenvalue routine: the polar
   factor of the matrix, shifted by its mean eigenvalue, gives the projector onto the
   components above the shift. The two subspaces are split further in the same way until
   each holds one component or equal eigenvalues. Polar factors come from the dynamically
   weighted Halley iteration in its QR form.
4. The projection, a matrix of ``components`` rows, is sent to all tasks.

A vector that is null, or holds a null, NaN, infinity or an entry beyond ``LARGEST``, is
unusable and gets no whitened form, as does one whose length differs from that of most
vectors. Components without variance are left out, so an empty table, or one with a single
vector, has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from voltaframe.llm.arrow_columns import Compute, add_columns

GRID = 64
# Added to every entry on the grid, which makes ordinary embeddings positive numbers.
OFFSET = 1_000_000
LARGEST = float(1 << 45)
COMPONENTS = 16
ADDED_BY = 32
EPSILON = float(np.finfo(float).eps)


def on_grid(vector: str) -> Column:
    """The entries of a vector as whole numbers of grid steps; null for an unusable vector."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID) + OFFSET))


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without eigenvalues at zero."""
    size, identity = len(matrix), np.eye(len(matrix))
    x, low = matrix / np.linalg.norm(matrix), EPSILON
    while True:
        s = low * low
        d = np.cbrt(4 * (1 - s) / s**2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - s) / (s * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, identity]))[0]
        better = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        better = (better + better.T) / 2
        moved, x = np.linalg.norm(better - x), better
        low = min(1.0, low * (a + b * s) / (1 + c * s))
        if low > 1 - 10 * EPSILON and moved < np.cbrt(EPSILON):
            return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the subspaces above and below the mean eigenvalue."""
    size = len(matrix)
    mean, spread = np.trace(matrix) / size, np.linalg.norm(matrix - np.trace(matrix) / size * np.eye(size)) / size
    start = np.random.default_rng(size).normal(size=(size, size))
    # An eigenvalue right at the shift belongs to neither side: then the shift moves a little.
    for moved in (0, 1e-3, -1e-3, 3e-3, -3e-3):
        projector = (polar_factor(matrix - (mean + moved * spread) * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10:
            break
    basis = np.linalg.qr(projector @ start[:, :above])[0]
    basis = np.linalg.qr(projector @ basis, mode="complete")[0]
    return basis[:, :above], basis[:, above:]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix and their unit eigenvectors, one per row."""
    smallest = 4 * EPSILON * np.linalg.norm(matrix)
    waiting, found = [np.eye(len(matrix))], []
    while waiting:
        basis = waiting.pop()
        inner = basis.T @ matrix @ basis
        inner, size = (inner + inner.T) / 2, len(inner)
        if size == 1 or np.linalg.norm(inner - np.trace(inner) / size * np.eye(size)) <= smallest:
            found.append(basis)
        else:
            waiting += [basis @ part for part in _split(inner)]
    vectors = np.hstack(found).T
    values = np.einsum("ij,jk,ik->i", vectors, matrix, vectors)
    order = np.argsort(-values)
    return values[order], vectors[order]


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: ``n`` different vectors with ``sums`` per dimension (on the grid),
    ``components`` as unit rows, their ``variances`` and shares of all variance
    (``explained``), and how far the whitened covariance is from the identity at most."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, steps: np.ndarray) -> np.ndarray:
        """Whitened rows of a matrix of vectors on the grid."""
        middle = self.sums // max(self.n, 1)
        centred = (steps - middle) - (self.sums - self.n * middle) / max(self.n, 1)
        return centred @ self.components.T / np.sqrt(self.variances)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors) - vectors.null_count, -1)


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what ``measure`` makes of a matrix of some of them."""

    def add(measure: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for part in (measure(_matrix(b.column(0))).ravel() for b in batches if b.num_rows):
                total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

        return run

    # Tasks add up their vectors, ADDED_BY tasks those sums, and the driver the few that are left.
    sums = rows.select("steps").mapInArrow(add(measure), f"part array<{kind}>").repartition(ADDED_BY)
    last = sums.mapInArrow(add(lambda x: x.sum(0)), f"part array<{kind}>").toArrow()["part"]
    return np.sum([_matrix(x).sum(0) for x in last.chunks], 0)


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the projection from all different usable vectors."""
    different = vectors.select(on_grid(vector).alias("steps")).filter("steps is not null").distinct().checkpoint()
    lengths = different.groupBy(F.size("steps").alias("length")).count()
    usual = lengths.filter("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        none = np.zeros(0)
        return Whitening(0, none.astype(np.int64), none.reshape(0, 0), none, none)
    different, n, size = different.filter(F.size("steps") == usual["length"]), usual["count"], usual["length"]
    sums = _summed(different, lambda x: x.sum(0), "bigint")
    middle = sums // n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - middle).astype(float)
        return centred.T @ centred

    # Vectors are centred on whole numbers, which keeps products exact; the rest follows here.
    rest = (sums - n * middle).astype(float)
    covariance = (_summed(different, products, "double").reshape(size, size) - np.outer(rest, rest) / n) / n
    variances, directions = eigenvectors(covariance)
    kept = min(components, int((variances > size * EPSILON * max(variances[0], 0)).sum()))
    model = Whitening(n, sums, directions[:kept], variances[:kept], variances[:kept] / max(np.trace(covariance), EPSILON))
    if not kept:
        return model

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = model.project(x)
        return white.T @ white

    achieved = _summed(different, whitened_products, "double").reshape(kept, kept) / n
    return Whitening(n, sums, model.components, model.variances, model.explained, float(np.abs(achieved - np.eye(kept)).max()))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``steps``, the vector on the grid, and ``whitened``; both are null where unusable."""
    kept = vectors.select(*(c for c in vectors.columns if c.lower() not in ("steps", "whitened")), on_grid(vector).alias("steps"))
    kept = kept.withColumn("steps", F.when(F.size("steps") == len(model.sums), F.col("steps")))
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def start() -> Compute:
        model = shared.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            steps = batch.column(batch.schema.get_field_index("steps"))
            known = steps.is_valid().to_numpy(zero_copy_only=False)
            width = len(model.components)
            white = model.project(_matrix(steps)) if known.any() else np.zeros(0)
            ends = np.concatenate([[0], np.cumsum(known) * width]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()), mask=pa.array(~known))]

        return compute

    return add_columns(kept, StructType([StructField("whitened", ArrayType(DoubleType()))]), start)
