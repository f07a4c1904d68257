"""Whitening of embeddings on their principal components.

The covariance is summed by Spark over whole numbers around the rounded mean,
so it doesn't depend on the order of the rows and loses nothing when the mean
is large. Its eigenvectors are found fast in single precision. Ogita and
Aishima's iteration then corrects them by a few matrix products in extended
precision, and roughly doubles the right digits each time. It can't tell apart
eigenvectors whose eigenvalues nearly agree. Those are solved again inside the
small space that they span, where their differences are large.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klinika.session import ensure_checkpoint_dir

SCALE = 256
COMPONENTS = 4


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One step of the Ogita-Aishima iteration for a symmetric matrix.

    Returns eigenvalues, better eigenvectors, and the distance below which two
    eigenvalues could not be told apart in this step.
    """
    size = np.arange(len(matrix))
    lost = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    turned = vectors.T @ (matrix @ vectors)
    # Rounding differs on both sides of the diagonal; divided by a small gap, that would cost right angles.
    turned = (turned + turned.T) / 2
    values = turned[size, size] / (1 - lost[size, size])
    off = turned - np.diag(values)
    near = 2 * float(np.sqrt((off**2).sum()) + np.abs(values).max() * np.sqrt((lost**2).sum()))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > near
    change = np.where(apart, (turned + values[None, :] * lost) / np.where(apart, gaps, 1), lost / 2)
    return values, vectors + vectors @ change, near


def eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix, right to double precision."""
    matrix = np.asarray(matrix, np.longdouble)
    scale = np.abs(matrix).max() or np.longdouble(1)
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    done = len(matrix) * float(np.finfo(np.longdouble).eps) * 8
    for left in reversed(range(rounds)):
        values, vectors, near = refine(matrix, vectors)
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[:, order]
        if near <= done or not left:
            break
        # Neighbours that the step could not tell apart form clusters.
        for own in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > near) + 1):
            if len(own) > 1:
                space = vectors[:, own]
                inner = space.T @ (matrix @ space) - values[own].mean() * (space.T @ space)
                spread = np.abs(inner).max()
                if spread > 0:
                    vectors[:, own] = space @ np.linalg.eigh((inner / spread).astype(np.float64))[1][:, ::-1].astype(np.longdouble)
    vectors = vectors + vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2
    return values * scale, vectors / np.sqrt((vectors**2).sum(0))


class Whitening(NamedTuple):
    """A fitted transformation: centre, then project and scale."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def whole_vectors(vectors: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Add ``x``, the vector times ``scale`` rounded down to whole numbers, and drop rows that have none.

    A null or empty vector has none, nor has one with an entry that is null,
    not finite, or too large for a long.
    """
    x = F.transform(F.col(column), lambda c: F.floor(c.cast("double") * scale))
    fine = F.forall(F.col(column), lambda c: F.coalesce(F.abs(c.cast("double")) * scale < 2.0**62, F.lit(False)) & ~F.isnan(c))
    return vectors.where(fine & (F.size(column) > 0)).withColumn("x", x)


def _second_moments(fit: DataFrame, centre: list[int]) -> np.ndarray:
    """Sums of the products of all pairs of dimensions, entries taken from ``centre``."""

    def partial(batches):
        total = 0
        for batch in batches:
            own = batch.column(0)
            y = (own.flatten().to_numpy().reshape(len(own), -1) - np.array(centre)).astype(np.float64)
            total = total + y.T @ y
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(centre))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "s"])

    found = fit.select("x").mapInArrow(partial, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    out = np.zeros((len(centre), len(centre)))
    out[found["i"], found["j"]] = out[found["j"], found["i"]] = found["s"]
    return out


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the rows of ``x``, all of one length; None for an empty table.

    Only matrices of dimensions by dimensions reach the driver. Components
    without variance are left out.
    """
    first = fit.select(F.size("x")).first()
    if first is None:
        return None
    n, *sums = fit.select(F.count("*"), *[F.sum(F.get("x", F.lit(k))) for k in range(first[0])]).first()
    centre = [(2 * s + n) // (2 * n) for s in sums]
    left = np.array([s - n * c for s, c in zip(sums, centre)], np.longdouble) / n
    covariance = _second_moments(fit, centre).astype(np.longdouble) / n - np.outer(left, left)
    values, vectors = eigenvectors(covariance)
    kept = [k for k in range(min(components, len(values))) if values[k] > values[0] * len(values) * np.finfo(float).eps]
    return Whitening(n, sums, vectors[:, kept].astype(np.float64), values[kept].astype(np.float64), float(np.trace(covariance)))


def whitened(x: str, fitted: Whitening) -> Column:
    """The vector's whitened components in order, as an array of doubles."""
    n, sums = fitted.n, fitted.sums
    whole = np.array([s // n for s in sums])
    part = np.array([s % n / n for s in sums])
    onto = fitted.components / np.sqrt(fitted.variances)

    @F.arrow_udf("array<double>")
    def project(own: pa.Array) -> pa.Array:
        z = ((own.flatten().to_numpy().reshape(len(own), -1) - whole) - part) @ onto
        return pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * z.shape[1], z.ravel())

    return project(x)


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per vector and leading component, with the vector's whitened value.

    Entries are first made whole numbers ``x`` (times ``scale``, rounded down),
    and the fit takes each distinct vector once. Columns added to the input's,
    which replace those of the same names:

    - ``component``: from 1 by falling variance
    - ``n``: vectors in the fit
    - ``deviation``: sum over dimensions of (n * x - sum of x) squared; null if too large for a long
    - ``whitened``: projection on the component, with mean 0 and variance 1 over the fit
    - ``explained``: the component's share of all variance
    - ``identity_error``: largest difference between the covariance of the
      whitened fit and the identity matrix, the same in all rows

    Vectors without whole numbers (see :func:`whole_vectors`) are dropped. If
    lengths differ, the most frequent one counts (of several, the largest), and
    others are dropped. Components without variance have no rows, so a table of
    equal vectors gives an empty result.
    """
    new = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    rows = whole_vectors(vectors.withColumnRenamed("x", "_x"), column, scale)
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("x") == (length[0] if length else 0))
    ensure_checkpoint_dir(vectors.sparkSession)
    fit = rows.select("x").distinct().checkpoint()
    fitted = fit_whitening(fit, components)
    others = [F.col(f"`{c}`").alias("x" if c == "_x" else c) for c in rows.columns if c not in (*new, "x")]
    kinds = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.variances):
        return rows.where("false").select(*others, F.from_json(F.lit("{}"), kinds).alias("_new")).select("*", "_new.*").drop("_new")

    k = len(fitted.variances)
    z = fit.select(whitened("x", fitted).alias("z"))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    spread = z.select(*[F.covar_pop(F.get("z", F.lit(i)), F.get("z", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(s - (i == j)) for s, (i, j) in zip(spread, pairs))

    apart = F.zip_with("x", F.lit(fitted.sums), lambda c, s: F.try_subtract(F.try_multiply(c, F.lit(fitted.n).cast("long")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return (
        rows.select(*others, deviation.alias("deviation"), F.posexplode(whitened("x", fitted)).alias("_at", "whitened"))
        .withColumns(
            {
                "component": (F.col("_at") + 1).cast("int"),
                "n": F.lit(fitted.n).cast("long"),
                "explained": F.get(F.lit((fitted.variances / fitted.total_variance).tolist()), F.col("_at")),
                "identity_error": F.lit(float(error)),
            }
        )
        .select(*[c for c in vectors.columns if c not in new], *new)
    )
