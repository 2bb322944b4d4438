"""Linear least squares per group, from one aggregation of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

# Terms count as linearly dependent when the smallest eigenvalue of their correlation
# matrix is below this: rounding in the moments leaves about 1e-14.
DEPENDENT_BELOW = 1e-10


def solve(n: int, means: Sequence[float], covariances: Sequence[float]) -> tuple[list[float] | None, float | None]:
    """Intercept and slopes of the last variable on the others, and r squared.

    ``covariances`` is the upper triangle, row by row. Both results are null when a
    constant and the other variables are linearly dependent, or when the moments exceed
    the range of a double; r squared is null when the last variable is constant.
    """
    size = len(means)
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = covariances
    matrix = np.triu(matrix) + np.triu(matrix, 1).T
    spread = np.sqrt(np.diag(matrix)[:-1])
    if n < size or not np.isfinite(matrix).all() or not (spread > 0).all():
        return None, None
    correlation = matrix[:-1, :-1] / np.outer(spread, spread)
    if np.linalg.eigvalsh(correlation)[0] < DEPENDENT_BELOW:
        return None, None
    with_target, total = matrix[:-1, -1], matrix[-1, -1]
    slopes = np.linalg.solve(correlation, with_target / spread) / spread
    intercept = means[-1] - slopes @ np.asarray(means[:-1])
    r_squared = float(slopes @ with_target / total) if total > 0 else None
    return [float(intercept), *map(float, slopes)], r_squared


@F.pandas_udf(StructType().add("coefficients", ArrayType(DoubleType())).add("r_squared", DoubleType()))
def _solve_groups(n: pd.Series, means: pd.Series, covariances: pd.Series) -> pd.DataFrame:
    fits = [solve(*group) for group in zip(n, means, covariances)]
    return pd.DataFrame(fits, columns=["coefficients", "r_squared"])


def least_squares_by(rows: DataFrame, keys: Sequence[str], target: str, terms: Mapping[str, str]) -> DataFrame:
    """Fit ``target`` as a constant plus a linear function of columns, per group.

    ``terms`` maps each term's name to its column; all values must be finite. Means and
    covariances are combined map-side, so a group of any size sends a few numbers per
    task, and only one row per group is solved in Python. Returns one row per group and
    term, ``intercept`` included, with ``n``, ``coefficient`` and ``r_squared``.
    """
    columns = [*terms.values(), target]
    moments = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.avg(c) for c in columns)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))).alias("covariances"),
    )
    fitted = moments.select(*keys, "n", _solve_groups("n", "means", "covariances").alias("fit"))
    names = F.array(*(F.lit(t) for t in ("intercept", *terms)))
    return fitted.select(*keys, "n", "fit", F.posexplode(names).alias("at", "term")).select(
        *keys, "term", "n", F.get("fit.coefficients", F.col("at")).alias("coefficient"), "fit.r_squared"
    )
