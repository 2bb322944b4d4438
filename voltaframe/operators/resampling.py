"""How certain a group's mean is, by resampling its values."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group's values are dealt to so many cells, which bounds what one task holds.
CELLS = 1 << 16
RESAMPLES = 4_000
DRAWN_TOGETHER = 1 << 22


def _interval(key: str, sums: np.ndarray, sizes: np.ndarray) -> tuple[float, float]:
    """The 2.5th and 97.5th percentile of the means of cells drawn with replacement."""
    rng = np.random.default_rng(zlib.crc32(key.encode()))
    step, means = max(1, DRAWN_TOGETHER // len(sums)), []
    for first in range(0, RESAMPLES, step):
        drawn = rng.integers(len(sums), size=(min(step, RESAMPLES - first), len(sums)))
        means.append(sums[drawn].sum(1) / sizes[drawn].sum(1))
    low, high = np.percentile(np.concatenate(means), [2.5, 97.5])
    return float(low), float(high)


def mean_intervals(rows: DataFrame, group: str, value: str, key: str) -> DataFrame:
    """Number and mean of each group's values, and the ``low`` and ``high`` end of the mean.

    With up to some thousand values in a group, nearly each is drawn by itself. Of a larger
    group, random cells of values are drawn; their means vary just as much. Draws depend on
    the group and its values alone, so a repeated run gives the same ends.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS)).alias("cell")
    cells = rows.groupBy(group, cell).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))

    def resample(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("cell")
        name, n, total = part[group].iloc[0], part["n"].to_numpy(), part["total"].to_numpy()
        low, high = _interval(str(name), total, n)
        return pd.DataFrame({group: [name], "records": [n.sum()], "mean": [total.sum() / n.sum()], "low": [low], "high": [high]})

    kind = rows.schema[group].dataType.simpleString()
    return cells.groupBy(group).applyInPandas(resample, f"{group} {kind}, records long, mean double, low double, high double")
