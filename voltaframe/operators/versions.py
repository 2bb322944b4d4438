"""Current versions of re-sent and corrected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record_id: the row with the greatest loaded_at, plus ``versions``.

    Rows equal in (record_id, loaded_at) are copies and count as one version. Both
    aggregations combine rows map-side, so a record id re-sent very often never lands
    in one task whole, and no list of its versions is ever held.
    """
    keep = [c for c in (columns or records.columns) if c not in ("record_id", "loaded_at")]
    each = records.groupBy("record_id", "loaded_at").agg(F.first(F.struct(*keep)).alias("v"))
    latest = each.groupBy("record_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by("v", "loaded_at").alias("v"),
    )
    return latest.select("record_id", "loaded_at", "versions", "v.*")
