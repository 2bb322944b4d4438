"""Missing months of yearly use, and the shape of use over the year."""

from __future__ import annotations

import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.binning import is_finite
from voltaframe.functions.numbers import parse_number
from voltaframe.operators.audits import MONTHS, YEARLY_TOTALS

GROUPS = 5
# Runs from different first centres; the closest grouping counts.
ATTEMPTS = 4


def complete_months(records: DataFrame) -> DataFrame:
    """One row per record, measure and month (1 to 12), with missing months filled in.

    What the stated yearly total leaves after the known months is split among the missing
    ones as the months of complete records of the same building type relate. Months stay
    null where that is impossible: the total is unknown, smaller than the known months,
    or typical use of the missing months is unknown or not positive. ``records`` is read
    twice and should be a stored table.
    """
    sides = F.array(
        *(
            F.struct(
                F.lit(measure).alias("measure"),
                parse_number(total).alias("stated"),
                F.array(*(F.when(is_finite(f"{prefix}_{m}"), F.col(f"{prefix}_{m}")) for m in MONTHS)).alias("months"),
            )
            for measure, (total, prefix) in YEARLY_TOTALS.items()
        )
    )
    rows = records.select("record_id", "building_type", F.inline(sides))
    lacking = F.exists("months", lambda m: m.isNull())
    typical = (
        rows.filter(~lacking)
        .groupBy(F.col("building_type").alias("type"), F.col("measure").alias("of"))
        .agg(F.array(*(F.avg(F.get("months", F.lit(i))) for i in range(12))).alias("typical"))
    )
    joined = rows.join(typical, rows["building_type"].eqNullSafe(typical["type"]) & (rows["measure"] == typical["of"]), "left")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0)))
    share = F.zip_with("months", "typical", lambda m, t: F.when(m.isNull(), t))
    split = joined.withColumns({"left_over": F.col("stated") - total("months"), "share": share})
    split = split.withColumn("shares", total("share"))
    possible = is_finite("stated") & (F.col("left_over") >= 0) & is_finite("shares") & (F.col("shares") > 0)
    filled = F.when(possible, F.transform("share", lambda s: F.col("left_over") * s / F.col("shares")))
    return split.withColumn("filled", filled).select("record_id", "measure", "filled", F.posexplode("months").alias("place", "known")).select(
        "record_id",
        "measure",
        (F.col("place") + 1).alias("month"),
        F.coalesce("known", F.get("filled", "place")).alias("value"),
        (F.col("known").isNull() & F.col("filled").isNotNull()).alias("estimated"),
    )


def shape_groups(months: DataFrame, groups: int = GROUPS) -> tuple[DataFrame, pd.DataFrame]:
    """Group records by the shares of their months, whatever the scale of use.

    ``months`` has ``record_id``, ``month`` and ``value``. Records with a missing or
    negative month, or no use at all, have no shape. Returns ``record_id``, ``group_no``
    and the ``distance`` to the group's mean shape, and a row for each group with its
    number of records and mean shares. Equal shapes share a group, and there are fewer
    groups if there are fewer shapes.
    """
    usable = is_finite("value") & (F.col("value") >= 0)
    by_month = [F.sum(F.when(F.col("month") == m, F.col("value"))).alias(f"m{m}") for m in range(1, 13)]
    wide = months.groupBy("record_id").agg(F.sum(usable.cast("int")).alias("n"), F.sum("value").alias("sum"), *by_month)
    wide = wide.filter((F.col("n") == 12) & is_finite("sum") & (F.col("sum") > 0))
    shares = F.array(*(F.col(f"m{m}") / F.col("sum") for m in range(1, 13)))
    shapes = wide.select("record_id", shares.alias("shares")).withColumn("features", array_to_vector("shares")).checkpoint()
    different = shapes.groupBy("shares").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    different = different.withColumn("features", array_to_vector("shares")).checkpoint()
    count = min(groups, len(different.take(groups)))
    if count < 2:
        labelled = shapes.withColumn("group_no", F.lit(0))
    else:
        fits = [KMeans(k=count, seed=s, maxIter=40, tol=1e-6, weightCol="weight").fit(different) for s in range(ATTEMPTS)]
        best = min(fits, key=lambda m: (-len(m.clusterCenters()), m.summary.trainingCost))
        labelled = best.setPredictionCol("group_no").transform(shapes)
    labelled = labelled.select("record_id", "shares", "group_no")
    means = [F.avg(F.get("shares", F.lit(i))).alias(f"share_{m}") for i, m in enumerate(MONTHS)]
    found = labelled.groupBy("group_no").agg(F.count(F.lit(1)).alias("records"), *means).orderBy("group_no").toPandas()
    centres = found[[f"share_{m}" for m in MONTHS]].to_numpy().tolist()
    # At most GROUPS rows: labels become 1, 2, ... without gaps.
    number = {old: new for new, old in enumerate(found["group_no"], 1)}
    found["group_no"] = found["group_no"].map(number)
    if not number:
        return labelled.withColumn("distance", F.lit(0.0)).drop("shares"), found
    centre = F.create_map(*(F.lit(x) for old, c in zip(number, centres) for x in (int(old), c)))
    renamed = F.create_map(*(F.lit(int(x)) for pair in number.items() for x in pair))
    apart = F.zip_with("shares", F.element_at(centre, F.col("group_no")), lambda a, b: (a - b) * (a - b))
    distance = F.aggregate(apart, F.lit(0.0), lambda a, b: a + b)
    return labelled.select("record_id", F.element_at(renamed, F.col("group_no")).alias("group_no"), distance.alias("distance")), found
