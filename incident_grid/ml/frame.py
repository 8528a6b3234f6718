"""Model inputs: the feature frame, its reproducible split and feature scaling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_grid.operators.cleaning import city_burglaries
from incident_grid.operators.sampling import mark_lowest, quota_split, seeded_hash

# Model features in order; the regression and classification models use all of them.
FEATURE_NAMES = ["building_count", "landuse_count", "poi_count", "transport_count",
                 "latitude", "longitude", "month_of_year"]
KEY = ["grid_index", "area_code", "month"]


def model_frame(cell_area_features: DataFrame, incidents: DataFrame, category: str = "Burglary",
                place: str = "Hull") -> DataFrame:
    """One row per cell-area-month: a feature array and the area-month count as label.

    latitude and longitude are the mean position of the area-month's filtered
    incidents (0 when none has a position); counts default to 0.
    """
    positions = (city_burglaries(incidents, category, place)
                 .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
                 .groupBy("area_code", F.col("month_date").alias("month"))
                 .agg(F.avg("lat").alias("latitude"), F.avg("lon").alias("longitude")))
    joined = cell_area_features.join(positions, ["area_code", "month"], "left")
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURE_NAMES[:6]]
    values.append(F.month("month").cast("double"))
    return joined.select(*KEY, F.array(*values).alias("features"),
                         F.col("incident_count").cast("double").alias("label"))


def train_test_split(frame: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark exactly ceil(test_fraction * k) of the k (area_code, month) keys as test.

    Keys are ranked by a seeded hash, so the split ignores partitioning and
    row order, and every row of one area-month lands on the same side.
    """
    keys = frame.select("area_code", "month").distinct()
    split = quota_split(keys, test_fraction, seed, ["area_code", "month"])
    return frame.join(split, ["area_code", "month"]).select(*KEY, "features", "label", "split")


def assign_folds(train: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` in [0, folds): disjoint key groups whose sizes differ by at most one."""
    keys = train.select("area_code", "month").distinct().withColumn(
        "_h", seeded_hash(seed + 1, "area_code", "month")).cache()
    k = keys.count()
    sizes = [k // folds + (1 if i < k % folds else 0) for i in range(folds)]
    fold = F.lit(folds - 1)
    bound = 0
    marked = keys
    flags = []
    for i in range(folds - 1):
        bound += sizes[i]
        marked = mark_lowest(marked, bound, "_h", ["area_code", "month"], flag=f"_f{i}")
        flags.append(f"_f{i}")
    for i in reversed(range(folds - 1)):
        fold = F.when(F.col(flags[i]), F.lit(i)).otherwise(fold)
    key_folds = marked.select("area_code", "month", fold.alias("fold"))
    return train.join(key_folds, ["area_code", "month"])


def feature_stats(train: DataFrame) -> list[tuple[float, float]]:
    """(mean, population deviation) of each feature position over the given rows."""
    rows = (train.select(F.posexplode("features").alias("i", "v")).groupBy("i")
            .agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect())
    stats = {r["i"]: (r["m"], r["s"]) for r in rows}
    return [stats[i] for i in sorted(stats)]


def standard_scale(frame_split: DataFrame, stats: list[tuple[float, float]] | None = None) -> DataFrame:
    """Z-scores with the training rows' mean and population deviation (0 for a constant feature)."""
    if stats is None:
        stats = feature_stats(frame_split.filter(F.col("split") == "train"))
    means = F.array(*[F.lit(float(m)) for m, _ in stats])
    sds = F.array(*[F.lit(float(s if s is not None and not math.isnan(s) else 0.0)) for _, s in stats])
    scaled = F.transform("features", lambda x, i: F.when(sds[i] == 0, F.lit(0.0))
                         .otherwise((x - means[i]) / sds[i]))
    return frame_split.withColumn("scaled", scaled)
