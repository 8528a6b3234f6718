"""Whether incidents draw others near them soon after: pairs by distance and time against chance.

No list of all pairs is needed. How many pairs are so many months apart follows from
the monthly totals alone. Only pairs within reach are looked up, between distinct
positions with their monthly counts, so a position with many incidents is a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def near_repeat(incidents: DataFrame, band_m: int = 200, reach_m: int = 1000, longest_lag: int = 12) -> DataFrame:
    """Pairs of incidents by distance band and months apart, with the number expected by chance.

    ``incidents`` has one row per incident with x and y in metres and its month. Each
    pair counts once. ``expected`` is what the pairs in the band at any time and those
    with the lag at any distance would give if distance and time had nothing to do with
    each other; ``ratio`` is null where it is 0. Every band and lag has a row.
    """
    spark = incidents.sparkSession
    counts = (incidents.groupBy("x", "y", (F.year("month") * 12 + F.month("month")).alias("month"))
              .agg(F.count("*").alias("n")))
    total = incidents.count()

    months = counts.groupBy("month").agg(F.sum("n").alias("n"))
    later = months.select(F.col("month").alias("later"), F.col("n").alias("later_n"))
    at_lag = (months.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(longest_lag))))
              .withColumn("later", F.col("month") + F.col("lag")).join(later, "later")
              .groupBy("lag").agg(F.sum(F.col("n") * F.col("later_n")).alias("at_lag"))
              # In the same month both orders of a pair are counted, and each incident with itself.
              .withColumn("at_lag", F.when(F.col("lag") == 0, ((F.col("at_lag") - total) / 2).cast("long"))
                          .otherwise(F.col("at_lag"))))

    square = [F.floor(F.col(axis) / reach_m).alias(f"s{axis}") for axis in ("x", "y")]
    positions = counts.select("x", "y", *square).distinct()
    others = counts.select(F.col("x").alias("other_x"), F.col("y").alias("other_y"), F.col("month").alias("other_month"),
                           F.col("n").alias("other_n"), *square)
    for axis in ("sx", "sy"):
        others = others.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    distance = F.hypot(F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y"))
    # What lies around a position is first summed by band and month, then set against the position's own months.
    around = (positions.join(others, ["sx", "sy"]).withColumn("distance", distance).filter(F.col("distance") < reach_m)
              .groupBy("x", "y", (F.floor(F.col("distance") / band_m) * band_m).cast("int").alias("band_m"), "other_month")
              .agg(F.sum("other_n").alias("other_n")))
    pairs = (around.join(counts, ["x", "y"])
             .groupBy("band_m", F.abs(F.col("month") - F.col("other_month")).alias("lag"))
             .agg(F.sum(F.col("n") * F.col("other_n")).alias("n")))
    # Here, too, pairs are counted in both orders, and incidents with themselves.
    itself = F.when((F.col("lag") == 0) & (F.col("band_m") == 0), total).otherwise(0)
    pairs = pairs.select("band_m", "lag", ((F.col("n") - itself) / 2).cast("long").alias("pairs"))
    in_band = pairs.groupBy("band_m").agg(F.sum("pairs").alias("in_band"))

    cells = (spark.range(1).select(F.explode(F.array(*[F.lit(band) for band in range(0, reach_m, band_m)])).alias("band_m"))
             .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(longest_lag)))))
    expected = F.col("in_band").cast("double") * F.col("at_lag") / max(total * (total - 1) // 2, 1)
    return (cells.join(pairs, ["band_m", "lag"], "left").join(in_band, "band_m", "left").join(at_lag, "lag", "left")
            .na.fill(0, ["pairs", "in_band", "at_lag"])
            .select("band_m", "lag", "pairs", expected.alias("expected"),
                    F.when(expected > 0, F.col("pairs") / expected).alias("ratio")))
