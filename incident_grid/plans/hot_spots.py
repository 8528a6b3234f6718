"""Cells whose surroundings have more incidents than the city as a whole explains."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_surroundings(cells: DataFrame) -> DataFrame:
    """Each row once for its own cell and once for each of the eight around it."""
    for axis in ("ix", "iy"):
        cells = cells.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    return cells


def hot_spots(cells: DataFrame, counts: DataFrame, first: date, last: date) -> DataFrame:
    """Getis-Ord Gi* score of every cell in every month from ``first`` to ``last``.

    ``cells`` has one row per cell (grid_index, ix, iy), ``counts`` the incidents per
    (ix, iy, month), where cells without incidents may be absent. ``z`` compares the
    incidents in a cell and the cells around it with those expected if the month's
    incidents were spread at random; it is null in months where all cells are equal.
    """
    n = cells.count()
    inside = counts.join(cells, ["ix", "iy"]).select("ix", "iy", "month", F.col("incidents").alias("burglaries"))
    neighbours = with_surroundings(cells.select("ix", "iy")).groupBy("ix", "iy").agg(F.count("*").alias("neighbours"))
    nearby = with_surroundings(inside).groupBy("ix", "iy", "month").agg(F.sum("burglaries").alias("nearby"))
    months = inside.groupBy("month").agg(F.sum("burglaries").alias("total"),
                                         F.sum(F.col("burglaries") * F.col("burglaries")).alias("squares"))
    k, total = F.col("neighbours"), F.col("total")
    # Whole numbers under the roots, so that equal cells give exactly zero.
    deviation = F.sqrt(n * F.col("squares") - total * total) / n
    divisor = deviation * F.sqrt((n * k - k * k) / max(n - 1, 1))
    span = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    return (cells.join(neighbours, ["ix", "iy"]).withColumn("month", F.explode(span))
            .join(inside, ["ix", "iy", "month"], "left").join(nearby, ["ix", "iy", "month"], "left")
            .join(months, "month", "left").na.fill(0, ["burglaries", "nearby", "total", "squares"])
            .select("grid_index", "month", "burglaries", "neighbours", "nearby",
                    F.when(divisor > 0, (F.col("nearby") - k * total / n) / divisor).alias("z")))
