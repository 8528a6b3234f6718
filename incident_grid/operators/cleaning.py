"""Row filters and key-level de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_grid.functions.dates import parse_month


FILTER_CATEGORY_PLACE_SQL = """
SELECT * FROM incidents WHERE category = 'Burglary' AND contains(area_name, 'Hull')
"""


def filter_category_place(incidents: DataFrame, category: str = "Burglary",
                          place: str = "Hull") -> DataFrame:
    """Incidents of exactly ``category`` whose area name contains ``place``.

    Both tests are case-sensitive literal matches; a null category or area
    name never matches. Columns and repeated rows are kept as they are.
    """
    return incidents.filter((F.col("category") == F.lit(category))
                            & F.col("area_name").contains(F.lit(place)))


def city_burglaries(incidents: DataFrame, category: str = "Burglary",
                    place: str = "Hull") -> DataFrame:
    """Filtered incidents with a parsed ``month_date`` and a known area.

    This is the input of the area-month panel: rows whose month text does not
    parse or whose area code is null are dropped.
    """
    return (filter_category_place(incidents, category, place)
            .withColumn("month_date", parse_month("month"))
            .filter(F.col("month_date").isNotNull() & F.col("area_code").isNotNull()))


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """Keep the first row per key by ``order_by``.

    Uses a ``min(struct(...))`` aggregate instead of a window, so a key holding
    a large share of the rows is reduced map-side before the shuffle.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      F.struct(*rest).alias("_row"))
    return (df.groupBy(*keys).agg(F.min(packed).alias("_m"))
            .select(*keys, "_m._row.*")
            .select(*df.columns))


def first_per_key_window(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """Window form of :func:`dedup_by_key`, for callers that need ranks."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
