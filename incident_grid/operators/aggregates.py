"""Counts, extremes and profiles over incident tables.

Every function takes DataFrames and returns a DataFrame; grouping keys that
are null are dropped where the report is about areas or months, and kept as
their own group where the report describes a table's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_grid.functions.dates import category_flag, parse_month
from incident_grid.operators.cleaning import city_burglaries, filter_category_place

MONTHLY_COUNTS_SQL = """
SELECT CAST(try_strptime(substr(month, 1, 7) || '-01', '%Y-%m-%d') AS DATE) AS month,
       COUNT(*) AS incidents
FROM incidents
WHERE regexp_matches(month, '^[0-9]{4}-[0-9]{2}')
  AND try_strptime(substr(month, 1, 7) || '-01', '%Y-%m-%d') IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def monthly_counts(incidents: DataFrame) -> DataFrame:
    """Incident rows per parsed month, ascending; unparseable months dropped."""
    return (incidents.select(parse_month("month").alias("month"))
            .filter(F.col("month").isNotNull())
            .groupBy("month").agg(F.count(F.lit(1)).alias("incidents"))
            .orderBy("month"))


AREA_MONTH_COUNTS_SQL = """
SELECT area_code, CAST(try_strptime(substr(month, 1, 7) || '-01', '%Y-%m-%d') AS DATE) AS month,
       COUNT(*) AS rows, COUNT(incident_id) AS incident_count
FROM incidents
WHERE area_code IS NOT NULL AND regexp_matches(month, '^[0-9]{4}-[0-9]{2}')
  AND try_strptime(substr(month, 1, 7) || '-01', '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""


def area_month_counts(incidents: DataFrame) -> DataFrame:
    """Rows and non-null incident ids per (area_code, month) over all categories."""
    return (incidents.select("area_code", parse_month("month").alias("month"), "incident_id")
            .filter(F.col("area_code").isNotNull() & F.col("month").isNotNull())
            .groupBy("area_code", "month")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("incident_id").alias("incident_count")))


CITY_BURGLARIES_SQL = """
(SELECT *, CAST(try_strptime(substr(month, 1, 7) || '-01', '%Y-%m-%d') AS DATE) AS month_date
 FROM incidents
 WHERE category = 'Burglary' AND contains(area_name, 'Hull') AND area_code IS NOT NULL
   AND regexp_matches(month, '^[0-9]{4}-[0-9]{2}')
   AND try_strptime(substr(month, 1, 7) || '-01', '%Y-%m-%d') IS NOT NULL)
"""

ACTIVE_MONTHS_SQL = f"""
SELECT area_code, COUNT(DISTINCT month_date) AS active_months
FROM {CITY_BURGLARIES_SQL} b GROUP BY area_code
"""


def active_months(incidents: DataFrame, category: str = "Burglary", place: str = "Hull") -> DataFrame:
    """Distinct months with at least one filtered incident, per area."""
    return (city_burglaries(incidents, category, place)
            .select("area_code", "month_date").distinct()
            .groupBy("area_code").agg(F.count(F.lit(1)).alias("active_months")))


AREA_COUNTS_SQL = """
SELECT area_code, COUNT(*) AS incidents FROM incidents
WHERE category = 'Burglary' AND contains(area_name, 'Hull') AND area_code IS NOT NULL
GROUP BY area_code
"""


def area_counts(incidents: DataFrame, category: str = "Burglary", place: str = "Hull") -> DataFrame:
    """Filtered incident rows per area code (repeated rows each time)."""
    return (filter_category_place(incidents, category, place)
            .filter(F.col("area_code").isNotNull())
            .groupBy("area_code").agg(F.count(F.lit(1)).alias("incidents")))


def extremes(counts: DataFrame, key: str, value: str, measure: str) -> DataFrame:
    """Rows for the largest and smallest ``value``; ties go to the smallest key.

    ``min(struct(...))`` is a total order, unlike ``max_by``, and aggregates
    map-side, so no sort of the whole input is needed.
    """
    agg = counts.agg(F.min(F.struct((-F.col(value)).alias("v"), F.col(key).alias("k"))).alias("hi"),
                     F.min(F.struct(F.col(value).alias("v"), F.col(key).alias("k"))).alias("lo"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit(measure).alias("measure"), F.lit("max").alias("extreme"),
                 F.col("hi.k").alias(key), (-F.col("hi.v")).alias("value")),
        F.struct(F.lit(measure).alias("measure"), F.lit("min").alias("extreme"),
                 F.col("lo.k").alias(key), F.col("lo.v").alias("value")))).alias("r")).select("r.*")


EXTREME_GROUPS_SQL = f"""
WITH a AS ({AREA_COUNTS_SQL}), m AS ({ACTIVE_MONTHS_SQL})
SELECT * FROM (
  SELECT 'incidents' AS measure, 'max' AS extreme, area_code, incidents AS value FROM a
    ORDER BY incidents DESC, area_code LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'incidents', 'min', area_code, incidents FROM a ORDER BY incidents, area_code LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'active_months', 'max', area_code, active_months FROM m
    ORDER BY active_months DESC, area_code LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'active_months', 'min', area_code, active_months FROM m
    ORDER BY active_months, area_code LIMIT 1)
"""


def extreme_groups(incidents: DataFrame, category: str = "Burglary", place: str = "Hull") -> DataFrame:
    """Busiest and quietest areas by filtered rows and by active months."""
    by_rows = extremes(area_counts(incidents, category, place), "area_code", "incidents", "incidents")
    by_months = extremes(active_months(incidents, category, place), "area_code",
                         "active_months", "active_months")
    return by_rows.unionByName(by_months).select(
        "measure", "extreme", "area_code", F.col("value").cast("long").alias("value"))


def hotspot_area(incidents: DataFrame, category: str = "Burglary", place: str = "Hull") -> str | None:
    """Area code with the most filtered rows (ties to the smallest code)."""
    row = (extremes(area_counts(incidents, category, place), "area_code", "incidents", "incidents")
           .filter(F.col("extreme") == "max").first())
    return row["area_code"] if row else None


HOTSPOT_SPLIT_SQL = f"""
WITH a AS ({AREA_COUNTS_SQL}),
h AS (SELECT area_code FROM a ORDER BY incidents DESC, area_code LIMIT 1)
SELECT i.incident_id, i.area_code,
  CASE WHEN regexp_matches(i.month, '^[0-9]{{4}}-[0-9]{{2}}') THEN
    CAST(try_strptime(substr(i.month, 1, 7) || '-01', '%Y-%m-%d') AS DATE) END AS month,
  i.area_code = (SELECT area_code FROM h) AS is_hotspot
FROM incidents i
WHERE i.category = 'Burglary' AND contains(i.area_name, 'Hull') AND i.area_code IS NOT NULL
"""


def hotspot_split(incidents: DataFrame, category: str = "Burglary", place: str = "Hull") -> DataFrame:
    """Each filtered row marked as in the busiest area or not.

    The busiest area is one value; it is computed first and inlined as a
    literal, so the marking is a plain projection with no join.
    """
    hot = hotspot_area(incidents, category, place)
    rows = (filter_category_place(incidents, category, place)
            .filter(F.col("area_code").isNotNull()))
    return rows.select("incident_id", "area_code", parse_month("month").alias("month"),
                       (F.col("area_code") == F.lit(hot)).alias("is_hotspot"))


MONTHLY_INDICATOR_SUM_SQL = """
SELECT area_code, CAST(try_strptime(substr(month, 1, 7) || '-01', '%Y-%m-%d') AS DATE) AS month,
       SUM(CASE WHEN lower(category) = 'burglary' THEN 1 ELSE 0 END)::BIGINT AS burglaries
FROM incidents
WHERE area_code IS NOT NULL AND regexp_matches(month, '^[0-9]{4}-[0-9]{2}')
  AND try_strptime(substr(month, 1, 7) || '-01', '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""


def monthly_indicator_sum(incidents: DataFrame, value: str = "burglary") -> DataFrame:
    """Per (area_code, month): the sum of a case-insensitive category flag."""
    return (incidents.select("area_code", parse_month("month").alias("month"),
                             category_flag("category", value).alias("flag"))
            .filter(F.col("area_code").isNotNull() & F.col("month").isNotNull())
            .groupBy("area_code", "month").agg(F.sum("flag").cast("long").alias("burglaries")))


def _name_value_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.*")


DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'category' AS column_name, category AS value FROM incidents
UNION SELECT DISTINCT 'outcome', outcome FROM incidents
UNION SELECT DISTINCT 'reported_by', reported_by FROM incidents
UNION SELECT DISTINCT 'falls_within', falls_within FROM incidents
"""


def distinct_values(df: DataFrame, cols=("category", "outcome", "reported_by", "falls_within")) -> DataFrame:
    """Distinct values (null included) of several columns in one shuffle."""
    return _name_value_pairs(df, list(cols)).distinct()


COUNT_DISTINCT_SQL = """
SELECT 'incident_id' AS column_name, COUNT(DISTINCT incident_id) AS distinct_values FROM incidents
UNION ALL SELECT 'area_code', COUNT(DISTINCT area_code) FROM incidents
UNION ALL SELECT 'location', COUNT(DISTINCT location) FROM incidents
UNION ALL SELECT 'category', COUNT(DISTINCT category) FROM incidents
"""


def count_distinct(df: DataFrame, cols=("incident_id", "area_code", "location", "category")) -> DataFrame:
    """Exact count of distinct non-null values per column.

    The columns are unpivoted into (name, value) pairs, de-duplicated with
    map-side partial aggregation, then counted per name: one shuffle for all
    columns instead of one expand per distinct aggregate.
    """
    return (_name_value_pairs(df, list(cols)).filter(F.col("value").isNotNull()).distinct()
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))


VALUE_COUNTS_SQL = """
SELECT area_name, COUNT(*) AS n FROM incidents WHERE area_name IS NOT NULL
GROUP BY area_name ORDER BY n DESC, area_name
"""


def value_counts(df: DataFrame, col: str = "area_name") -> DataFrame:
    """Frequency of each non-null value, largest first, ties by value."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc(col)))


# Missing values per incident column, one SELECT per column in schema order.
NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS nulls FROM incidents"
    for c in ("incident_id", "month", "reported_by", "falls_within", "lon", "lat", "location", "area_code",
              "area_name", "category", "outcome", "context", "source_file"))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, in schema order, from a single aggregate pass."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)]
    row = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                             F.col(f"c{i}").cast("long").alias("nulls"))
                    for i, c in enumerate(df.columns)])
    return (df.agg(*aggs).select(F.explode(row).alias("r")).select("r.*")
            .orderBy("ordinal").select("column_name", "nulls"))


# Profile of the incident table: Spark type names of its declared columns, in order.
INCIDENT_COLUMN_TYPES = [("incident_id", "string"), ("month", "string"), ("reported_by", "string"),
                         ("falls_within", "string"), ("lon", "double"), ("lat", "double"), ("location", "string"),
                         ("area_code", "string"), ("area_name", "string"), ("category", "string"),
                         ("outcome", "string"), ("context", "string"), ("source_file", "string")]
TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal, '{c}' AS column_name, '{t}' AS data_type, "
    f"COUNT({c}) AS non_null, COUNT(*) AS rows FROM incidents"
    for i, (c, t) in enumerate(INCIDENT_COLUMN_TYPES))


def table_profile(df: DataFrame) -> DataFrame:
    """Row count and each column's name, Spark type and non-null count."""
    aggs = [F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    fields = df.schema.fields
    row = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                             F.lit(f.dataType.simpleString()).alias("data_type"),
                             F.col(f"c{i}").cast("long").alias("non_null"))
                    for i, f in enumerate(fields)])
    return (df.agg(*aggs).select(F.explode(row).alias("r"), F.col("_rows").alias("rows"))
            .select("r.*", "rows").orderBy("ordinal"))


HEAT_POINTS_SQL = """
WITH f AS (SELECT * FROM incidents WHERE category = 'Burglary' AND contains(area_name, 'Hull')
           AND area_code IS NOT NULL),
w AS (SELECT area_code, COUNT(*) AS weight FROM f GROUP BY area_code)
SELECT f.lat, f.lon, f.area_code, w.weight FROM f JOIN w USING (area_code)
WHERE f.lon IS NOT NULL AND f.lat IS NOT NULL
"""


def heat_points(incidents: DataFrame, category: str = "Burglary", place: str = "Hull") -> DataFrame:
    """(lat, lon, area_code, weight) per filtered row, weighted by its area's total.

    The per-area totals are a small aggregate joined back on area_code; the
    optimizer broadcasts it when its measured size allows, otherwise both
    sides shuffle on the key (adaptive execution splits a hot area).
    """
    rows = filter_category_place(incidents, category, place).filter(F.col("area_code").isNotNull())
    weights = rows.groupBy("area_code").agg(F.count(F.lit(1)).alias("weight"))
    return (rows.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
            .select("lat", "lon", "area_code").join(weights, "area_code")
            .select("lat", "lon", "area_code", "weight"))


INCIDENT_CALENDAR_PARTS_SQL = """
WITH m AS (SELECT DISTINCT month AS month_text FROM incidents WHERE month IS NOT NULL),
p AS (SELECT month_text, CASE WHEN regexp_matches(month_text, '^[0-9]{4}-[0-9]{2}') THEN
        CAST(try_strptime(substr(month_text, 1, 7) || '-01', '%Y-%m-%d') AS DATE) END AS month FROM m)
SELECT month_text, month, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_number,
       monthname(month) AS month_name, CAST(isodow(month) - 1 AS INTEGER) AS weekday,
       CASE WHEN month IS NULL THEN NULL ELSE 0 END::INTEGER AS hour
FROM p
"""


def incident_calendar_parts(incidents: DataFrame) -> DataFrame:
    """Calendar fields of each distinct month text (all null when it does not parse)."""
    m = parse_month("month_text")
    return (incidents.select(F.col("month").alias("month_text")).filter(F.col("month_text").isNotNull())
            .distinct()
            .select("month_text", m.alias("month"))
            .select("month_text", "month",
                    F.year("month").alias("year"), F.month("month").alias("month_number"),
                    F.date_format("month", "MMMM").alias("month_name"),
                    F.weekday("month").alias("weekday"),
                    F.when(F.col("month").isNotNull(), F.lit(0)).alias("hour")))
