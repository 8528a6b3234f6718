"""Incident report files: reading, validation, de-duplication and outcome merges.

Monthly report files are headed CSV; column order can differ between files.
The first line of every file is read first; files with the same header are then
read together with its columns, so files with reordered, missing or further
columns still align.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_grid.functions.dates import file_month, parse_month
from incident_grid.sources.tables import INCIDENTS

RAW_COLUMNS = [f.name for f in INCIDENTS.fields]
CLEAN_COLUMNS = ["incident_id", "month", "reported_by", "falls_within", "lon", "lat", "location", "area_code",
                 "area_name", "category", "outcome", "context", "source_file", "file_month", "is_late"]
#: Tasks, and so files of a batch, among which the rows of one month are dealt.
MONTH_SLICES = 8


def file_headers(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Files below ``root`` by their first line, which names the columns of a report file."""
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(root)
             .select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("line"),
                     F.col("_metadata.file_block_start").alias("start")))
    first = lines.filter("start = 0").groupBy("path").agg(F.min_by("value", "line").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.toLocalIterator():
        files.setdefault(row.header, []).append(unquote(row.path))
    return files


def read_incident_csvs(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.csv`` below ``root`` as rows of text columns aligned by header name.

    Files may hold the columns in any order, lack some, which are then null, or
    have others, which are left out. A file whose first line names none of the
    columns has no header: its lines come out as ``context``, with the file's path
    as ``source_file`` and nothing else, and are rejected later on.
    """
    parts = []
    for header, paths in sorted(file_headers(spark, root).items()):
        names = [name.strip() for name in next(csv.reader([header.lstrip("\ufeff")]), [])]
        known = set(names) & set(RAW_COLUMNS)
        if not known:
            lines = spark.read.text(paths).select(F.col("value").alias("context"),
                                                  F.col("_metadata.file_path").alias("source_file"))
            parts.append(lines)
            continue
        # A name that comes twice counts once.
        fields = [name if name in known and name not in names[:i] else f"_{i}" for i, name in enumerate(names)]
        schema = T.StructType([T.StructField(name, T.StringType()) for name in fields])
        parts.append(spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
                     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                     .option("recursiveFileLookup", True).csv(paths).select(*sorted(known)))
    aligned = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS]))
    for part in parts:
        aligned = aligned.unionByName(part, allowMissingColumns=True)
    return aligned


def empty_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c)
                       if dict(df.dtypes)[c] == "string" else F.col(c) for c in df.columns])


def typed_incidents(raw: DataFrame) -> DataFrame:
    """Declared types, parsed months, lateness and a quarantine reason (null when valid)."""
    df = empty_to_null(raw)
    lon = F.col("lon").cast("string").try_cast("double") if dict(df.dtypes)["lon"] == "string" else F.col("lon")
    lat = F.col("lat").cast("string").try_cast("double") if dict(df.dtypes)["lat"] == "string" else F.col("lat")
    typed = df.withColumns({"lon": lon, "lat": lat, "_month": parse_month("month"),
                            "file_month": file_month("source_file")})
    unnamed = F.coalesce(*[F.col(c).cast("string") for c in RAW_COLUMNS if c not in ("context", "source_file")]).isNull()
    reason = (F.when(unnamed, F.lit("no_header")).when(F.col("_month").isNull(), F.lit("bad_month"))
              .when(F.col("lon").isNull() != F.col("lat").isNull(), F.lit("half_position"))
              .when((F.abs(F.col("lon")) > 180) | (F.abs(F.col("lat")) > 90), F.lit("position_out_of_range")))
    return (typed.withColumn("reason", reason)
            .withColumn("is_late", F.coalesce(F.col("file_month") > F.col("_month"), F.lit(False)))
            .withColumn("raw_month", F.col("month")).withColumn("month", F.col("_month")).drop("_month"))


def row_digest(cols: list[str]) -> Column:
    """SHA-256 of a row's values, nulls included, to recognise exact repeats."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def distinct_by_month(rows: DataFrame) -> DataFrame:
    """Distinct rows, those of one month in MONTH_SLICES tasks at most.

    Equal rows have the same month and slice. So the shuffle that brings them together
    also deals them out for a table with a folder for each month.
    """
    keys = {"_folder": parse_month("month"), "_slice": F.pmod(F.xxhash64(*rows.columns), F.lit(MONTH_SLICES))}
    return rows.withColumns(keys).repartition(*keys).distinct().drop(*keys)


def classify_incidents(raw: DataFrame) -> DataFrame:
    """Distinct raw rows, typed, with their digest and a quarantine reason (null when valid).

    Positions are compared as numbers, so a row read from text and the same row read
    from a typed table are one row.
    """
    number = {c: F.coalesce(F.col(c).cast("string").try_cast("double").cast("string"), F.col(c).cast("string"))
              for c in ("lon", "lat")}
    distinct = distinct_by_month(empty_to_null(raw.select(*RAW_COLUMNS).withColumns(number)))
    return typed_incidents(distinct.withColumn("row_digest", row_digest(RAW_COLUMNS)))


def split_classified(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with reason) of :func:`classify_incidents`."""
    valid = typed.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "row_digest")
    bad = typed.filter(F.col("reason").isNotNull()).select(
        *[F.col("raw_month").alias("month") if c == "month" else F.col(c) for c in RAW_COLUMNS], "reason", "row_digest")
    return valid, bad


def clean_incidents(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with reason), one row per distinct raw row."""
    return split_classified(classify_incidents(raw))


def ingest_incident_csvs(spark: SparkSession, root: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Read, validate and de-duplicate report files into a month-partitioned table.

    Only rows not already in the table (by raw-row digest) are appended, and
    rejected rows go to the quarantine table with their reason; running again
    over the same files leaves both tables unchanged.
    """
    from incident_grid.sources.sinks import append_new_rows
    # Both outputs come from one parse of the files: the classified rows are
    # persisted (memory, then disk) and recomputed from the files if lost.
    typed = classify_incidents(read_incident_csvs(spark, root)).persist()
    valid, bad = split_classified(typed)
    append_new_rows(spark, valid, table_path, ["month"])
    append_new_rows(spark, bad, quarantine_path)
    typed.unpersist()
    # The schema is given, as a table of no rows has no file to take it from.
    return spark.read.schema(valid.schema).parquet(table_path).select(*CLEAN_COLUMNS)


OUTCOME_COLUMNS = ["incident_id", "month", "category", "area_code", "outcome", "source_file"]


INCIDENT_OUTCOME_UPSERT_SQL = """
WITH r AS (SELECT DISTINCT * FROM incidents WHERE incident_id IS NOT NULL),
t AS (SELECT incident_id, category, area_code, outcome, source_file,
             CASE WHEN regexp_matches(month, '^[0-9]{4}-[0-9]{2}') THEN
               CAST(try_strptime(substr(month, 1, 7) || '-01', '%Y-%m-%d') AS DATE) END AS month,
             CASE WHEN regexp_matches(source_file, '^[0-9]{4}-[0-9]{2}/') THEN
               CAST(try_strptime(substr(source_file, 1, 7) || '-01', '%Y-%m-%d') AS DATE) END AS fm
      FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY fm DESC NULLS LAST,
                 outcome DESC NULLS LAST, source_file DESC NULLS LAST, month DESC NULLS LAST,
                 category DESC NULLS LAST, area_code DESC NULLS LAST) AS rn,
             COUNT(*) OVER (PARTITION BY incident_id) AS versions
      FROM t)
SELECT incident_id, month, category, area_code, outcome, source_file, versions FROM k WHERE rn = 1
"""


def outcome_versions(rows: DataFrame) -> DataFrame:
    """(incident_id, digest, best) per distinct raw row with an incident id; ``best`` ranks an id's rows.

    The latest file month ranks highest, then the greatest outcome with nulls
    lowest, then the greatest source file.
    """
    best = F.struct(file_month("source_file").alias("fm"), F.col("outcome").alias("o"),
                    F.col("source_file").alias("sf"), parse_month("month").alias("month"),
                    F.col("category").alias("category"), F.col("area_code").alias("area_code"))
    return distinct_versions(rows.filter(F.col("incident_id").isNotNull())
                             .select("incident_id", row_digest(RAW_COLUMNS).alias("digest"), best.alias("best")))


def distinct_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("incident_id", "digest").agg(F.max("best").alias("best"))


def merge_outcomes(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add one batch of raw rows to the versions seen so far; any batching, order or replay gives the same state."""
    incoming = outcome_versions(batch)
    return incoming if current is None else distinct_versions(current.unionByName(incoming))


def current_outcomes(versions: DataFrame) -> DataFrame:
    """The per-id table: columns of the best row and the number of distinct versions."""
    state = (distinct_versions(versions).groupBy("incident_id")
             .agg(F.max("best").alias("best"), F.count(F.lit(1)).alias("versions")))
    return state.select("incident_id", F.col("best.month").alias("month"), F.col("best.category").alias("category"),
                        F.col("best.area_code").alias("area_code"), F.col("best.o").alias("outcome"),
                        F.col("best.sf").alias("source_file"), "versions")


def outcome_mix(current: DataFrame) -> DataFrame:
    """Share of each last outcome per area and month among current incidents.

    ``current`` is the one-row-per-incident table of :func:`current_outcomes`;
    a null outcome is its own category, and shares of an area-month sum to 1.
    """
    from pyspark.sql import Window
    rows = current.filter(F.col("area_code").isNotNull() & F.col("month").isNotNull())
    counts = rows.groupBy("area_code", "month", "outcome").agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("area_code", "month"))
    return counts.withColumn("share", F.col("incidents") / total)
