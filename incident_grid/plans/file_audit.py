"""What the monthly incident files of each police force hold, and which are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_grid.functions.dates import file_month
from incident_grid.sources.incidents import RAW_COLUMNS, typed_incidents

#: Month folder, month and force of a report file.
FILE_NAME = r"(?s)^\d{4}-\d{2}/\d{4}-\d{2}-(.+)-street\.csv\z"


def unreadable_names(incidents: DataFrame) -> DataFrame:
    """Names of source files that don't tell the month and force, with their rows."""
    named = F.col("source_file").rlike(FILE_NAME) & file_month("source_file").isNotNull()
    return (incidents.filter(~F.coalesce(named, F.lit(False)))
            .groupBy("source_file").agg(F.count("*").alias("rows")))


def file_audit(incidents: DataFrame) -> DataFrame:
    """Rows, copies, late, rejected and republished rows per force and month of publication.

    Every force has a row for each month in which any force published, from the first
    to the last; ``is_missing`` marks those without a file. An incident id is
    republished where an earlier month of any force has it too. Rows from files in
    ``unreadable_names`` are left out.
    """
    month = file_month("source_file")
    known = incidents.select(*RAW_COLUMNS).filter(F.col("source_file").rlike(FILE_NAME) & month.isNotNull())
    force = F.regexp_extract("source_file", FILE_NAME, 1).alias("force")
    distinct = typed_incidents(known.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("times")))
    counts = distinct.groupBy(force, "file_month").agg(
        F.sum("times").alias("rows"), (F.sum("times") - F.count("*")).alias("copies"),
        F.sum(F.when(F.col("is_late"), F.col("times")).otherwise(0)).alias("late"),
        F.count("reason").alias("rejected"))
    published = (known.filter(F.col("incident_id").isNotNull())
                 .select("incident_id", force, month.alias("file_month")).distinct())
    earliest = F.min("file_month").over(Window.partitionBy("incident_id"))
    republished = (published.withColumn("earliest", earliest).groupBy("force", "file_month")
                   .agg(F.count_if(F.col("earliest") < F.col("file_month")).alias("republished")))
    span = known.agg(F.min(month).alias("first"), F.max(month).alias("last")).first()
    months = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"), F.expr("INTERVAL 1 MONTH"))
    numbers = ["rows", "copies", "late", "rejected", "republished"]
    return (known.select(force).distinct().withColumn("file_month", F.explode(months))
            .join(counts, ["force", "file_month"], "left").join(republished, ["force", "file_month"], "left")
            .na.fill(0, numbers).select("force", "file_month", *numbers, (F.col("rows") == 0).alias("is_missing")))
