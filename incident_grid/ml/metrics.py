"""Evaluation of test predictions: confusion matrices and summary metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def confusion_matrix(spark: SparkSession, pred: DataFrame) -> DataFrame:
    """Counts per (actual, predicted), every pair of seen classes included.

    The pairs come from one row that lists the distinct classes, unfolded twice on
    the executors.
    """
    counts = pred.groupBy(F.col("label").alias("actual"), F.col("prediction").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    classes = (counts.select(F.explode(F.array("actual", "predicted")).alias("class"))
               .agg(F.collect_set("class").alias("classes")))
    pairs = (classes.select(F.explode("classes").alias("actual"), "classes").repartition("actual")
             .select("actual", F.explode("classes").alias("predicted")))
    return (pairs.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def classification_metrics(pred: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 (0/0 counts as 0)."""
    cm = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    actual = cm.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("support"))
    predicted = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("predicted"))
    hits = cm.filter(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"), F.col("n").alias("tp"))
    per = (actual.join(predicted, "c", "left").join(hits, "c", "left")
           .select("c", "support", F.coalesce("predicted", F.lit(0)).alias("pp"), F.coalesce("tp", F.lit(0)).alias("tp")))
    p = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    per = per.withColumn("p", p).withColumn("r", r).withColumn(
        "f1", F.when(F.col("p") + F.col("r") > 0, F.lit(2.0) * F.col("p") * F.col("r") / (F.col("p") + F.col("r")))
        .otherwise(F.lit(0.0)))
    total = F.sum("support")
    return per.agg((F.sum("tp") / total).alias("accuracy"),
                   (F.sum(F.col("p") * F.col("support")) / total).alias("precision"),
                   (F.sum(F.col("r") * F.col("support")) / total).alias("recall"),
                   (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"))


def regression_metrics(pred: DataFrame) -> DataFrame:
    """MSE, RMSE and R2; with a constant test label R2 is 1 for a perfect fit, else 0."""
    err = F.pow(F.col("label") - F.col("prediction"), 2)
    agg = pred.agg(F.avg(err).alias("mse"), F.sum(err).alias("ss_res"),
                   (F.var_pop("label") * F.count(F.lit(1))).alias("ss_tot"))
    r2 = (F.when(F.col("ss_tot") == 0, F.when(F.col("ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("ss_res") / F.col("ss_tot")))
    return agg.select("mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))
