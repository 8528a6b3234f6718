"""Bucketed bounding-box joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def covering_buckets(df: DataFrame, size: float, prefix: str = "") -> DataFrame:
    """Explode each row to the square buckets its closed bounding box covers.

    Expects ``{prefix}xmin`` .. ``{prefix}ymax`` columns; adds ``_bx`` and ``_by``.
    """
    s = F.lit(float(size))
    bx0 = F.floor(F.col(prefix + "xmin") / s)
    bx1 = F.floor(F.col(prefix + "xmax") / s)
    by0 = F.floor(F.col(prefix + "ymin") / s)
    by1 = F.floor(F.col(prefix + "ymax") / s)
    return (df.withColumn("_bx", F.explode(F.sequence(bx0, bx1)))
            .withColumn("_by", F.explode(F.sequence(by0, by1))))


def bbox_join(left: DataFrame, right: DataFrame, size: float,
              lp: str = "l_", rp: str = "r_") -> DataFrame:
    """Candidate pairs whose closed bounding boxes overlap.

    Both sides are exploded to covering buckets and equi-joined on the bucket;
    a pair is kept only in the bucket holding the lower-left corner of the
    two boxes' overlap, so each pair appears once without a later distinct.
    Adaptive execution broadcasts a side that it has measured to be small.
    """
    lb = covering_buckets(left, size, lp)
    rb = covering_buckets(right, size, rp)
    s = F.lit(float(size))
    ox = F.greatest(F.col(lp + "xmin"), F.col(rp + "xmin"))
    oy = F.greatest(F.col(lp + "ymin"), F.col(rp + "ymin"))
    overlap = ((F.col(lp + "xmin") <= F.col(rp + "xmax")) & (F.col(rp + "xmin") <= F.col(lp + "xmax"))
               & (F.col(lp + "ymin") <= F.col(rp + "ymax")) & (F.col(rp + "ymin") <= F.col(lp + "ymax")))
    joined = lb.join(rb, ["_bx", "_by"])
    return (joined.filter(overlap & (F.floor(ox / s) == F.col("_bx")) & (F.floor(oy / s) == F.col("_by")))
            .drop("_bx", "_by"))
