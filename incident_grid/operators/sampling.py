"""Exact, reproducible selection of a quota of rows by a seeded hash.

Every element gets a 64-bit seeded hash of its content. The elements with
the smallest hashes (ties broken by the given columns) are selected. Instead
of a global sort, hashes are counted per top-bit bucket; only the bucket that
holds the quota boundary is ranked. The counts reaching the driver are at
most ``2 ** bucket_bits`` numbers, whatever the size of the data, and the
selection does not depend on partitioning or row order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incident_grid.session import new_work_path

SIGN_BIT = -(2 ** 63)


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def _top_bits(h: Column, bits: int) -> Column:
    # Flip the sign bit so signed order equals unsigned order, then keep the top bits.
    return F.shiftrightunsigned(h.bitwiseXOR(F.lit(SIGN_BIT)), 64 - bits)


def round_half_even(x: float) -> int:
    return int(round(x))


def mark_lowest(df: DataFrame, quota: int, hash_col: str, tiebreak: list[str],
                flag: str = "_selected", bucket_bits: int = 12,
                max_boundary_rows: int = 2_000_000) -> DataFrame:
    """Add boolean ``flag``: true for exactly ``quota`` rows with the smallest
    ``(hash_col, *tiebreak)``.

    The boundary bucket is refined with further hash bits while it holds more
    than ``max_boundary_rows`` rows, so the final ranking window stays small.
    ``df`` should be cached or cheap to recompute; it is scanned once per
    refinement level.
    """
    h = F.col(hash_col)
    lower_cond = F.lit(False)     # rows surely selected
    prefix_cond = F.lit(True)     # rows in the current boundary range
    remaining = quota
    used = 0
    while True:
        bits = min(bucket_bits, 64 - used)
        if bits <= 0:
            break
        level = _top_bits(h, used + bits)
        counts = (df.filter(prefix_cond).groupBy(level.alias("b")).count().collect())
        counts = sorted((r["b"], r["count"]) for r in counts)
        below = 0
        boundary = None
        for b, n in counts:
            if below + n >= remaining:
                boundary = (b, n)
                break
            below += n
        if boundary is None:
            lower_cond = lower_cond | prefix_cond
            remaining = 0
            prefix_cond = F.lit(False)
            break
        b, n = boundary
        lower_cond = lower_cond | (prefix_cond & (level < F.lit(b)))
        prefix_cond = prefix_cond & (level == F.lit(b))
        remaining -= below
        used += bits
        if n <= max_boundary_rows or remaining == 0:
            break
    if remaining <= 0:
        return df.withColumn(flag, lower_cond)
    w = Window.partitionBy(_top_bits(h, max(used, 1))).orderBy(h, *tiebreak)
    boundary_rows = (df.filter(prefix_cond)
                     .withColumn(flag, F.row_number().over(w) <= F.lit(remaining)))
    rest = df.filter(~prefix_cond).withColumn(flag, lower_cond)
    return rest.unionByName(boundary_rows)


def _row_digests(df: DataFrame, seed: int) -> DataFrame:
    """``df`` with two 64-bit digests of each row; the second also tells a null from a missing neighbour."""
    flagged = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    return df.select("*", seeded_hash(seed, *df.columns).alias("_h"), seeded_hash(seed + 1, *flagged).alias("_h2"))


def sample_fraction(df: DataFrame, fraction: float = 0.04, seed: int = 42, chunk: int = 10_000,
                    broadcast_rows: int = 1_000_000) -> DataFrame:
    """Exactly ``round(fraction * n)`` rows (halves to even), without replacement.

    The first scan counts the rows of each digest, so only digests are shuffled, and
    finds the largest digest in the sample. The second scan compares each row's digest
    with it and keeps the row where it stands.

    Identical rows are interchangeable. Of ``m`` of them ``floor(fraction * m)`` are
    taken, and one more if their digest is among the smallest. Their digests are
    broadcast up to ``broadcast_rows`` and joined by a shuffle beyond. The copies taken
    are made from one row, in chunks of at most ``chunk``, spread over partitions, so
    that no task emits a large group. ``df`` must give the same rows when read again.
    """
    if fraction >= 1:
        return df
    spark, cols, key = df.sparkSession, df.columns, ["_h", "_h2"]
    share = F.lit(float(fraction)) * F.col("_m")
    path = new_work_path(spark, "row-digests")
    (_row_digests(df, seed).groupBy(*key).agg(F.count(F.lit(1)).alias("_m"))
     .withColumn("_base", F.floor(share).cast("long")).write.parquet(path))
    digests = spark.read.parquet(path)
    totals = digests.agg(F.sum("_m").alias("n"), F.sum("_base").alias("base"),
                         F.count_if(F.col("_m") > 1).alias("repeated")).first()
    extra = round_half_even(fraction * (totals["n"] or 0)) - (totals["base"] or 0)
    last = None
    if extra > 0:
        marked = mark_lowest(digests.filter(share > F.col("_base")), extra, "_h", ["_h2"], flag="_extra")
        last = marked.filter("_extra").agg(F.max(F.struct(*key)).alias("last")).first()["last"]
    chosen = F.lit(False) if last is None else F.struct(*key) <= F.struct(F.lit(last["_h"]), F.lit(last["_h2"]))
    rows = _row_digests(df, seed)
    if not totals["repeated"]:
        return rows.filter(chosen).select(*cols)

    repeated = digests.filter(F.col("_m") > 1).select(
        *key, (F.col("_base") + (chosen & (share > F.col("_base"))).cast("long")).alias("_take"))
    if totals["repeated"] <= broadcast_rows:
        repeated = F.broadcast(repeated)
    single = rows.filter(chosen).join(repeated, key, "left_anti")
    n_chunks = F.ceil(F.col("_take") / F.lit(chunk))
    chunks = (rows.join(repeated.filter(F.col("_take") > 0), key)
              .groupBy(*key, "_take").agg(F.first(F.struct(*cols)).alias("_row"))
              .withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
              .withColumn("_len", F.least(F.lit(chunk).cast("long"), F.col("_take") - F.col("_c") * F.lit(chunk))))
    copies = (chunks.repartition("_c", *key)
              .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len")))).select("_row.*"))
    return single.select(*cols).unionByName(copies)


def quota_split(keys: DataFrame, fraction: float, seed: int, key_cols: list[str],
                label_in: str = "test", label_out: str = "train",
                rounding: str = "ceil") -> DataFrame:
    """Label exactly ``ceil(fraction * k)`` of ``k`` distinct keys ``label_in``."""
    k = keys.count()
    quota = math.ceil(fraction * k - 1e-12) if rounding == "ceil" else round_half_even(fraction * k)
    hashed = keys.withColumn("_h", seeded_hash(seed, *key_cols)).cache()
    marked = mark_lowest(hashed, quota, "_h", key_cols, flag="_in")
    return marked.select(*key_cols, F.when(F.col("_in"), F.lit(label_in))
                         .otherwise(F.lit(label_out)).alias("split"))
