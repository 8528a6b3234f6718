"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Documents get copying rates that stay as
close as possible, in relative entropy, to one copy each while the source's words
meet its target: rates tilt exponentially with document size and saturate at the
most copies allowed. The tilt solves a convex dual problem, one unknown a source,
by Newton iterations that run for all sources side by side on the executors. They
read a count of documents per source and size, so no source is too large.

Rates become whole copies from the largest size down; what rounding adds or leaves
out is made up for by smaller documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_grid.llm.storage import stored, table
from incident_grid.session import ship_package

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
DRAW_ROWS = 256
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """(source, source_no, source_size, target) of every source.

    Sources in order of their names' code points, null last, take the weights in
    turn. Together they get as many words as there are; none gets more than
    ``most_copies`` times its own, and what it can't take goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy()
    numbered = (sources.withColumn("source_no", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))))
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
                .withColumn("most", F.col("source_size") * most_copies))
    # Words per unit of weight at which each source reaches its most; those below the common level stop there.
    full_at = F.col("most") / F.col("weight")
    up_to = every.orderBy(full_at, "source_no").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(up_to), F.lit(0))
    rest_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(up_to), F.lit(0))
    level = F.min(F.when(F.col("rest_level") <= full_at, F.struct(full_at, "source_no", "rest_level"))).over(every)
    return (numbered.withColumn("rest_level", rest / rest_weight)
            .select("source", "source_no", "source_size",
                    F.least(F.col("most").cast("double"), level["rest_level"] * F.col("weight")).alias("target")))


def tilted_rates(size: np.ndarray, count: np.ndarray, target: float, most_copies: int) -> np.ndarray:
    """Copies per document of each size, tilted so that the words add up to the target."""
    words = size * count
    if target >= most_copies * words.sum():
        return np.full(len(size), float(most_copies))
    relative = size / (words.sum() / count.sum())
    tilt, low, high = 0.0, -np.inf, np.inf
    for _ in range(200):
        rates = most_copies / (1 + (most_copies - 1) * np.exp(np.clip(-tilt * relative, -700, 700)))
        gap = (words * rates).sum() - target
        if abs(gap) <= 1e-9 * max(target, 1):
            break
        low, high = (low, tilt) if gap > 0 else (tilt, high)
        slope = (words * relative * rates * (1 - rates / most_copies)).sum()
        step = tilt - gap / slope if slope > 0 else np.inf * -np.sign(gap)
        if not low < step < high:  # Newton left the interval that holds the solution
            step = (low + high) / 2 if np.isfinite(low + high) else 2 * tilt - np.sign(gap)
        tilt = step
    return rates


def whole_copies(size: np.ndarray, count: np.ndarray, rates: np.ndarray, most_copies: int) -> np.ndarray:
    """Copies that all documents of a size get together; sizes fall, so the last ones settle the sum."""
    copies, owed = np.zeros(len(size), np.int64), 0.0
    for i, words in enumerate(size):
        owed += words * count[i] * rates[i]
        copies[i] = min(max(round(owed / words), 0), most_copies * count[i])
        owed -= copies[i] * words
    return copies


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Decide how many copies of every document the mix takes.

    ``docs`` holds doc_id, source and text. Returns one row for each of them:
    doc_id, size (words), source_size, target (words of its source) and copies. The
    same documents always get the same copies. Documents without words get none;
    documents without a source form a source of their own. Rows that repeat a
    doc_id count as separate documents.
    """
    ship_package(docs.sparkSession)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = stored(source_targets(sized, weights, most_copies), "targets")
    same_source = sized["source"].eqNullSafe(targets["source"])
    numbered = sized.join(targets, same_source).select("doc_id", "size", "source_no", "source_size", "target")

    def solve(sizes: pd.DataFrame) -> pd.DataFrame:
        sizes = sizes.sort_values("size", ascending=False)
        words, count = sizes["size"].to_numpy(), sizes["docs"].to_numpy()
        rates = tilted_rates(words, count, sizes["target"].iloc[0], most_copies)
        return pd.DataFrame({"source_no": sizes["source_no"], "size": words, "docs": count,
                             "all_copies": whole_copies(words, count, rates, most_copies)})

    # As many rows a source as it has different document sizes.
    classes = (numbered.filter("size > 0").groupBy("source_no", "size", "target").agg(F.count("*").alias("docs"))
               .groupBy("source_no").applyInPandas(solve, "source_no int, size bigint, docs bigint, all_copies bigint"))
    classes = stored(classes, "copies")

    # Documents of one size share its copies evenly. Those left over are drawn in small groups, each of which
    # gets its share, so that a size that many documents have is spread over tasks.
    group = F.pmod(F.xxhash64(F.lit("group"), "doc_id"), F.ceil(F.col("docs") / DRAW_ROWS))
    drawn = (numbered.join(classes, ["source_no", "size"], "left")
             .withColumn("draw", F.coalesce(group, F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))))
             .repartition("source_no", "size", "draw"))
    members = Window.partitionBy("source_no", "size", "draw")
    order = members.orderBy(F.xxhash64(F.lit("order"), "doc_id"), "doc_id")
    left = F.col("all_copies") % F.col("docs")
    start = F.pmod(F.xxhash64("source_no", "size", "draw"), F.col("docs"))
    extra = F.floor((left * F.count("*").over(members) + start) / F.col("docs"))
    copies = F.floor(F.col("all_copies") / F.col("docs")) + (F.row_number().over(order) <= extra).cast("int")
    return drawn.select("doc_id", "size", "source_size", "target",
                        F.coalesce(copies, F.lit(0)).cast("int").alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    return mix(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as many times as the mix takes it.

    Rows that repeat a doc_id are each taken as often as the one taken most.
    """
    copies = (mix(docs).groupBy(F.col("doc_id").alias("__doc_id")).agg(F.max("copies").alias("__copies"))
              .filter("__copies > 0"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["__doc_id"]))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns))
