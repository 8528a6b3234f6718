"""Dealing documents to shards by a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of slots. A document hashes to a slot and
belongs to the next point clockwise; when that point's shard is full, it goes on
clockwise to the next shard with room. The bound on each shard's load guarantees
balance, and since points never move when a shard joins, few documents do.

Only the number of documents per slot, a table as long as the ring, is needed to
decide how many documents of each slot go where. Documents are then numbered
within their slot and look up their shard by that number, so no step depends on
the order in which documents arrive.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_grid.llm.storage import table

RING_SLOTS = 8192
POINTS_PER_SHARD = 128
SEGMENT_TYPE = "array<struct<__slot: int, __from: bigint, __until: bigint, shard: int, __offset: bigint>>"


def ring_points(spark: SparkSession, shards: int, ring_slots: int, points_per_shard: int) -> list[tuple[int, int]]:
    """(slot, shard) of every ring point, clockwise. A shard's points depend on its number alone."""
    points = (spark.range(shards * points_per_shard)
              .select((F.col("id") % shards).cast("int").alias("shard"),
                      F.floor(F.col("id") / shards).alias("copy"))
              .select(F.pmod(F.xxhash64(F.lit("ring"), "shard", "copy"), F.lit(ring_slots)).alias("slot"), "shard"))
    return sorted((row.slot, row.shard) for row in points.collect())


def shard_capacities(n_rows: int, shards: int, slack: float) -> list[int]:
    """Most rows each shard takes; with no slack, capacities differ by one at most and sum to ``n_rows``."""
    if slack:
        return [int((1 + slack) * n_rows / shards) + 1] * shards
    return [n_rows // shards + (shard < n_rows % shards) for shard in range(shards)]


def fill_ring(counts: dict[int, int], points: list[tuple[int, int]],
              capacities: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Deal each slot's rows clockwise.

    Returns segments (slot, first row, row after the last, shard, rows the shard
    held before). Shards first take the rows of their own points; what exceeds a
    full shard then continues clockwise to shards with room.
    """
    load: Counter[int] = Counter()
    segments, overflow = [], []

    def take(slot: int, start: int, until: int, shard: int) -> int:
        end = min(until, start + capacities[shard] - load[shard])
        if end > start:
            segments.append((slot, start, end, shard, load[shard]))
            load[shard] += end - start
        return max(start, end)

    at = 0
    for slot in sorted(counts):
        while at < len(points) and points[at][0] < slot:
            at += 1
        left = take(slot, 0, counts[slot], points[at % len(points)][1])
        if left < counts[slot]:
            overflow.append((slot, left, at + 1))
    for slot, left, point in overflow:
        while left < counts[slot]:
            left = take(slot, left, counts[slot], points[point % len(points)][1])
            point += 1
    return segments


def assign_shards(docs: DataFrame, shards: int = 16, slack: float = 0.0, key: str = "doc_id",
                  ring_slots: int = RING_SLOTS, points_per_shard: int = POINTS_PER_SHARD) -> DataFrame:
    """Add ``shard`` and ``slot`` (a gapless number from 0 within the shard) to every row.

    With ``slack`` 0 the shards' row counts differ by one at most. A larger slack
    lets a shard exceed the mean by that fraction, so that fewer rows move when
    the number of shards changes.

    Repeated keys are separate rows. Rows without a key share one slot of the
    ring and are dealt on from there like any others. Columns named ``shard`` or
    ``slot`` are replaced. An empty table returns no rows.
    """
    spark = docs.sparkSession
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(ring_slots)).cast("int")
    per_slot = docs.select(slot.alias("__slot")).groupBy("__slot").count()
    counts = {row["__slot"]: row["count"] for row in per_slot.collect()}
    segments = fill_ring(counts, ring_points(spark, shards, ring_slots, points_per_shard),
                         shard_capacities(sum(counts.values()), shards, slack))
    # As long as the ring, whatever the number of documents.
    dealt = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(
        [dict(zip(("__slot", "__from", "__until", "shard", "__offset"), segment)) for segment in segments])),
        SEGMENT_TYPE)))
    kept = [name for name in docs.columns if name not in ("shard", "slot")]
    within_slot = Window.partitionBy("__slot").orderBy(F.xxhash64(F.lit("order"), F.col(key)), F.col(key))
    numbered = (docs.select(*kept, slot.alias("__slot"))
                .withColumn("__row", F.row_number().over(within_slot).cast("long") - 1))
    in_segment = ((numbered["__slot"] == dealt["__slot"]) & (numbered["__row"] >= dealt["__from"])
                  & (numbered["__row"] < dealt["__until"]))
    return (numbered.join(F.broadcast(dealt), in_segment)
            .select(*kept, "shard", (F.col("__offset") + F.col("__row") - F.col("__from")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 bytes plus one, ``text_crc32`` the checksum of
    those bytes; a missing text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
