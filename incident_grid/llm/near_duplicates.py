"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index.

Two fingerprints that differ in few bits agree on most parts of the 64 bits, so
fingerprints meet in groups that share a choice of parts. Within a group they are
sorted by Gray rank, which puts codes with few differing bits side by side, and
stacked into nodes. A node knows the bits that all codes below it share. Two nodes
differ at least where their shared bits do; these differences add up on the way
down, and a pair of nodes beyond the limit is dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.llm.components import components
from incident_grid.llm.storage import stored, table
from incident_grid.session import ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
PARTS = 6
FANOUT = 16
PAIRS_AT_ONCE = 1 << 20
CELL_ROWS = 20_000
GROUP_ROWS = 4096


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of the text's word shingles, as a signed integer.

    A-Z count as a-z. A text of fewer words is one shingle; one without words has
    fingerprint 0. A bit is set if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], 42) for start, end in spans], np.uint64)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as bigint."""

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fingerprint": [simhash(text, shingle_words) for text in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(fingerprint, "doc_id bigint, fingerprint bigint")


def part_masks(parts: int, max_bits: int) -> list[int]:
    """Masks of ``parts - max_bits`` parts each; codes within ``max_bits`` agree under one of them."""
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    chosen = [sum(some) for some in combinations(masks, parts - max_bits)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the sequence that changes one bit at a time."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Codes of many groups in Gray order, below nodes that hold their shared bits.

    Level 0 has a node for each group, the last level one for each code.
    """

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        same = np.uint64(0xFFFFFFFFFFFFFFFF)
        self.levels = [(codes, np.full(len(codes), same), None, None)]
        for last in (False, False, True):
            pattern, shared, _, _ = self.levels[0]
            start = np.concatenate([[True], groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, bool)
            place = np.arange(len(groups))
            if not last:
                place -= np.maximum.accumulate(np.where(start, place, 0))
                start |= place % FANOUT == 0
            first = np.flatnonzero(start)
            count = np.diff(np.append(first, len(groups)))
            ones = np.bitwise_and.reduceat(pattern | ~shared, first) if len(first) else pattern
            zeros = np.bitwise_and.reduceat(~pattern | ~shared, first) if len(first) else pattern
            common = np.bitwise_and.reduceat(shared, first) if len(first) else shared
            # Bits shared by all children: known in each, and equal.
            self.levels.insert(0, (ones & common, (ones | zeros) & common, first, count))
            groups = groups[first]

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions whose codes differ in ``max_bits`` or fewer."""
        top = np.arange(len(self.levels[0][0]))
        yield from self._below(0, top, top, np.zeros(len(top), np.uint64), np.zeros(len(top), np.uint8), max_bits)

    def _below(self, level, a, b, compared, differing, max_bits):
        _, _, first, count = self.levels[level]
        if first is None:
            yield a[a != b], b[a != b]
            return
        sizes = count[a] * count[b]
        ends = np.cumsum(sizes)
        start = 0
        while start < len(a):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
            pair = np.repeat(np.arange(start, stop), sizes[start:stop])
            at = np.arange(len(pair)) - np.repeat(ends[start:stop] - sizes[start:stop] - done, sizes[start:stop])
            below_a, below_b = first[a[pair]] + at // count[b[pair]], first[b[pair]] + at % count[b[pair]]
            pattern, shared, _, _ = self.levels[level + 1]
            known = shared[below_a] & shared[below_b]
            new = known & ~compared[pair]
            total = differing[pair] + np.bitwise_count((pattern[below_a] ^ pattern[below_b]) & new)
            near = (total <= max_bits) & (below_a <= below_b)
            yield from self._below(level + 1, below_a[near], below_b[near], known[near], total[near], max_bits)
            start = stop


def spanning_links(cell: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Enough links between the codes of a cell to connect all that are within ``max_bits``.

    Rows hold ``part`` and ``shared``, which name a group, and ``code``.
    """
    codes = cell["code"].to_numpy().view(np.uint64)
    names = pd.MultiIndex.from_frame(cell[["part", "shared", "block"]])
    groups, sizes = names.factorize()[0], None
    sizes = np.bincount(groups)
    kept = sizes[groups] > 1
    codes, groups = codes[kept], groups[kept]
    order = np.lexsort((gray_rank(codes), groups))
    codes, groups = codes[order], groups[order]
    root = np.arange(len(codes))
    for a, b in GrayIndex(codes, groups).links(max_bits):
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(root))
    return pd.DataFrame({"a": codes[root[linked]].view(np.int64), "b": codes[linked].view(np.int64)}).drop_duplicates()


def link_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS, parts: int = PARTS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Groups of more than GROUP_ROWS codes are dealt out: their codes fall into
    blocks, and each pair of blocks meets in a cell of its own.
    """
    masks = part_masks(parts, max_bits)
    grouped = codes.select(F.col("fingerprint").alias("code"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shared"))
        for i, mask in enumerate(masks)])).alias("key")).select("code", "key.*")
    large = (grouped.groupBy("part", "shared").count().filter(F.col("count") > GROUP_ROWS)
             .withColumn("blocks", F.ceil(F.col("count") * 2 / GROUP_ROWS).cast("int")).drop("count"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("code"), blocks).cast("int")
    dealt = (grouped.join(large, ["part", "shared"], "left")
             .select("code", "part", "shared", blocks.alias("blocks"), own.alias("own"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("code", "part", "shared",
                     (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("block")))
    cells = max(1, codes.count() * len(masks) // CELL_ROWS)
    cell = F.pmod(F.xxhash64("part", "shared", "block"), F.lit(cells))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        return spanning_links(cell, max_bits)

    return dealt.groupBy(cell.alias("cell")).applyInPandas(link, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` or fewer.

    Returns (doc_id, fingerprint as 16 hexadecimal digits, component_id), one row
    for each row of ``docs``. component_id is the group's smallest doc_id. Texts
    that are null, empty or without words share fingerprint 0 and are linked like
    any others. Rows without doc_id join a group but never name it.
    """
    ship_package(docs.sparkSession)
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    codes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "codes")
    found = components(link_fingerprints(codes, max_bits))
    labelled = (codes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(labelled.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return (marked.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, four bits."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    Rows that repeat a kept doc_id are dropped; rows without doc_id are kept, as
    they name no document.
    """
    groups = near_duplicate_groups(docs)
    kept = groups.filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.filter("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.filter("doc_id is null"))
