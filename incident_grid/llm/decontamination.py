"""Finding benchmark items in documents by shared character q-grams.

An item that occurs in a text with at most e edits shares at least
length - q + 1 - q*e of its q-grams with it, all of them on e + 1 neighbouring
diagonals (position in the text minus position in the item). Shared q-grams are
counted in overlapping bands of diagonals, and only bands that reach that number
are aligned with the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.llm.storage import table
from incident_grid.session import ship_package

Q = 8
EDIT_SHARE = 0.1
BLOCK_CHARS = 10_000_000
SLOT_BITS = 20
LEAK_TYPE = "array<struct<item_id: bigint, start: bigint, edits: int>>"


def normalised(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(points: np.ndarray, q: int) -> np.ndarray:
    """A hash of every ``q`` neighbouring characters, put together from those of half the length."""
    hashes, width = points.astype(np.uint64), 1
    while width < q:
        step = min(width, q - width)
        hashes = hashes[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64)) + hashes[step:]
        width += step
    return hashes ^ (hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def banded_edits(item: np.ndarray, text: np.ndarray, start: int, width: int) -> tuple[int, int]:
    """Fewest edits between the item and a stretch of text on ``width`` diagonals from ``start``.

    Returns the edits and the diagonal on which the best alignment ends.
    """
    steps = np.arange(width)
    padded = np.full(len(item) + width, 0xFFFFFFFF, np.uint32)
    low, high = max(start, 0), min(start + len(padded), len(text))
    padded[low - start:high - start] = text[low:high]
    edits = np.zeros(width, np.int64)
    for i, point in enumerate(item):
        replaced = edits + (padded[i:i + width] != point)
        replaced[:-1] = np.minimum(replaced[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(replaced - steps) + steps
    end = int(edits.argmin())
    return int(edits[end]), start + end


class ItemIndex:
    """q-grams of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str], q: int = Q, edit_share: float = EDIT_SHARE):
        self.q, self.ids, self.texts = q, ids, texts
        self.points = [code_points(text) for text in texts]
        lengths = np.array([len(points) for points in self.points], np.int64)
        # As many edits as leave at least one shared q-gram to be found by.
        self.edits = np.minimum((lengths * edit_share).astype(np.int64), np.maximum(lengths - q, 0) // q)
        self.needed = lengths - q + 1 - q * self.edits
        hashes = [gram_hashes(points, q) for points in self.points]
        every = np.concatenate([np.zeros(0, np.uint64), *hashes])
        item = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])
        offset = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(h)) for h in hashes)])
        order = np.argsort(every, kind="stable")
        self.item, self.offset = item[order], offset[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[self.grams >> np.uint64(64 - SLOT_BITS)] = True

    def leaks(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item id, start in the normalised text, edits) of every item that the text holds."""
        text = normalised(text)
        points = code_points(text)
        hashes = gram_hashes(points, self.q)
        at = np.flatnonzero(self.slots[hashes >> np.uint64(64 - SLOT_BITS)])
        if not len(at) or not len(self.grams):
            return []
        found = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        known = self.grams[found] == hashes[at]
        at, found = at[known], found[known]
        count = self.count[found]
        posting = np.arange(count.sum()) + np.repeat(self.first[found] - np.cumsum(count) + count, count)
        item, offset = self.item[posting], self.offset[posting]
        diagonal = np.repeat(at, count) - offset
        enough = np.bincount(item, minlength=len(self.ids))[item] >= self.needed[item]
        every = item, offset, diagonal = item[enough], offset[enough], diagonal[enough]
        # Bands of 2w diagonals begin every w, so any w neighbours lie in one of them.
        width = self.edits + 1
        band = diagonal // width[item]
        span = len(points) + 2
        keys, shared = np.unique(np.concatenate([item * 2 * span + band + span, item * 2 * span + band - 1 + span]),
                                 return_counts=True)
        item, band = keys // (2 * span), keys % (2 * span) - span
        best: dict[int, tuple[int, int]] = {}
        for i, start in zip(*(x[shared >= self.needed[item]].tolist() for x in (item, band * width[item]))):
            if best.get(i, (1, 0))[0] == 0:
                continue
            reach = 2 * int(width[i])
            # A text that repeats itself has one q-gram of the item many times, which counts once.
            inside = (every[0] == i) & (every[2] >= start) & (every[2] < start + reach)
            if len(np.unique(every[1][inside])) < self.needed[i]:
                continue
            exact = text.find(self.texts[i], max(start, 0), max(start, 0) + reach + len(self.texts[i]))
            edits = (0, exact) if exact >= 0 else banded_edits(self.points[i], points, start, reach)
            if edits[0] <= self.edits[i]:
                best[i] = min(best.get(i, edits), edits)
        return [(self.ids[i], max(start, 0), edits) for i, (edits, start) in sorted(best.items())]


def item_blocks(benchmark: DataFrame, q: int, edit_share: float, block_chars: int) -> Iterator[ItemIndex]:
    """Indexes over the benchmark's items, each of at most ``block_chars`` characters or a single item."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = normalised(row.text)
        if len(text) < q:
            continue
        if texts and size + len(text) > block_chars:
            yield ItemIndex(ids, texts, q, edit_share)
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(text)
        size += len(text)
    if texts:
        yield ItemIndex(ids, texts, q, edit_share)


def leaked_items(benchmark: DataFrame, q: int = Q, edit_share: float = EDIT_SHARE,
                 block_chars: int = BLOCK_CHARS) -> Column:
    """Column expression for ``text``: the benchmark items it holds, as (item_id, start, edits).

    Case and white space don't count. An item may differ by ``edit_share`` of its
    characters. Items shorter than ``q`` characters can't be told from chance and
    never match, nor do null items; null and empty texts hold nothing. An item
    found more than once is reported where it fits best.
    """
    spark = benchmark.sparkSession
    ship_package(spark)

    def search(index: ItemIndex) -> Column:
        shared = spark.sparkContext.broadcast(index)

        @F.pandas_udf(LEAK_TYPE)
        def leaks(texts: pd.Series) -> pd.Series:
            return pd.Series([[dict(zip(("item_id", "start", "edits"), leak)) for leak in shared.value.leaks(text)]
                              for text in texts], dtype=object)

        return leaks("text")

    found = [search(index) for index in item_blocks(benchmark, q, edit_share, block_chars)]
    return F.concat(*found) if found else F.array().cast(LEAK_TYPE)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, start and edits."""
    found = leaked_items(table(spark, data_dir, "benchmark"))
    return table(spark, data_dir, "documents").select("doc_id", F.inline(found))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.filter(F.size(leaked_items(benchmark)) == 0)
