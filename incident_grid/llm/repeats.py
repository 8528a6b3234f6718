"""Removing passages that an earlier document already has, to the byte.

A passage is a string of LENGTH bytes. Its key is the smallest hash among its
ANCHOR-byte substrings, so equal passages have equal keys wherever they stand, and
neighbouring passages mostly share theirs. Texts are cut into pieces of passages
with one key; pieces whose key occurs in one document only are set aside.

The other pieces are indexed by key, in cells of bounded size. A key that very many
different pieces share, as at the edges of a common passage, is cut again into single
passages, which are dealt by all their bytes. A cell's pieces form
shards, each with its own Burrows-Wheeler transform. The transforms are merged by
refining their interleave: each round sorts the rows by the SYMBOL bytes before them and
steps back by as many, after which rows are in order of SYMBOL more bytes. After
LENGTH / SYMBOL rounds equal passages are neighbours; comparing neighbours gives the repeated
intervals, and the first document of an interval keeps the passage.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_grid.llm.storage import Stored, stored, table
from incident_grid.session import ship_package

LENGTH = 50
ANCHOR = 16
#: Bytes that one round of the merge adds; LENGTH is a multiple of it.
SYMBOL = 25
#: Small enough for a cell's arrays to stay in a processor's cache during the merge, and mostly for 16-bit symbols.
CELL_PIECES = 900
#: Cells that a Python worker is given at a time.
CELLS_AT_ONCE = 8
#: Bytes of text whose passage keys are compared in one group.
KEY_PART_BYTES = 1 << 22
#: Parts in which pieces are grouped, one after the other, so that one part's shuffle files exist at a time.
PARTS = 2
#: Bytes of different pieces from which on a key is cut into single passages.
CROWDED_BYTES = 1 << 20
#: Passages of a piece that are cut out at a time.
STRETCH = 1_000
SHARD_BYTES = 1 << 15
#: Documents whose passages a Python worker holds at a time.
TEXTS_AT_ONCE = 200
#: Never occurs in UTF-8 text.
END = b"\xff"


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one integer in byte order."""
    words = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] << np.uint64(8 * width) | words[width:]
    return words


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:len(values) - (width - done)], values[width - done:])


def passage_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first passage, passage after the last) of each run of passages with one key."""
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    words = words_at(np.frombuffer(text, np.uint8))
    hashes = np.zeros(len(text) - ANCHOR + 1, np.uint64)
    for part in range(0, ANCHOR, 8):
        hashes = (hashes ^ words[part:part + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    keys = sliding_min(hashes, LENGTH - ANCHOR + 1)
    first = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    return keys[first].view(np.int64), first, np.append(first[1:], len(keys))


def stable_order(values: np.ndarray) -> np.ndarray:
    """Positions in order of their values, non-negative 32-bit integers; equal ones keep their order.

    A plain sort of value and position in one integer takes less than half the time of a stable one,
    but for 16-bit values, which NumPy sorts by counting.
    """
    if values.dtype == np.uint16:
        return np.argsort(values, kind="stable")
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF


def ranks(values: np.ndarray, bits: int) -> np.ndarray:
    """The number of different smaller values, for every value; values have at most so many bits."""
    place = np.uint64(len(values).bit_length())
    if bits + int(place) <= 64:
        # Value and position in one integer, which a plain sort orders fastest.
        ordered = np.sort(values.astype(np.uint64) << place | np.arange(len(values), dtype=np.uint64))
        order = (ordered & ((np.uint64(1) << place) - np.uint64(1))).view(np.int64)
        ordered >>= place
    else:
        order = np.argsort(values)
        ordered = values[order]
    found = np.zeros(len(values), np.int32)
    found[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return found


def symbols_at(data: np.ndarray) -> np.ndarray:
    """The rank of the SYMBOL bytes from every position on; each step joins two neighbouring stretches."""
    symbols, width = ranks(words_at(data) >> np.uint64(24), 40), 5
    bits = len(data).bit_length()
    while width < SYMBOL:
        step = min(width, SYMBOL - width)
        symbols = ranks(symbols.astype(np.int64) << bits | np.roll(symbols, -step), 2 * bits)
        width += step
    return symbols.astype(np.uint16) if symbols.max() < 1 << 16 else symbols


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Positions of a shard in order of the LENGTH bytes that follow, given the symbol at each position."""
    before = np.roll(np.arange(len(symbols)), SYMBOL)
    order = np.arange(len(symbols))
    for _ in range(LENGTH // SYMBOL):
        order = before.take(order)
        order = order.take(stable_order(symbols.take(order)))
    return order


def merged_suffixes(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Positions in ``data`` in order of their next LENGTH bytes, from the transforms of the shards between ``edges``."""
    symbols = symbols_at(data)
    transform, step_back, position = [], [], []
    for start, end in zip(edges, edges[1:]):
        shard = symbols[start:end]
        order = sorted_suffixes(shard)
        row = np.empty(len(order), np.intp)
        row[order] = np.arange(len(order))
        transform.append(shard[order - SYMBOL])
        step_back.append(row[order - SYMBOL] + start)
        position.append(order + start)
    transform, step_back = np.concatenate(transform), np.concatenate(step_back)
    rows = np.arange(len(data))
    for _ in range(LENGTH // SYMBOL):
        rows = step_back.take(rows.take(stable_order(transform.take(rows))))
    return np.concatenate(position)[rows]


def first_holders(pieces: list[bytes], holders: np.ndarray) -> tuple[np.ndarray, ...]:
    """(piece, from, until, holder) of each run of passages whose equals have the same smallest holder."""
    lengths = np.array([len(piece) + 1 for piece in pieces])
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(END.join(pieces) + END, np.uint8)
    edges = np.append(starts[np.diff(starts // SHARD_BYTES, prepend=-1) > 0], len(data))
    piece = np.repeat(np.arange(len(pieces)), lengths)
    left = (starts + lengths - 1)[piece] - np.arange(len(data))
    order = merged_suffixes(data, edges)
    order = order[left[order] >= LENGTH]
    words, new = words_at(data), np.zeros(len(order), bool)
    new[0] = True
    for part in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        here = words[order + part]
        new[1:] |= here[1:] != here[:-1]
    interval = np.cumsum(new) - 1
    smallest = np.full(len(data), -1, np.int64)
    smallest[order] = np.minimum.reduceat(holders[piece[order]], np.flatnonzero(new))[interval]
    passages = np.flatnonzero(left >= LENGTH)
    change = np.ones(len(passages), bool)
    change[1:] = (np.diff(smallest[passages]) != 0) | (np.diff(piece[passages]) != 0)
    first = passages[change]
    last = np.append(passages[np.flatnonzero(change)[1:] - 1], passages[-1]) + 1
    base = starts[piece[first]]
    return piece[first], first - base, last - base, smallest[first]


def small_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.iloc[start:start + TEXTS_AT_ONCE]


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once the driver has collected garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def shared_keys(texts: DataFrame) -> DataFrame:
    """(number, text_hash, key) of the passage keys of each document that a different text has too.

    Keys are dealt to parts as packed integers, since a row for each would take longer than finding them.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // KEY_PART_BYTES + 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            found = [np.unique(passage_runs(text.encode())[0]) for text in batch["text"]]
            keys = np.concatenate(found)
            if len(keys):
                part = (keys % parts).astype(np.min_scalar_type(parts))
                order = np.argsort(part, kind="stable")
                part, rows = part[order], np.repeat(np.arange(len(found)), list(map(len, found)))[order]
                edges = np.append(0, np.flatnonzero(part[1:] != part[:-1]) + 1)
                bounds = list(zip(edges.tolist(), [*edges[1:].tolist(), len(part)]))
                columns = {"number": batch["number"].to_numpy()[rows], "text_hash": batch["text_hash"].to_numpy()[rows],
                           "key": keys[order]}
                yield pd.DataFrame({"part": part[edges].astype(np.int64)} | {
                    name: [values[a:b].tobytes() for a, b in bounds] for name, values in columns.items()})

    def share(part: pd.DataFrame) -> pd.DataFrame:
        number, text_hash, key = (np.frombuffer(b"".join(part[name]), np.int64) for name in ("number", "text_hash", "key"))
        order = np.argsort(key)
        number, text_hash, key = number[order], text_hash[order], key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        several = np.minimum.reduceat(text_hash, first) < np.maximum.reduceat(text_hash, first)
        kept = np.repeat(several, np.diff(np.append(first, len(key))))
        return pd.DataFrame({"number": number[kept], "text_hash": text_hash[kept], "key": key[kept]})

    return (texts.mapInPandas(deal, "part bigint, number binary, text_hash binary, key binary")
            .groupBy("part").applyInPandas(share, "number bigint, text_hash bigint, key bigint"))


def cut_pieces(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The bytes of each run of passages with one of the keys, with the digest that names them."""
    wanted = keys.groupBy("number", "text_hash").agg(F.collect_set("key").alias("keys"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            rows, keys, starts, pieces = [], [], [], []
            for row, (text, known) in enumerate(zip(batch["text"], batch["keys"])):
                data = text.encode()
                key, start, until = passage_runs(data)
                shared = np.isin(key, known)
                keys.append(key[shared])
                starts.append(start[shared])
                rows.append(np.full(len(keys[-1]), row))
                pieces += [data[a:b + LENGTH - 1] for a, b in zip(starts[-1].tolist(), until[shared].tolist())]
            if pieces:
                rows = np.concatenate(rows)
                yield pd.DataFrame({"number": batch["number"].to_numpy()[rows],
                                    "text_hash": batch["text_hash"].to_numpy()[rows],
                                    "key": np.concatenate(keys), "from": np.concatenate(starts), "piece": pieces})

    return (texts.join(wanted, ["number", "text_hash"])
            .mapInPandas(cut, "number bigint, text_hash bigint, key bigint, from int, piece binary")
            .withColumn("digest", F.xxhash64("piece")))


def single_passages(pieces: DataFrame) -> DataFrame:
    """(key, digest, low, high, at, passage, passage_digest) of every passage in the distinct pieces."""
    stretches = F.transform(F.sequence(F.lit(0), F.octet_length("piece") - LENGTH, F.lit(STRETCH)), lambda at: F.struct(
        at.alias("base"), F.substring("piece", at + 1, F.lit(STRETCH + LENGTH - 1)).alias("stretch")))
    passages = F.transform(F.sequence(F.lit(0), F.octet_length("stretch") - LENGTH), lambda at: F.struct(
        (F.col("base") + at).alias("at"), F.substring("stretch", at + 1, F.lit(LENGTH)).alias("passage")))
    return (pieces.select("key", "digest", "low", "high", F.inline(stretches))
            .select("key", "digest", "low", "high", F.inline(passages))
            .withColumn("passage_digest", F.xxhash64("passage")))


def runs_of_passages(passages: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs of single passages as runs of the pieces they were cut from."""
    found = (passages.select("key", "digest", "high", "at", "passage_digest")
             .join(runs.select("key", F.col("digest").alias("passage_digest"), "holder"), ["key", "passage_digest"])
             .filter("holder < high"))
    place = F.row_number().over(Window.partitionBy("key", "digest", "holder").orderBy("at"))
    return (found.withColumn("run", F.col("at") - place).groupBy("key", "digest", "holder", "run")
            .agg(F.min("at").alias("first"), (F.max("at") + 1).alias("until"))
            .select("key", "digest", "first", "until", "holder"))


def later_copies(texts: DataFrame) -> DataFrame:
    """(number, text_hash, length) of the documents whose whole text a document with a smaller number has."""
    digests = stored(texts.select("number", "text_hash", F.octet_length("text").alias("length"),
                                  F.unhex(F.md5("text")).alias("digest")), "text-digests")
    first = digests.groupBy("digest").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    return (digests.join(first.filter("first < last"), "digest").filter("number > first")
            .select("number", "text_hash", "length").distinct())


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(number, text_hash, spans): stretches of passages that a document with a smaller number has too.

    Equal texts are indexed once, for the smallest number; every passage of the others is repeated.
    """
    spark = texts.sparkSession
    copies = stored(later_copies(texts), "copies")
    whole = copies.filter(F.col("length") >= LENGTH).select("number", "text_hash", F.array(F.struct(
        F.lit(0).alias("from"), F.col("length").alias("until"))).alias("spans"))
    keys = Stored(shared_keys(texts).join(copies, ["number", "text_hash"], "left_anti"), "keys-by-document", "zstd")
    release_shuffles(spark)
    pieces = Stored(cut_pieces(texts, keys.table), "pieces", "zstd")
    keys.discard()
    release_shuffles(spark)

    def resolve(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("cell")
        edges = np.flatnonzero(np.diff(cells["cell"], prepend=-1))
        return pd.concat([resolve_cell(cells.iloc[a:b]) for a, b in zip(edges, np.append(edges[1:], len(cells)))])

    def resolve_cell(cell: pd.DataFrame) -> pd.DataFrame:
        piece, first, until, holder = first_holders(cell["piece"].tolist(), cell["low"].to_numpy())
        later = holder < cell["high"].to_numpy()[piece]
        piece = piece[later]
        return pd.DataFrame({"key": cell["key"].to_numpy()[piece], "digest": cell["digest"].to_numpy()[piece],
                             "first": first[later], "until": until[later], "holder": holder[later]})

    distinct = None
    for part in range(PARTS):
        grouped = stored(pieces.table.filter(F.pmod("key", F.lit(PARTS)) == part).groupBy("key", "digest", "piece")
                         .agg(F.min("number").alias("low"), F.max("number").alias("high")), "distinct-pieces", "zstd")
        distinct = grouped if distinct is None else distinct.unionByName(grouped)
        release_shuffles(spark)
    places = stored(pieces.table.drop("piece"), "places", "zstd")
    pieces.discard()
    crowded = stored(distinct.groupBy("key").agg(F.sum(F.octet_length("piece")).alias("bytes"))
                     .filter(F.col("bytes") > CROWDED_BYTES).select("key"), "crowded-keys")
    # At most one key for every CROWDED_BYTES of pieces.
    crowded = F.broadcast(crowded)
    passages = single_passages(distinct.join(crowded, "key", "left_semi"))
    repeated = stored(passages.groupBy("key", F.col("passage_digest").alias("digest"), F.col("passage").alias("piece"))
                      .agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high"), "passages")
    release_shuffles(spark)
    cells = F.lit(max(1, (distinct.count() + repeated.count()) // CELL_PIECES))
    indexed = (distinct.join(crowded, "key", "left_anti").withColumn("cell", F.pmod(F.xxhash64("key"), cells))
               .unionByName(repeated.withColumn("cell", F.pmod(F.xxhash64("key", "digest"), cells))))
    found = stored(indexed.groupBy(F.floor(F.col("cell") / CELLS_AT_ONCE)).applyInPandas(
        resolve, "key bigint, digest bigint, first int, until int, holder bigint"), "runs")
    release_shuffles(spark)
    runs = found.join(crowded, "key", "left_anti").unionByName(runs_of_passages(passages, found))
    return (places.join(runs, ["key", "digest"])
            .filter("holder < number")
            .groupBy("number", "text_hash").agg(F.collect_list(F.struct(
                (F.col("from") + F.col("first")).alias("from"),
                (F.col("from") + F.col("until") + LENGTH - 1).alias("until"))).alias("spans"))
            .unionByName(whole))


def without_spans(text: str, starts, ends) -> tuple[bytes, int]:
    """The text's bytes outside the spans, and the number of separate stretches removed."""
    data = text.encode()
    if starts is None or not len(starts):
        return data, 0
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    removed = np.cumsum(change[:-1]) > 0
    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte in a LENGTH-byte passage that also starts in a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_spans (separate stretches removed) and kept (the
    remaining bytes), one row for each row of ``docs``. Passages never cross
    documents and are judged on the texts as given. A null text is empty. Rows that
    repeat a doc_id are one document and don't remove each other's bytes; rows
    without doc_id come after all others.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("number"),
        F.xxhash64("text").alias("text_hash"))
    spans = stored(repeated_spans(texts.drop("doc_id")), "spans")
    release_shuffles(docs.sparkSession)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            kept = [without_spans(*row) for row in zip(batch["text"], batch["starts"], batch["ends"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(text.encode()) for text in batch["text"]],
                                "n_spans": [n for _, n in kept], "kept": [data for data, _ in kept]})

    return (texts.join(spans, ["number", "text_hash"], "left")
            .select("doc_id", "text", F.col("spans.from").alias("starts"), F.col("spans.until").alias("ends"))
            .mapInPandas(remove, "doc_id bigint, n_bytes bigint, n_spans bigint, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once earlier documents' passages are removed, as a digest."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
