"""Token ids of texts by byte-pair encoding, and texts of token ids.

A word's tokens do not depend on what stands around it, and few words make up most
of a corpus, so each distinct word is encoded once. Documents are first written as
numbers of words, which count the distinct words of a chunk of some megabytes of
text. Only a chunk's distinct words are shuffled, not their occurrences: they are
dealt to groups by a hash, so that a word from all chunks meets in one place. There it
is encoded, and its ids return to every chunk in the order of the words' numbers. The
numbered documents are stored bucketed by chunk, so they stay where they are while
the ids come to them.

Words end at ASCII white space. That is right for every tokenizer that never joins
characters across white space and keeps none of it, as one with word ends does.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_grid.llm.storage import table
from incident_grid.llm.token_counts import load_tokenizer
from incident_grid.session import new_work_path, ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
#: Text of a chunk. Larger chunks share more words but take more memory: about ten times their text.
CHUNK_BYTES = 16 << 20
WORDS_PER_CALL = 1000
#: Distinct words that a task remembers. With more of them in its groups, some are encoded again.
MOST_WORDS = 2_000_000


def lists(values: np.ndarray, sizes: list[int] | np.ndarray, kind: pa.DataType) -> pa.Array:
    """``values`` cut into lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def number_words(docs: DataFrame, text: str, kept: list[str], groups: int) -> DataFrame:
    """Documents as word numbers, in chunks.

    A chunk's distinct words are dealt to ``groups`` by a hash and numbered group by
    group. ``__words`` of its first document lists each group's words, joined by spaces.
    """
    schema = T.StructType([docs.schema[name] for name in kept] + T.StructType.fromDDL(
        "__chunk bigint, __numbers array<int>, __words array<string>").fields)

    def numbered(chunk: int, rows: list[pa.RecordBatch], texts: list[np.ndarray], known: dict[bytes, int]):
        """A finished chunk, its words renumbered by group."""
        words = list(known)
        group = np.fromiter((zlib.crc32(word) % groups for word in words), np.int64, len(words))
        order = np.argsort(group, kind="stable")
        number = np.empty(len(words), np.int32)
        number[order] = np.arange(len(words), dtype=np.int32)
        ends = np.cumsum(np.bincount(group, minlength=groups)).tolist()
        by_group = [b" ".join([words[i] for i in order[start:end]]).decode() for start, end in zip([0, *ends], ends)]
        start = 0
        for batch in rows:
            part = texts[start:start + batch.num_rows]
            column = lists(number[np.concatenate(part)], [len(one) for one in part], pa.int32())
            listed = pa.array([by_group if start + i == 0 else None for i in range(len(part))], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept] + [pa.array([chunk] * len(part), pa.int64()), column, listed],
                names=schema.names)
            start += batch.num_rows

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = TaskContext.get().partitionId() << 32, 0
        rows, texts, known = [], [], {}
        for batch in batches:
            column, start = batch.column(text).cast(pa.binary()), 0
            for i in range(batch.num_rows):
                words = (column[i].as_py() or b"").split()
                texts.append(np.fromiter([known.setdefault(word, len(known)) for word in words], np.int32, len(words)))
                size += len(column[i].as_buffer() or b"")
                if size >= CHUNK_BYTES:
                    yield from numbered(chunk, [*rows, batch.slice(start, i + 1 - start)], texts, known)
                    chunk, size, start = chunk + 1, 0, i + 1
                    rows, texts, known = [], [], {}
            if start < batch.num_rows:
                rows.append(batch.slice(start))
        if rows:
            yield from numbered(chunk, rows, texts, known)

    return docs.select(*kept, text).mapInArrow(number, schema)


def encode_words(words: DataFrame, definition: str) -> DataFrame:
    """(__chunk, __group, __length, __ids) of rows (__chunk, __group, __words).

    ``__ids`` holds compressed integers: the number of words, each word's number of ids,
    and all ids. ``__length`` is their size in bytes.
    """
    shared = words.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                listed = batch.column("__words")[i].as_py().split(" ")
                if len(known) > MOST_WORDS:
                    known = {}
                new = [word for word in listed if word not in known]
                for start in range(0, len(new), WORDS_PER_CALL):
                    part = new[start:start + WORDS_PER_CALL]
                    for word, found in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                        known[word] = np.array(found.ids, np.int32)
                ids = [known[word] for word in listed]
                numbers = np.concatenate([[len(ids)], [len(one) for one in ids], *ids]).astype("<i4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("__chunk").slice(i, 1), batch.column("__group").slice(i, 1),
                     pa.array([len(numbers)], pa.int32()), pa.array([pa.compress(numbers, "zstd", asbytes=True)])],
                    names=["__chunk", "__group", "__length", "__ids"])

    return (words.repartition("__group")
            .mapInArrow(encode, "__chunk bigint, __group int, __length int, __ids binary"))


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids, without added special tokens.

    Special strings inside a text become their tokens, as the tokenizer has it by
    default. A missing or empty text has no ids. Repeated rows keep their number; a
    column named ``ids`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kept = [name for name in docs.columns if name not in (text, "ids")]

    name = f"numbered_documents_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (number_words(docs, text, kept, buckets).write.format("parquet").bucketBy(buckets, "__chunk")
     .option("path", new_work_path(spark, "numbered-documents")).option("compression", "zstd").saveAsTable(name))
    numbered = spark.table(name)
    words = (numbered.filter("__words is not null").select("__chunk", F.posexplode("__words").alias("__group", "__words"))
             .filter("__words != ''"))
    ids = encode_words(words, definition)

    schema = T.StructType([docs.schema[name] for name in kept] + [T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def look_up(documents: pa.Table, words: pa.Table) -> pa.Table:
        """The ids of one chunk's documents: those of each of their words, by its number."""
        sizes, ids = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for group in words.sort_by("__group").to_pylist():
            numbers = np.frombuffer(pa.decompress(group["__ids"], group["__length"], "zstd"), "<i4")
            sizes.append(numbers[1:1 + numbers[0]])
            ids.append(numbers[1 + numbers[0]:])
        ids, offsets = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
        parts = []
        for batch in documents.select([*kept, "__numbers"]).to_batches(max_chunksize=1000):
            column = batch.column("__numbers")
            numbers = column.flatten().to_numpy()
            sizes = offsets[numbers + 1] - offsets[numbers] if len(numbers) else numbers
            ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            taken = (ids[np.repeat(offsets[numbers] - ends[:-1], sizes) + np.arange(ends[-1])] if len(numbers)
                     else np.zeros(0, np.int32))
            per_text = np.diff(ends[np.concatenate([[0], np.cumsum(pc.list_value_length(column))])])
            parts.append(pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept] + [lists(taken, per_text, pa.int32())], names=schema.names))
        return pa.Table.from_batches(parts)

    return (numbered.select(*kept, "__chunk", "__numbers").groupBy("__chunk")
            .cogroup(ids.groupBy("__chunk")).applyInArrow(look_up, schema))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded`` to rows with ``ids``: the tokens' pieces joined by one space, special tokens included.

    The ids are joined to the table of pieces, which is as long as the tokenizer's
    vocabulary and is sent to every worker. This is how a tokenizer without a decoder
    of its own writes tokens. Ids outside the vocabulary are left out.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = load_tokenizer(file.read()).get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values(), default=-1) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = piece
    shared = spark.sparkContext.broadcast(pieces)
    kept = [name for name in encoded.columns if name != "decoded"]
    schema = T.StructType([encoded.schema[name] for name in kept] + [T.StructField("decoded", T.StringType())])

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.string())
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = pc.fill_null(batch.column("ids").flatten(), -1).to_numpy()
                known = (ids >= 0) & (ids < len(pieces))
                ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("ids")), 0), dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(known)])[np.concatenate([[0], ends])]
                found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces.take(pa.array(ids[known])))
                texts = pc.binary_join(found, " ")
                yield pa.RecordBatch.from_arrays([batch.column(name) for name in kept] + [texts], names=schema.names)

    return encoded.select(*kept).mapInArrow(join_pieces, schema)


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text that they decode to.

    The tokenizer is read from the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode(encode(docs, tokenizer_file), tokenizer_file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
