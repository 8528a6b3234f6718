"""The jobs over whole corpus tables, and the pipeline through all its stages.

All documents, labels and benchmark items are made up for the tests.
"""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from incident_grid.llm import mixing, repeats, sharding, top_k
from incident_grid.llm.storage import stored

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def sentence(random, words=40):
    return " ".join("w%d" % word for word in random.integers(0, 3000, words)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    random = np.random.default_rng(11)
    texts = [sentence(random) for _ in range(400)]
    texts[100:110] = [texts[7]] * 10
    item = sentence(random, 25)
    texts[200] = f"{texts[200]} {item} {texts[201]}"
    bad = set(range(0, 400, 8)) - {100, 104, 200}
    texts = [text.replace(" ", " | ") if i in bad else text for i, text in enumerate(texts)]
    rows = {
        "documents": [(i, text, "en", "abc"[i % 3], len(text)) for i, text in enumerate(texts)] + [(None,) * 5],
        "labels": [(i, int(i not in bad), 0) for i in range(400)] + [(None, None, None)],
        "benchmark": [(1, item), (2, None), (3, "")],
    }
    return write(spark, tmp_path_factory.mktemp("corpus"), rows), bad


def write(spark, folder, rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_drops_what_each_stage_names(spark, corpus):
    folder, bad = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
    good = set(range(400)) - bad
    assert len(kept["quality classifier"] & bad) < 0.2 * len(bad)
    assert len(kept["quality classifier"] & good) > 0.95 * len(good)
    assert kept["quality classifier"] - kept["near duplicates"] == set(range(100, 110))
    assert kept["near duplicates"] - kept["benchmark decontamination"] == {200}
    assert kept["source mixing"] <= kept["benchmark decontamination"]
    rows = docs.collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_pipeline_over_empty_tables(spark, corpus, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path / "none", {})).count() == 0
    documents = spark.read.parquet(f"{corpus[0]}/documents.parquet").limit(20).collect()
    alone = corpus_pipeline.run(spark, write(spark, tmp_path / "alone", {"documents": documents}))
    assert {row.doc_id for row in alone.collect()} <= {row.doc_id for row in documents}


def without_repeats(texts, length=repeats.LENGTH):
    """Bytes left, removed and removed stretches of every text, by looking every passage up."""
    first = {}
    for number, text in sorted(texts.items()):
        for at in range(len(text) - length + 1):
            first.setdefault(text[at:at + length], number)
    for number, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < number:
                gone[at:at + length] = True
        left = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        yield number, len(text), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), hashlib.sha256(left).hexdigest()


def test_documents_without_repeats_equal_a_lookup_of_every_passage(spark, corpus):
    texts = {row.doc_id: (row.text or "").encode()
             for row in spark.read.parquet(f"{corpus[0]}/documents.parquet").collect() if row.doc_id is not None}
    found = {tuple(row) for row in repeats.documents_without_repeats(spark, corpus[0])
             .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect() if row.doc_id is not None}
    assert found == set(without_repeats(texts))


def test_nearest_embeddings_leave_out_incomplete_vectors(spark, tmp_path):
    random = np.random.default_rng(4)
    vectors = {i: random.normal(size=8).tolist() for i in range(300)}
    vectors |= {50: None, 51: [None] * 8, 52: [float("nan")] * 8, 53: [float("inf")] * 8}
    spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id bigint, embedding array<float>, label int") \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in vectors.items() if not 50 <= i <= 53}
    expected = set()
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    found = top_k.nearest_embeddings(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score")
    assert {tuple(row) for row in found.collect()} == expected


def test_shards_and_mix_of_all_documents(spark, odd_dir):
    documents = pq.read_table(f"{odd_dir}/documents.parquet").to_pylist()
    shards = sharding.document_shards(spark, odd_dir).collect()
    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in documents]
    key = repr
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in shards), key=key) == sorted(
        ((doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts), key=key)
    mixed = mixing.document_mix(spark, odd_dir).collect()
    assert len(mixed) == len(documents) and all(0 <= row.taken <= 3 * row.size for row in mixed)
    taken, target = defaultdict(int), {}
    for row in mixed:
        taken[row.source_size, row.target] += row.taken
        target[row.source_size, row.target] = row.target
    assert all(abs(taken[source] - target[source]) <= max(200, 0.02 * target[source]) for source in taken)
