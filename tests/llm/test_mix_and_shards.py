"""Source mixing, sharding, token counts and exact search."""

import os
from collections import Counter

import numpy as np
import pytest

from incident_grid.llm import token_counts
from incident_grid.llm.mixing import mix, mixed_documents, tilted_rates
from incident_grid.llm.sharding import assign_shards
from incident_grid.llm.token_counts import TOKENIZER_FILE, count_tokens, document_tokens
from incident_grid.llm.top_k import one_per_id, top_k
from incident_grid.session import new_work_path


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(2)
    rows = [(i, "word " * int(size), "abcd"[i % 4] if i % 9 else None) for i, size in
            enumerate(random.integers(1, 60, 900))]
    rows += [(1000, None, "a"), (1001, "", "b"), (1002, "word", "tiny"), (1002, "word", "tiny"), (None, "one two", "b")]
    return spark.createDataFrame(rows + [(2000 + i, "the same text", "a") for i in range(700)],
                                 "doc_id bigint, text string, source string").withColumn("size", docs_size())


def docs_size():
    from pyspark.sql import functions as F
    return F.lit("a column of the user's own")


def targets_by_resharing(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % 3] for i, name in enumerate(names)}
    target, open_names, left = {}, set(names), sum(sizes.values())
    while open_names:
        share = left / sum(weight[name] for name in open_names)
        full = {name for name in open_names if share * weight[name] > most * sizes[name]}
        if not full:
            return target | {name: share * weight[name] for name in open_names}
        target |= {name: most * sizes[name] for name in full}
        left -= sum(most * sizes[name] for name in full)
        open_names -= full
    return target


def test_mix_meets_the_targets(spark, docs):
    found = mix(docs).collect()
    assert len(found) == docs.count()
    assert all(0 <= row.copies <= 3 for row in found)
    sizes = Counter()
    for row in docs.collect():
        sizes[row.source] += len((row.text or "").split())
    expected = targets_by_resharing(sizes)
    source = {row.doc_id: row.source for row in docs.collect()}
    taken, target = Counter(), {}
    for row in found:
        taken[source[row.doc_id]] += row.size * row.copies
        target[source[row.doc_id]] = row.target
    for name in sizes:
        assert target[name] == pytest.approx(expected[name])
        assert abs(taken[name] - expected[name]) <= max(10, 0.01 * expected[name]), name
    assert sorted(map(str, found)) == sorted(map(str, mix(docs.repartition(7)).collect()))


def test_rates_tilt_with_size_and_stay_below_the_most():
    size, count = np.array([50, 20, 5]), np.array([10, 30, 100])
    for factor in (0, 0.01, 0.5, 1, 2.5, 2.999, 3):
        rates = tilted_rates(size, count, factor * (size * count).sum(), 3)
        assert (size * count * rates).sum() == pytest.approx(factor * (size * count).sum(), rel=1e-6, abs=1e-4)
        assert (rates <= 3).all() and (rates >= 0).all()
        odds = np.log(np.maximum(rates, 1e-300) / np.maximum(3 - rates, 1e-300))
        if rates.min() > 0 and rates.max() < 3 - 1e-5:  # the tilt is exponential: log-odds are a straight line in size
            assert (odds[0] - odds[1]) / 30 == pytest.approx((odds[1] - odds[2]) / 15, rel=1e-6, abs=1e-9)


def test_mixed_documents_repeat_and_keep_their_columns(spark, docs):
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    copies = {row.doc_id: row.copies for row in mix(docs).collect() if row.doc_id != 1002}
    counted = Counter(row.doc_id for row in out.collect() if row.doc_id != 1002)
    assert counted == Counter({doc_id: n for doc_id, n in copies.items() if n})


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark, docs):
    rows = assign_shards(docs.withColumn("shard", docs_size()), ring_slots=512).collect()
    assert len(rows) == docs.count()
    shards = {shard: sorted(row.slot for row in rows if row.shard == shard) for shard in range(16)}
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(slots == list(range(len(slots))) for slots in shards.values())


def test_few_documents_move_when_a_shard_joins(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = {row.doc_id: row.shard for row in assign_shards(docs, shards=15, slack=0.25).collect()}
    after = {row.doc_id: row.shard for row in assign_shards(docs, shards=16, slack=0.25).collect()}
    assert max(Counter(after.values()).values()) <= 1.25 * 20_000 / 16 + 1
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 0.2 * 20_000


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert mix(none).count() == mixed_documents(none).count() == assign_shards(none).count() == 0


def test_tokens_are_counted_once_for_each_content(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "Hello  world", "Hello  world", "a <|endoftext|> b", "é\n\n ñ" * 500, " "]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)],
                                 "doc_id bigint, text string, digest string")
    cache = new_work_path(spark, "cache")
    expected = [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts]
    for part in (docs.filter("doc_id < 4"), docs, docs, docs.limit(0)):
        found = count_tokens(part, path, cache).collect()
        assert {row.doc_id: row.n_tokens for row in found} == {row.doc_id: expected[row.doc_id] for row in part.collect()}
    assert spark.read.parquet(cache).count() == 5


def test_top_k_equals_all_pairs(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-120, 120, (400, 24)).tolist()
    vectors[50:90] = [vectors[0]] * 40
    vectors[7], vectors[8] = [], [3, 4]
    rows = spark.createDataFrame(list(enumerate(vectors)), "id bigint, vector array<bigint>")
    found = top_k(rows.repartition(5), rows.filter("id % 20 = 0"), k=5, queries_per_block=9).collect()
    full = np.array([vector + [0] * (24 - len(vector)) for vector in vectors])
    expected = []
    for query in range(0, 400, 20):
        best = sorted((-int(full[i] @ full[query]), i) for i in range(400) if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    few = rows.filter("id in (0, 1, 2)")
    assert top_k(few, few, k=5).count() == 6
    assert top_k(rows.limit(0), rows.limit(0)).count() == 0


def test_repeated_vectors_count_once(spark):
    rows = spark.createDataFrame([(1, [5]), (1, [5]), (1, [2]), (2, [7]), (2, [7]), (None, [9]), (3, [1])],
                                 "id bigint, vector array<bigint>")
    vectors = one_per_id(rows)
    assert sorted(map(tuple, vectors.collect())) == [(1, [2]), (2, [7]), (3, [1])]
    found = top_k(vectors, vectors, k=2).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 14), (1, 2, 3, 2), (2, 1, 1, 14), (2, 2, 3, 7), (3, 1, 2, 7), (3, 2, 1, 2)]


def test_later_calls_use_the_counts_of_earlier_ones(spark, small_dir, monkeypatch):
    first = sorted(document_tokens(spark, small_dir).collect())
    encoded = []
    monkeypatch.setattr(token_counts, "encoded_lengths",
                        lambda misses, definition: encoded.append(misses.count()) or spark.createDataFrame(
                            [], "digest string, n_tokens bigint"))
    assert sorted(document_tokens(spark, small_dir).collect()) == first and encoded == [0]
