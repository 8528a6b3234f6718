"""Near-duplicate groups, repeated passages and benchmark leaks against all-pairs versions."""

import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from incident_grid.llm import repeats
from incident_grid.llm.decontamination import clean_documents, leaked_items
from incident_grid.llm.near_duplicates import (GrayIndex, first_of_each_group, near_duplicate_groups, part_masks,
                                               simhash, spanning_links)
from incident_grid.llm.repeats import remove_repeats

DOCS = "doc_id bigint, text string, component_id string"


def made_up_text(seed, words, vocabulary=400):
    random = np.random.default_rng(seed)
    return " ".join("w%d" % i for i in random.integers(0, vocabulary, words))


@pytest.fixture(scope="module")
def rows():
    base = made_up_text(1, 300)
    passage = made_up_text(2, 30)
    return [(5, base, "x"), (3, base, None), (9, base.replace("w7 ", "w8 ", 1), "x"), (1, None, "x"), (2, "", "x"),
            (4, " \t\n", None), (6, "One WORD", "x"), (7, "one word", "x"), (8, made_up_text(3, 50) + passage, "x"),
            (10, passage + " é " + made_up_text(4, 40), None), (11, "a" * 200, "x"), (12, "a" * 120, "x"),
            (None, base, "x"), (6, "One WORD", "x")]


def simhash_by_bits(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_simhash_counts_bits_of_every_shingle(rows):
    for _, text, _ in rows:
        assert simhash(text) % (1 << 64) == simhash_by_bits(text)


def test_every_pair_within_the_limit_shares_a_choice_of_parts():
    random = np.random.default_rng(0)
    for _ in range(200):
        flips = sum(1 << int(bit) for bit in random.choice(64, 4, replace=False))
        assert any(flips & mask == 0 for mask in part_masks(6, 4))


def test_gray_index_finds_exactly_the_close_pairs():
    random = np.random.default_rng(3)
    centre = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = (np.uint64(1) << random.integers(0, 64, (3, 600), dtype=np.uint64))
    codes = np.unique(centre[random.integers(0, 40, 600)] ^ flips[0] ^ flips[1] ^ flips[2])
    groups = np.zeros(len(codes), np.int64)
    found = {(min(a, b), max(a, b)) for part in GrayIndex(codes, groups).links(4) for a, b in zip(*map(np.ndarray.tolist, part))}
    distance = np.bitwise_count(codes[:, None] ^ codes[None, :])
    assert found == {(a, b) for a, b in zip(*np.nonzero(distance <= 4)) if a < b}


def test_groups_join_documents_by_steps(spark, rows):
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    codes = [(doc_id, simhash_by_bits(text)) for doc_id, text, _ in rows]
    group = list(range(len(codes)))
    for _ in codes:
        for i, (_, a) in enumerate(codes):
            for j, (_, b) in enumerate(codes):
                if bin(a ^ b).count("1") <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    smallest = {g: min(doc_id for (doc_id, _), h in zip(codes, group) if h == g and doc_id is not None) for g in group}
    expected = [(doc_id, f"{code:016x}", smallest[g]) for (doc_id, code), g in zip(codes, group)]
    assert sorted(map(tuple, found), key=lambda row: str(row)) == sorted(expected, key=lambda row: str(row))


def test_one_document_of_each_group_stays(spark, rows):
    kept = first_of_each_group(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(str(row.doc_id) for row in kept.collect()) == sorted(["1", "3", "6", "8", "10", "11", "12", "None"])


def test_large_groups_are_linked_block_by_block(spark, monkeypatch):
    from incident_grid.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 8)
    codes = spark.createDataFrame([((1 << a) | (1 << b),) for a in range(10) for b in range(a)], "fingerprint bigint")
    from incident_grid.llm.components import components
    found = components(near_duplicates.link_fingerprints(codes)).collect()
    assert len(found) == 45 and len({row.component for row in found}) == 1


def removed_by_every_passage(rows):
    length, seen, out = repeats.LENGTH, {}, []
    order = lambda row: (row[0] is None, row[0] or 0)
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            passage = data[i:i + length]
            seen[passage] = min(seen.get(passage, (True, 1 << 63)), order((doc_id,)))
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] < order((doc_id,)):
                gone[i:i + length] = b"\1" * length
        kept = bytes(byte for byte, removed in zip(data, gone) if not removed)
        out.append((str(doc_id), len(data), len([run for run in bytes(gone).split(b"\0") if run]),
                    hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_repeated_passages_go_to_the_byte(spark, rows):
    found = remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_spans, hashlib.sha256(r.kept).hexdigest())
                  for r in found) == removed_by_every_passage(rows)


def test_shared_keys_come_from_every_part_and_travel_packed(spark, monkeypatch):
    monkeypatch.setattr(repeats, "KEY_PART_BYTES", 500)
    words = made_up_text(5, 60)
    texts = {1: words + made_up_text(6, 60), 2: made_up_text(7, 60) + words, 3: made_up_text(8, 80), 4: made_up_text(8, 80), 5: "short"}
    keys = {n: set(repeats.passage_runs(text.encode())[0].tolist()) for n, text in texts.items()}
    # Documents 3 and 4 are equal: what only they have is in no different text.
    expected = {(n, key) for n in texts for key in keys[n] if any(key in keys[m] and texts[m] != texts[n] for m in texts)}
    found = repeats.shared_keys(spark.createDataFrame([(n, text) for n, text in texts.items()], "number long, text string")
                                .withColumn("text_hash", F.xxhash64("text")))
    assert {(row.number, row.key) for row in found.collect()} == expected and len(expected) > 10
    assert "Join" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("size", [300, 90_000])
def test_symbols_order_positions_by_their_next_bytes(size):
    data = np.random.default_rng(size).integers(97, 100 if size == 300 else 120, size).astype(np.uint8)
    symbols, text = repeats.symbols_at(data), data.tobytes()
    assert symbols.dtype == (np.uint16 if size == 300 else np.int32)
    stretches = [text[i:i + repeats.SYMBOL] for i in range(size - repeats.SYMBOL)]
    order = np.argsort(symbols[:len(stretches)], kind="stable")
    assert [stretches[i] for i in order] == sorted(stretches)


def test_a_common_passage_is_spread_over_cells(spark, monkeypatch):
    common = made_up_text(20, 40)
    texts = [made_up_text(100 + i, 12) + common + made_up_text(300 + i % 30, 12) for i in range(60)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(60, "-" * 3000, "x"), (61, "-" * 2500 + common, "x")]
    first_holders = repeats.first_holders

    def bounded(pieces, holders):
        assert len(pieces) < 40
        return first_holders(pieces, holders)

    monkeypatch.setattr(repeats, "first_holders", bounded)
    monkeypatch.setattr(repeats, "CELL_PIECES", 10)
    monkeypatch.setattr(repeats, "CROWDED_BYTES", 1500)
    monkeypatch.setattr(repeats, "STRETCH", 7)
    found = remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_spans, hashlib.sha256(r.kept).hexdigest())
                  for r in found) == removed_by_every_passage(rows)


def test_merged_transforms_order_all_suffixes():
    random = np.random.default_rng(5)
    shards = [np.append(random.integers(97, 99, size), 255).astype(np.uint8) for size in (300, 120, 41)]
    order = repeats.merged_suffixes(np.concatenate(shards), np.cumsum([0, *map(len, shards)]))
    data = np.concatenate(shards).tobytes()
    full = [data[i:i + repeats.LENGTH] for i in order if data.index(b"\xff", i) - i >= repeats.LENGTH]
    assert full == sorted(full)


def test_symbols_rank_long_stretches():
    data = np.random.default_rng(6).integers(97, 99, 500).astype(np.uint8)
    stretches = [data[i:i + repeats.SYMBOL].tobytes() for i in range(len(data) - repeats.SYMBOL)]
    symbols = repeats.symbols_at(data)[:len(stretches)].tolist()
    assert repeats.SYMBOL == 25 and len(set(symbols)) == len(set(stretches))
    assert [stretch for _, stretch in sorted(zip(symbols, stretches))] == sorted(stretches)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(empty).count() == 0
    assert first_of_each_group(empty).count() == 0
    assert remove_repeats(empty).count() == 0


def test_leaks_within_the_edit_budget(spark):
    item = made_up_text(8, 40)
    edited = item.replace("w", "v", 6)
    changed = item.replace("w", "vvv", 30)
    docs = spark.createDataFrame([
        (1, made_up_text(9, 500) + "\n" + item.upper().replace(" ", "\n ") + " end"), (2, "start " + edited),
        (3, changed), (4, made_up_text(10, 900)), (5, None), (6, ""), (7, item[:90]), (8, item + " " + edited)],
        "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "w1"), (4, made_up_text(11, 30))],
                                      "item_id bigint, text string")
    found = docs.selectExpr("doc_id", "text").select("doc_id", leaked_items(benchmark).alias("leaks")).collect()
    leaks = {row.doc_id: [(leak.item_id, leak.edits) for leak in row.leaks] for row in found}
    assert leaks == {1: [(1, 0)], 2: [(1, 6)], 3: [], 4: [], 5: [], 6: [], 7: [], 8: [(1, 0)]}
    assert sorted(r.doc_id for r in clean_documents(docs, benchmark).collect()) == [3, 4, 5, 6, 7]
    in_blocks = leaked_items(benchmark, block_chars=10)
    assert docs.filter("doc_id = 2").select(in_blocks.alias("leaks")).first().leaks[0].edits == 6
    assert clean_documents(docs, benchmark.limit(0)).count() == 8
