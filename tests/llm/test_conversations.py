"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import re

import numpy as np
import pytest

from incident_grid.llm import conversations
from incident_grid.llm.conversations import ENDINGS, block_edits, block_sums, repair, states_between
from incident_grid.llm.digests import joined_sha256


def cheapest_edits(kinds):
    """Cost and edits by trying every edit at every turn, cheapest and then first in ASCII order."""
    paths, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, used, roles = heapq.heappop(paths)
        if (used, roles) in seen:
            continue
        seen.add((used, roles))
        if used == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if len(roles) <= len(kinds) + 2:
            for role in "ua":
                heapq.heappush(paths, (cost + 3, edits + "I", used, roles + role))
        if used < len(kinds):
            kind = kinds[used]
            heapq.heappush(paths, (cost + 4, edits + "D", used + 1, roles))
            if kind != "-":
                flaw = 3 if kind.isupper() else 0
                heapq.heappush(paths, (cost + flaw, edits + "K", used + 1, roles + kind.lower()))
                for role in "ua":
                    heapq.heappush(paths, (cost + flaw + 3, edits + "R", used + 1, roles + role))


def edits_by_blocks(kinds, size):
    blocks = [kinds[i:i + size] for i in range(0, len(kinds), size)]
    cost, ends = states_between([block_sums(block) for block in blocks])
    edits, state = "", 0
    for block, end in zip(blocks, ends):
        edits += "".join(block_edits(block, state, end))
        state = end
    return cost + 4 * kinds.count("-"), re.sub("[ua]", "", edits + "".join(ENDINGS[state]))


@pytest.mark.parametrize("size", [1, 2, 3, 9])
def test_edits_are_the_cheapest_and_first(size):
    random = np.random.default_rng(size)
    for length in range(1, 7):
        for _ in range(40):
            kinds = "".join(random.choice(list("suaxuauaSUAX-"), length))
            assert edits_by_blocks(kinds, size) == cheapest_edits(kinds), kinds


def report(result):
    return {row.conv_id: row for row in result.reports.collect()}


def texts(result, conv_id):
    rows = result.turns.filter(result.turns.conv_id == conv_id).orderBy("place").collect()
    return [(row.edit, row.role, row.text) for row in rows]


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind.", 7), (1, 1, "user", "Hello?", 7), (1, 1, "user", "Hello?", 7),
        (1, 4, "user", "Are you there", 7), (1, 5, "assistant", " \t", 7),
        (2, 0, None, "Who speaks?", 7), (2, None, "assistant", None, 7), (2, 3, "assistant", "I do. ", 7),
        (3, 2, "assistant", "", 7), (4, 1, "user", "One.", 7), (4, 2, "assistant", "Two.", 7),
    ], "conv_id bigint, turn bigint, role string, text string, place int")
    result = repair(turns)
    found = report(result)
    assert {key: tuple(row)[1:] for key, row in found.items()} == {
        1: (2, 1, 1, 1, 2, 14, "KKDRD"), 2: (2, 1, 0, 0, 2, 7, "DRK"), 3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 0, "KK")}
    assert texts(result, 1) == [("K", "system", "Be kind."), ("K", "user", "Hello?"),
                                ("R", "assistant", "Are you there")]
    assert texts(result, 2) == [("R", "user", "Who speaks?"), ("K", "assistant", "I do. ")]
    assert texts(result, 3) == []
    empty = repair(turns.limit(0))
    assert empty.turns.count() == empty.reports.count() == 0


def test_a_long_conversation_spreads_over_blocks(spark, monkeypatch):
    random = np.random.default_rng(5)
    rows = [(conv, i, str(random.choice(["user", "assistant", "system"])), f"Turn {random.integers(0, 400)}"
             + str(random.choice([".", ""]))) for conv, length in ((1, 900), (2, 40), (3, 7)) for i in range(length)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    whole = report(repair(turns))
    monkeypatch.setattr(conversations, "BLOCK_BITS", 4)
    blocks = repair(turns.repartition(5))
    assert report(blocks) == whole
    roles = "".join(role[0] for _, role, _ in texts(blocks, 1))
    assert re.fullmatch("s?(ua)+", roles) and len(roles) == len(re.sub("D", "", whole[1].audit))


def test_joined_digest(spark):
    rows = spark.createDataFrame([(key, i, f"{key} {i} é") for key in (1, 2, None) for i in range(200)],
                                 "key int, i int, value string")
    found = {row.key: row.sha256 for row in joined_sha256(rows.repartition(7), "key", "i", "value").collect()}
    assert found == {key: hashlib.sha256("\n".join(f"{key} {i} é" for i in range(200))
                                         .encode()).hexdigest() for key in (1, 2, None)}
