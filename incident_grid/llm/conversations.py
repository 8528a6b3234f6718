"""Repair of conversations whose turns are blank, repeated, missing or given the wrong role.

A sound conversation is empty, or it alternates between user and assistant, user
first and assistant last, after at most one system turn. Turns can be kept, given
another role, deleted or inserted. The repair is the cheapest list of edits, and the
first in ASCII order among those of equal cost.

While turns are read, a conversation is in one of four states: nothing kept yet, or
the last turn kept is the system's, the user's or the assistant's. The cheapest way
through is found by halving. Costs are carried forward from the start and backward from
the end until they meet in the middle; the state to cross at is the one of the
lowest sum, and of equal sums the one whose edits come first. Each half is then
solved by itself, so only costs of single places are ever held.

A long conversation is cut into blocks that may lie on different executors. A block
is summed up by the cost from each state to each other one. The states at which the
repair crosses from block to block follow from these sums by the same halving, and
the edits within each block from its two states.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_grid.llm.storage import stored
from incident_grid.session import ship_package

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: What a user or assistant turn that is added after a state leads to.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Inserted turns that complete a conversation which ends in a state.
ENDINGS = {EMPTY: (), SYSTEM: ("Iu", "Ia"), USER: ("Ia",), ASSISTANT: ()}
#: Rows of the ordered table in a block; a conversation of up to a few blocks is the rule.
BLOCK_BITS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"
FAR = 1 << 40

#: From each state the states that can follow: (state, cost, edits). Edits are compared as text.
Link = Sequence[Sequence[tuple[int, int, object]]]


def turn_link(kind: str) -> Link:
    """Ways past a turn of role initial ``kind``, upper case if its text is cut off.

    An edit is written as its initial and, where it sets a role, that role's initial.
    Insertions stand right before the turn that they make room for: before a deleted
    turn they would cost the same and come later in order.
    """
    flaw = TRUNCATED if kind.isupper() else 0
    links = []
    for state in range(4):
        ways = [(state, DELETE, "D")]
        cost, edits = flaw, ""
        for _ in range(3):
            following = NEXT[state]
            initial = "ua"[following == ASSISTANT]
            ways.append((following, cost + RELABEL, f"{edits}R{initial}"))
            if kind.lower() == initial:
                ways.append((following, cost, f"{edits}K"))
            if kind.lower() == "s" and state == EMPTY:
                ways.append((SYSTEM, cost, f"{edits}K"))
            state, cost, edits = following, cost + INSERT, f"{edits}I{initial}"
        links.append([min((way for way in ways if way[0] == to), key=lambda way: way[1:])
                      for to in sorted({way[0] for way in ways})])
    return links


TURN_LINKS = {kind: turn_link(kind) for kind in "suaxSUAX"}


def forward(links: Sequence[Link], start: int) -> tuple[list[int], list[int]]:
    """Lowest cost from ``start`` to each state, and the states' order by the edits that lead there."""
    costs, ranks = [FAR] * 4, [0] * 4
    costs[start] = 0
    for link in links:
        best: list[tuple] = [(FAR, 4, "")] * 4
        for state in range(4):
            if costs[state] < FAR:
                for to, cost, edits in link[state]:
                    way = (costs[state] + cost, ranks[state], edits)
                    if way < best[to]:
                        best[to] = way
        costs = [way[0] for way in best]
        for rank, to in enumerate(sorted(range(4), key=lambda to: (best[to][1], str(best[to][2])))):
            ranks[to] = rank
    return costs, ranks


def backward(links: Sequence[Link], end: int) -> list[int]:
    """Lowest cost from each state to ``end``."""
    costs = [FAR] * 4
    costs[end] = 0
    for link in reversed(links):
        costs = [min((cost + costs[to] for to, cost, _ in ways), default=FAR) for ways in link]
    return costs


def crossings(links: Sequence[Link], start: int, end: int) -> list[int]:
    """The state after each link on the best way from ``start`` to ``end``."""
    if len(links) < 2:
        return [end] * len(links)
    middle = len(links) // 2
    before, ranks = forward(links[:middle], start)
    after = backward(links[middle:], end)
    state = min(range(4), key=lambda state: (before[state] + after[state], ranks[state]))
    return crossings(links[:middle], start, state) + crossings(links[middle:], state, end)


@functools.lru_cache(maxsize=1 << 14)
def block_sums(kinds: str) -> list[int]:
    """Cost and rank from each state to each other over a block. Turns marked - are deleted in any case."""
    links = [TURN_LINKS[kind] for kind in kinds if kind != "-"]
    return [number for start in range(4) for pair in zip(*forward(links, start)) for number in pair]


def block_link(sums: Sequence[int]) -> Link:
    """A block as one link, with ranks in place of edits."""
    return [[(to, sums[8 * start + 2 * to], sums[8 * start + 2 * to + 1]) for to in range(4)
             if sums[8 * start + 2 * to] < FAR] for start in range(4)]


@functools.lru_cache(maxsize=1 << 14)
def block_edits(kinds: str, start: int, end: int) -> list[str]:
    """The edits of every turn of a block that is entered and left in the given states."""
    links = [TURN_LINKS[kind] for kind in kinds if kind != "-"]
    edits, state = [], start
    for link, to in zip(links, crossings(links, start, end)):
        edits.append(next(way[2] for way in link[state] if way[0] == to))
        state = to
    following = iter(edits)
    return ["D" if kind == "-" else next(following) for kind in kinds]


def states_between(blocks: Sequence[Sequence[int]]) -> tuple[int, list[int]]:
    """Cost of a conversation's repair, and the state after each of its blocks, given their sums."""
    links = [block_link(sums) for sums in blocks]
    costs, ranks = forward(links, EMPTY)
    total = [costs[state] + INSERT * len(ENDINGS[state]) for state in range(4)]
    end = min(range(4), key=lambda state: (total[state], ranks[state]))
    return total[end], crossings(links, EMPTY, end)


@functools.lru_cache(maxsize=1 << 14)
def illegal_pairs(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


class Repair(NamedTuple):
    """``turns``: the repaired conversations. ``reports``: faults and edits, one row per conversation."""

    turns: DataFrame
    reports: DataFrame


WAY = """struct<cost: bigint, illegal: bigint, gaps: bigint,
                spans: array<struct<at: bigint, start: int, end: int, last: boolean>>>"""


def sums_of(kinds: pd.Series) -> pd.Series:
    return kinds.map(block_sums)


def illegal_in(initials: pd.Series) -> pd.Series:
    return initials.map(illegal_pairs)


def way_through(blocks: list) -> dict:
    """Of a conversation's blocks in order: the states at which the repair enters and leaves each of them."""
    cost, ends = states_between([block["sums"] for block in blocks])
    illegal = sum(block["illegal"] for block in blocks)
    turns = sum(block["turns"] for block in blocks)
    for before, after in zip(blocks, blocks[1:]):
        illegal += illegal_pairs(before["last"]["head"] + after["first"]["head"])
        turns -= before["last"]["turn"] is not None and before["last"]["turn"] == after["first"]["turn"]
    numbers = [block[side]["turn"] for block in blocks for side in ("lowest", "last")]
    known = [number for number in numbers if number is not None]
    return {"cost": cost, "illegal": illegal, "gaps": max(known) - min(known) + 1 - turns if known else 0, "spans": [
        {"at": block["at"], "start": start, "end": end, "last": i == len(blocks)}
        for i, (block, start, end) in enumerate(zip(blocks, [EMPTY, *ends], ends), 1)]}


def edits_between(kinds: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    """The edits of every turn of a block, after those of the last block also the turns added at the end."""
    return pd.Series([block_edits(*block) + (["".join(ENDINGS[block[2]])] if final else [])
                      for *block, final in zip(kinds, start, end, last)], dtype=object)


def ordered_blocks(turns: DataFrame) -> DataFrame:
    """Conversations' turns in order, without their texts, in blocks of bounded length.

    Identical turns are one row with its number of copies. Rows are dealt to tasks by
    ranges, so a conversation of any length spreads over them.
    """
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    messages = (turns.groupBy("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "said",
                              F.left("text", F.lit(40)).alias("opening"), ending.alias("ending"))
                .agg(F.count("*").alias("copies")))
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    first = messages.groupBy("said").agg(F.min(place).alias("first"))
    head = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    kind = (F.when((F.col("ending") == "") | (place != F.col("first")), "-")
            .when(F.col("ending").isin(".", "!", "?"), head).otherwise(F.upper(head)))
    order = ["conv_id", "turn", "initial", "opening", "said"]
    return (messages.join(first, "said")
            .select(*order, "copies", head.alias("head"), kind.alias("kind"), (F.col("ending") == "").alias("blank"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("at", F.monotonically_increasing_id())
            .groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "turn", "said", "copies", "head", "kind", "blank")))
                 .alias("rows"), F.min("turn").alias("lowest"))
            .select("conv_id", "rows", "lowest", F.get("rows", F.lit(0))["at"].alias("at"),
                    F.array_join("rows.kind", "").alias("kinds"), F.array_join("rows.head", "").alias("heads")))


def total(number) -> Column:
    """Sum of ``number`` over the rows of a block."""
    return F.aggregate(F.transform("rows", number), F.lit(0).cast("long"), lambda a, b: a + b)


def repair(turns: DataFrame) -> Repair:
    """Repair the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, those without one first, equal numbers by role initial
    and text. A missing role or text counts as empty. A turn is blank when its text has
    nothing but ASCII white space, a duplicate when the conversation has the same role
    and text before, and truncated when its text does not end in a full stop,
    exclamation or question mark; the first of these faults counts. Blank turns and
    duplicates are always deleted. Rows without ``conv_id`` are one conversation. An
    empty table gives empty results; other columns are left out.

    ``turns`` of the result has conv_id, place (ascending within a conversation), edit
    (K kept, R given another role, I inserted), role and text. ``reports`` has conv_id,
    gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours that cannot follow each other), cost and audit, the
    initials of all edits in order, D for deleted.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat_ws("\n", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")),
                                     F.length(role), role, text)))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), said.alias("said"))
    blocks = stored(ordered_blocks(turns), "conversation-blocks")

    first, last = F.get("rows", F.lit(0)), F.element_at("rows", -1)
    sums = blocks.select(
        "conv_id", "at", F.pandas_udf(sums_of, "array<bigint>")("kinds").alias("sums"), F.pandas_udf(illegal_in, "bigint")("heads").alias("illegal"),
        F.size(F.array_distinct(F.filter("rows.turn", lambda turn: turn.isNotNull()))).alias("turns"),
        F.struct(F.col("lowest").alias("turn")).alias("lowest"),
        F.struct(first["turn"].alias("turn"), first["head"].alias("head")).alias("first"),
        F.struct(last["turn"].alias("turn"), last["head"].alias("head")).alias("last"))
    ways = (sums.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct(*[name for name in sums.columns if name != "conv_id"])))
                 .alias("blocks"))
            .select(F.udf(way_through, WAY, useArrow=True)("blocks").alias("way"))
            .select(F.struct("way.cost", "way.illegal", "way.gaps").alias("whole"), F.inline("way.spans")))
    edited = stored(
        blocks.join(ways, "at")
        .select("conv_id", "at", "rows", "whole",
                F.pandas_udf(edits_between, "array<string>")("kinds", "start", "end", "last").alias("edits")),
        "conversation-edits")
    return Repair(repaired_turns(turns, edited), reports(edited))


def repaired_turns(turns: DataFrame, edited: DataFrame) -> DataFrame:
    """Every edit but deletions as a turn of its own, with the text of the turn that it keeps."""
    rows = edited.select("conv_id", "at", F.posexplode(F.arrays_zip("rows", "edits")).alias("i", "row"))
    edits = (rows.select("conv_id", "row.rows.said", (8 * (F.col("at") + F.col("i"))).alias("place"),
                         F.posexplode(F.regexp_extract_all("row.edits", F.lit("[IKR][ua]?"), F.lit(0)))
                         .alias("j", "edit"))
             .select("conv_id", "said", (F.col("place") + F.col("j")).alias("place"),
                     F.left("edit", F.lit(1)).alias("edit"),
                     F.when(F.col("edit").endswith("u"), "user").when(F.col("edit").endswith("a"), "assistant")
                     .alias("given")))
    texts = turns.select("said", "role", "text").dropDuplicates(["said"])
    kept = (edits.filter("edit != 'I'").join(texts, "said")
            .select("conv_id", "place", "edit", F.coalesce("given", "role").alias("role"), "text"))
    added = edits.filter("edit = 'I'").select("conv_id", "place", "edit", F.col("given").alias("role"),
                                              F.lit("").alias("text"))
    return kept.unionByName(added)


def reports(edited: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation from its edited blocks."""
    forced = edited.select(
        "conv_id", "at", "whole", (total(lambda row: row["copies"]) - F.size("rows")).alias("again"),
        total(lambda row: F.when(row["blank"], row["copies"]).otherwise(0)).alias("blank"),
        total(lambda row: F.when(row["blank"], 0).otherwise(
            row["copies"] - (row["kind"] != "-").cast("int"))).alias("duplicate"),
        total(lambda row: row["kind"].isin("S", "U", "A", "X").cast("long")).alias("truncated"),
        F.array_join(F.zip_with("edits", "rows.copies", lambda edits, copies: F.concat(
            F.translate(edits, "ua", ""), F.repeat(F.lit("D"), (F.coalesce(copies, F.lit(1)) - 1).cast("int")))), "")
        .alias("audit"))
    sums = forced.groupBy("conv_id").agg(
        F.first("whole").alias("whole"), *[F.sum(name).alias(name) for name in ("again", "blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("at", "audit"))).alias("audits"))
    return sums.select(
        "conv_id", "whole.gaps", "blank", "duplicate", "truncated", (F.col("whole.illegal") + F.col("again")).alias("illegal"),
        (F.col("whole.cost") + DELETE * (F.col("blank") + F.col("duplicate"))).alias("cost"),
        F.array_join("audits.audit", "").alias("audit"))
