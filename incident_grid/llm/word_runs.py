"""Passages that repeat with a fixed period, such as looping generations and copied table rows.

A run is a stretch of consecutive words in which words one period apart are
identical, holding at least three periods and 24 words, that no neighbouring word
extends. Short periods are found by comparing the text with itself shifted by each
of them. Longer ones are found scale by scale: the hashes of short word sequences
are reduced to their minima over sliding windows, which repeat at the period's
distance inside a run. Equal minima at such a distance are seeds, and a seed grows
to the whole run by comparing words.

No run is missed. At the scale of periods from Q to 2Q - 1, sequences of 3Q/8 words
and windows of Q/8 sequences leave, in any run, room for one whole period in which
a minimum and its repetition see nothing but the run. Of equal minima that follow
each other within half a sequence only the first is a seed; were a whole period
covered by such a chain, the run would have a shorter period. What is left stands so
far apart that each seed has at most ten partners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from incident_grid.session import ship_package

MIN_WORDS = 24
MIN_PERIODS = 3
#: Periods below this are compared directly; scales double from here.
FIRST_SCALE = 16
#: Texts are searched together up to this many bytes; a longer text is searched alone.
GROUP_BYTES = 2 << 20
ADDED = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def longest_first(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as numbers, longest text first, each text followed by a number of its own.

    Returns the numbers, the texts' order and where each of them starts. A stretch of
    equal words that is long enough for a run never passes the number between two texts.
    """
    sizes = np.array([len(words) for words in texts])
    order = np.argsort(-sizes, kind="stable")
    numbers: dict[bytes, int] = {}
    flat = np.empty(sizes.sum() + len(texts), np.int32)
    starts = np.concatenate([[0], np.cumsum(sizes[order] + 1)])
    for place, text in enumerate(order):
        end = starts[place + 1] - 1
        flat[starts[place]:end] = [numbers.setdefault(word, len(numbers)) for word in texts[text]]
        flat[end] = -1 - place
    return flat, order, starts[:-1]


def equal_stretches(flat: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of words equal to the word one period later, if long enough for a run."""
    same = np.flatnonzero(flat[:-period] == flat[period:])
    if not len(same):
        return same, same
    breaks = np.flatnonzero(np.diff(same) != 1)
    first = same[np.concatenate([[0], breaks + 1])]
    last = same[np.concatenate([breaks, [len(same) - 1]])]
    long = last + 1 - first >= max(MIN_WORDS, MIN_PERIODS * period) - period
    return first[long], last[long] + 1


def sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (a minimum or maximum) over every window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def seeds(sums: np.ndarray, unshift: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, from ``scale`` to below twice of it, at which equal window minima repeat."""
    length, width = 3 * scale // 8, scale // 8
    hashes = (sums[length:] - sums[:-length]) * unshift[:len(sums) - length]
    minima = np.pad(sliding(np.minimum, hashes, width), width - 1)
    places = np.flatnonzero(hashes == sliding(np.maximum, minima, width))
    places = places[np.argsort(hashes[places], kind="stable")]
    values = hashes[places]
    follows = (values[1:] == values[:-1]) & (places[1:] - places[:-1] <= length // 2)
    leads = np.concatenate([[True], ~follows])
    places, values = places[leads], values[leads]
    found, distances, ahead = [], [], 1
    while ahead < len(places):
        distance = places[ahead:] - places[:-ahead]
        near = (values[ahead:] == values[:-ahead]) & (distance < 2 * scale)
        if not near.any():
            break
        take = near & (distance >= scale)
        found.append(places[:-ahead][take])
        distances.append(distance[take])
        ahead += 1
    if not found:
        return places[:0], places[:0]
    return np.concatenate(found), np.concatenate(distances)


def repeats_once(sums: np.ndarray, powers: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Whether the period before or after each place may equal the one that follows it; never false inside a run."""
    def equal(start: np.ndarray) -> np.ndarray:
        inside = (start >= 0) & (start + 2 * periods < len(sums))
        at = np.where(inside, start, 0)
        step = np.where(inside, periods, 0)
        first, second = sums[at + step] - sums[at], sums[at + 2 * step] - sums[at + step]
        return inside & (first * powers[step] == second)
    return equal(places) | equal(places - periods)


def stretch_around(flat: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """Start and end of the stretch around ``place`` whose words equal those one period later."""
    end, size = place, 64
    while end + period < len(flat):
        part = flat[end + period:end + period + size]
        differs = flat[end:end + len(part)] != part
        if differs.any():
            end += int(differs.argmax())
            break
        end += len(part)
        size *= 2
    start, size = place, 64
    while start > 0:
        low = max(0, start - size)
        differs = (flat[low:start] != flat[low + period:start + period])[::-1]
        if differs.any():
            start -= int(differs.argmax())
            break
        start = low
        size *= 2
    return start, end


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Every run (start, length, period) of each text, by start and then period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not texts:
        return runs
    flat, order, starts = longest_first(texts)
    sizes = np.diff(np.concatenate([starts, [len(flat)]])) - 1
    shortest: dict[tuple[int, int], int] = {}

    def searched(period: int) -> int:
        """The longest texts, as far as they can hold a run of this period."""
        holds = np.count_nonzero(sizes >= max(MIN_WORDS, MIN_PERIODS * period))
        return int(starts[holds - 1] + sizes[holds - 1] + 1) if holds else 0

    # A run also repeats at multiples of its period; the smallest one counts.
    for period in range(1, FIRST_SCALE):
        if until := searched(period):
            for start, end in zip(*equal_stretches(flat[:until], period)):
                shortest.setdefault((int(start), int(end) + period), period)

    scale = FIRST_SCALE
    until = searched(scale)
    if until:
        mixed = (flat[:until].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        powers = np.full(until + 1, BASE)
        powers[0] = 1
        unshift = np.full(until + 1, INVERSE)
        unshift[0] = 1
        powers, unshift = np.cumprod(powers), np.cumprod(unshift)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers[:-1])])
    while until:
        places, periods = seeds(sums[:until + 1], unshift, scale)
        likely = repeats_once(sums[:until + 1], powers, places, periods)
        places, periods = places[likely], periods[likely]
        by_period = np.lexsort((places, periods))
        period, end = 0, 0
        for at, distance in zip(places[by_period].tolist(), periods[by_period].tolist()):
            if distance == period and at < end:
                continue
            start, end = stretch_around(flat[:until], at, distance)
            period = distance
            if end - start + period >= max(MIN_WORDS, MIN_PERIODS * period):
                key = (start, end + period)
                shortest[key] = min(period, shortest.get(key, period))
        scale *= 2
        until = searched(scale)

    places = np.searchsorted(starts, [start for start, _ in shortest], side="right") - 1
    for place, ((start, end), period) in zip(places, shortest.items()):
        runs[order[place]].append((start - int(starts[place]), end - start, period))
    for found in runs:
        found.sort(key=lambda run: (run[0], run[2]))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by spaces: of each run its first period stays."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep)])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` (start, length, period in words) and ``collapsed`` to every row.

    Words are separated by ASCII white space. ``collapsed`` holds the text's words
    joined by one space, each run reduced to its first period. A missing text has no
    words, no runs and an empty ``collapsed``. Repeated rows keep their number; columns
    with one of the three names are replaced. No row is shuffled.
    """
    ship_package(docs.sparkSession)
    added = T.StructType.fromDDL(ADDED).names
    kept = [name for name in docs.columns if name not in added]
    schema = T.StructType([docs.schema[name] for name in kept] + T.StructType.fromDDL(ADDED).fields)
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).cast(pa.binary())
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
            start = 0
            while start < batch.num_rows:
                end, total = start, 0
                while end < batch.num_rows and (end == start or total < GROUP_BYTES):
                    total += sizes[end]
                    end += 1
                words = [(value or b"").split() for value in texts.slice(start, end - start).to_pylist()]
                runs = find_runs(words)
                collapsed = pa.array([collapse(*pair) for pair in zip(words, runs)], pa.binary())
                part = batch.slice(start, end - start)
                structs = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in kept]
                    + [pa.array([len(w) for w in words], pa.int64()), pa.array(structs, run_type),
                       collapsed.cast(pa.string())], names=[*kept, *added])
                start = end

    return docs.select(*kept).mapInArrow(search, schema)
