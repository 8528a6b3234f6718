"""Periodic runs against a comparison of every text with itself at every distance."""

import numpy as np
import pytest

from incident_grid.llm.word_runs import collapse_runs, find_runs


def runs_at_every_distance(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted(((start, end - start, period) for (start, end), period in found.items()),
                  key=lambda run: (run[0], run[2]))


def looping_text(random, size):
    """Words with loops laid over each other; some loops hold shorter repetitions themselves."""
    words = random.integers(0, 5, size)
    for _ in range(2):
        period = int(random.integers(1, size // 3))
        length = min(size, int(random.integers(3 * period - 1, 4 * period + 4)))
        loop = random.integers(0, random.choice([1, 2, 50]), period)
        if random.random() < 0.5:
            loop = np.resize(np.append(loop[:period // 2 + 1], 9), period)
        start = int(random.integers(0, size - length + 1))
        words[start:start + length] = np.resize(loop, length)
    return [str(word).encode() for word in words]


@pytest.mark.parametrize("size", [30, 120, 500, 900])
def test_runs_equal_those_at_every_distance(size):
    random = np.random.default_rng(size)
    texts = [looping_text(random, size) for _ in range(30)] + [[], [b"one"]]
    expected = [runs_at_every_distance(words) for words in texts]
    assert find_runs(texts) == expected
    assert sum(map(len, expected)) > 5


def test_collapsed_text_keeps_the_first_period(spark):
    loop = "the cat sat on a mat "
    rows = [(1, "before " + loop * 6 + "after", "mine"), (1, "before " + loop * 6 + "after", "mine"),
            (2, None, None), (3, "", "x"), (4, " \t\n", "x"), (5, "one word  two", "x"), (None, "a " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    out = collapse_runs(docs)
    assert out.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    found = sorted(out.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    assert [[tuple(run) for run in row.runs] for row in found] == [[(1, 36, 6)]] * 2 + [[]] * 4 + [[(0, 50_000, 1)]]
    assert [row.collapsed for row in found] == ["before the cat sat on a mat after"] * 2 + [
        "", "", "", "one word two", "a"]
    assert [row.n_words for row in found] == [38, 38, 0, 0, 0, 2, 50_000]
    assert collapse_runs(docs.limit(0)).count() == 0
