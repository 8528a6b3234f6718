"""Benchmark items found by shared q-grams against plain edit distance over all pairs."""

import numpy as np

from incident_grid.llm.decontamination import ItemIndex, code_points, gram_hashes, normalised


def fewest_edits(item, text):
    """Edits between the item and the stretch of text that is nearest to it."""
    row = [0] * (len(text) + 1)
    for i, point in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (point != other), above[j] + 1, row[-1] + 1))
    return min(row)


def edited(random, text, edits):
    text = list(text)
    for _ in range(edits):
        at = int(random.integers(0, len(text)))
        text[at:at + 1] = [["x"], [], [text[at], "y"]][int(random.integers(0, 3))]
    return "".join(text)


def test_items_within_the_budget_are_found_and_no_others():
    random = np.random.default_rng(6)
    words = ["the", "cat", "and", "mat", "sat", "on", "under", "seven"]

    def prose(n):
        return " ".join(words[i] for i in random.integers(0, len(words), n))
    items = [prose(int(n)) for n in random.integers(4, 16, 8)] + ["the cat " * 6]
    index = ItemIndex(list(range(len(items))), [normalised(item) for item in items])
    found_any = 0
    for i in range(60):
        item = items[i % len(items)]
        text = prose(8) + " " + edited(random, item, int(random.integers(0, 12))) + " " + prose(8)
        text += " the cat" * int(random.integers(0, 9))
        expected = {}
        for number, item in enumerate(items):
            edits = fewest_edits(normalised(item), normalised(text))
            if edits <= index.edits[number]:
                expected[number] = edits
        assert {number: edits for number, _, edits in index.leaks(text)} == expected
        found_any += len(expected)
    assert found_any > 20


def test_gram_hashes_tell_grams_apart():
    points = code_points("abcabdacbabc" * 3 + "zyx")
    for q in (1, 3, 5, 8):
        hashes = gram_hashes(points, q)
        grams = [tuple(points[i:i + q]) for i in range(len(points) - q + 1)]
        assert len(hashes) == len(grams) and len(set(zip(hashes.tolist(), grams))) == len(set(grams)) == len(set(hashes.tolist()))
    assert len(gram_hashes(points[:4], 8)) == 0
