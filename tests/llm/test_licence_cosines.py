"""Cosines of licence notices against a dense matrix of all passages and notices. Notices and texts are made up."""

import numpy as np

from incident_grid.llm.licences import file_licences


def test_closest_notice_equals_all_pairs(spark):
    random = np.random.default_rng(8)
    words = np.array(["grant%d" % i for i in range(12)] + ["the", "of"])
    notices = [(f"L{i}", " ".join(random.choice(words, 7))) for i in range(9)]
    texts = {}
    for i in range(300):
        passages = []
        for _ in range(random.integers(1, 4)):
            kept = random.random(7) < 0.8
            passages.append(" ".join([*np.array(notices[random.integers(9)][1].split())[kept], *random.choice(
                ["other", "grant3", "of"], random.integers(0, 4))]))
        texts[f"f{i}"] = "\n".join(passages)
    texts |= {"empty": "", "blank": "\n \n", "none": None}

    vocabulary = [*words, "other"]
    count = lambda text: np.array([text.split().count(word) for word in vocabulary], float)
    known = np.array([count(text) for _, text in notices])
    rarity = 1 + np.log((1 + len(notices)) / (1 + (known > 0).sum(axis=0)))
    expected = {}
    for path, text in texts.items():
        best = (0.0, None)
        # Every line, and all of them as one sentence over several lines.
        for passage in filter(str.strip, [*(text or "").split("\n"), text or ""]):
            vector = count(passage)
            products = (known * rarity) @ (vector * rarity)
            cosines = products / np.linalg.norm(known * rarity, axis=1) / np.linalg.norm(vector * rarity)
            common = ((known > 0) & (vector > 0)).sum(axis=1)
            best = max([best] + [(round(c, 6), notices[i][0]) for i, c in enumerate(cosines) if c >= 0.7 and common[i] > 1],
                       key=lambda pair: (pair[0], pair[1] or ""))
        expected[path] = best
    found = {row.path: (round(row.cosine or 0.0, 6), row.licence) for row in file_licences(
        spark.createDataFrame(list(texts.items()), "path string, text string"), notices).collect()}
    assert found == expected
    assert 100 < sum(licence is not None for _, licence in found.values()) < 303
