"""Quality scores, licences and secrets. All texts, notices and credentials here are made up for the tests."""

import hashlib

import numpy as np
import pytest

from incident_grid.llm.licences import file_licences
from incident_grid.llm.quality import good_documents, held_out, quality_score
from incident_grid.llm.secrets import candidates, find_secrets


@pytest.fixture(scope="module")
def graded(spark):
    random = np.random.default_rng(6)
    rows = []
    for i in range(600):
        words = ["w%d" % w for w in random.zipf(1.5, 60) % 5000]
        bad = i % 4 == 0
        rows.append((i, " | ".join(words) if bad else " ".join(words) + ".", int(not bad)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int").cache()


def test_quality_on_documents_never_learned_from(spark, graded):
    from pyspark.sql import functions as F
    known = graded.filter(~held_out(F.col("doc_id")))
    scored = graded.select("quality", held_out(F.col("doc_id")).alias("held"),
                           quality_score(graded, known.select("doc_id", "quality")).alias("score")).collect()
    held = [row for row in scored if row.held]
    assert len(held) > 100
    assert np.mean([(row.score >= 0.7) == bool(row.quality) for row in held]) > 0.95
    assert all(0 <= row.score <= 1 for row in scored)


def test_quality_of_odd_rows(spark, graded):
    odd = graded.select("doc_id", "text").unionByName(
        spark.createDataFrame([(None, "w1 w2"), (9000, None), (9001, ""), (9002, "w1 " * 100_000)], "doc_id bigint, text string"))
    labels = graded.select("doc_id", "quality")
    assert odd.select(quality_score(odd, labels).alias("score")).filter("score between 0 and 1").count() == odd.count()
    assert good_documents(odd, labels.limit(0)).count() == odd.count()
    assert good_documents(odd.limit(0), labels).count() == 0


def test_licences_are_stated_or_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Some words.\nReleased under the MIT License.", 1), ("a/b/c/code.py", "x = 1", 2),
        ("a/b/own.py", "# Licensed under the Apache License, Version 2.0.\nx = 1", 3), ("other/code.py", "y", 4),
        ("a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3.", 5),
        ("a/top.py", None, 6), (None, "Released under the MIT License.", 7), ("ab/near.py", "", 8),
        ("a/top.py", None, 6), ("top.py", "a licensed plumber released the program", 9)],
        "path string, text string, cosine int")
    found = file_licences(files.withColumnRenamed("cosine", "number")).collect()
    assert len(found) == 10
    assert {row.number: (row.licence, row.basis, row.licence_file) for row in found} == {
        1: ("MIT", "stated", None), 2: ("GPL-3.0", "inherited", "a/b/COPYING.txt"), 3: ("Apache-2.0", "stated", None),
        4: (None, "none", None), 5: ("GPL-3.0", "stated", None), 6: ("MIT", "inherited", "a/LICENSE"),
        7: (None, "none", None), 8: (None, "none", None), 9: (None, "none", None)}
    assert file_licences(files).columns == ["path", "licence", "cosine", "basis", "licence_file"]
    assert file_licences(files.limit(0)).count() == 0


def test_usual_headers_and_titles_state_licences(spark):
    gnu = ("# This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
           "License as published by\n# the Free Software Foundation{} either version {} of the License, or\n"
           "# (at your option) any later version.\n#\n# It is useful.\nx = 1")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions\nare met:\n")
    clause = ("3. Neither the name of the University nor the names of its contributors\n   may be used to endorse or promote "
              "products derived from this software\n   without specific prior written permission.\n")
    expected = [(gnu.format(":", ",", 3), "GPL-3.0"), (gnu.format(";", ";", 2), "GPL-2.0"), (bsd, "BSD-2-Clause"),
                (bsd + clause, "BSD-3-Clause"), ("  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nmore", "GPL-3.0"),
                ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"), ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
                ("# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("text\nCC BY 4.0\ntext", "CC-BY-4.0"),
                ("it under the terms of the GNU General Public License as published by", "GPL-1.0-or-later"),
                ("the general public may modify the version under the bridge", None),
                ("Komm doch.\nMit.", None)]
    files = spark.createDataFrame([(f"{i}/a.py", text, i) for i, (text, _) in enumerate(expected)], "path string, text string, number int")
    found = {row.number: row.licence for row in file_licences(files).collect()}
    assert [found[i] for i in range(len(expected))] == [licence for _, licence in expected]


def test_different_texts_under_one_path_are_judged_apart(spark):
    files = spark.createDataFrame([("a.txt", "Released under the MIT License.", 1), ("a.txt", "plumbers and painters met", 2),
                                   ("a.txt", "Licensed under the Apache License, Version 2.0.", 3)],
                                  "path string, text string, number int")
    assert {row.number: row.licence for row in file_licences(files).collect()} == {1: "MIT", 2: None, 3: "Apache-2.0"}


def value(i):
    return hashlib.sha1(b"%d" % i).hexdigest()


def test_secrets_are_told_from_lookalikes(spark):
    lines = [('token = "{}"', 1), ("commit {} by", 0), ("password: {}", 1), ("sha1 {} of", 0)]
    labelled = []
    for i in range(400):
        line, secret = lines[i % 4]
        text = line.format(value(i))
        labelled.append(("src/a.py", text, text.index(value(i)), secret))
    labelled = spark.createDataFrame(labelled, "path string, text string, start int, is_secret int")
    texts = [f'some words token = "{value(9001)}" more', f"the commit {value(9002)} by them", None, "", "no run here",
             f'é token = "{value(9003)}"\ncommit {value(9004)} by']
    files = spark.createDataFrame([(i, "src/b.py" if i else None, text, 0) for i, text in enumerate(texts)],
                                  "doc_id bigint, path string, text string, start int")
    found = sorted((row.doc_id, texts[row.doc_id][row.start:row.end]) for row in find_secrets(files, labelled).collect())
    assert found == [(0, value(9001)), (5, value(9003))]
    assert find_secrets(files.limit(0), labelled).count() == 0


def test_candidates():
    # Credentials made up for the test.
    def found(text):
        return [text[start:end] for start, end in candidates(text)]
    assert found("1234567890123456 abcdefghijklmnopqr abcdefgh12345678") == ["abcdefgh12345678"]
    assert found("password=Tr0ub4dor&3") == ["Tr0ub4dor&3"]
    assert found("password: correcthorsebatterystaple, and") == ["correcthorsebatterystaple"]
    assert found('"db_password" : "pässwörd!"') == ["pässwörd!"]
    assert found("postgres://app:s3c:ret@db.internal/x") == ["s3c:ret"]
    assert found("DB_TOKEN=12345678901234567890") == ["12345678901234567890"]
    assert found("my secret: abc1, token = abcdefgh12345678ijkl") == ["abc1", "abcdefgh12345678ijkl"]
    assert found("the password is lost") == found("a " * 1000) == found(None) == found("") == []


def test_very_long_texts_are_searched_whole(spark):
    text = "x" * 300_000 + " " + "a1-" * 50_000 + " token" * 20_000 + ' token = "' + value(1) + '"'
    assert candidates(text)[-1] == (len(text) - 41, len(text) - 1)
