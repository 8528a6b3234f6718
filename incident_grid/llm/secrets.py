"""Secrets in documents, told from look-alikes by a random forest.

Candidates are long runs of letters and digits, whatever is assigned to a word like
password or token, and passwords in addresses. Many are harmless: a checksum, an identifier, a file name,
a placeholder or a variable. Each candidate is described by its length, how often it
changes between letters, capitals, digits and signs, how much of it is made of words,
where its file lies and which words stand beside it. A random forest trained on
labelled findings removes the false ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_grid.session import ship_package

RUN = re.compile(r"(?<![0-9A-Za-z+/_\-])(?=[0-9+/_\-]*[A-Za-z])(?=[A-Za-z+/_\-]*[0-9])[0-9A-Za-z+/_\-]{16,}={0,2}")
ASSIGNED = re.compile(
    r"""(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|api[_\- ]?key|access[_\- ]?key|private[_\- ]?key|credentials?|auth)
        [\w\-]{0,20}["'`]?(?:\s{0,3}(?:is)?\s{0,3}(?:=>|:=|=|:)\s{0,3}["'`]?|\s{1,3}["'`])(?:(?:bearer|basic)\s{1,3})?
        ([^\s"'`<>]{4,})""", re.VERBOSE)
IN_ADDRESS = re.compile(r"(?i)(?<![a-z0-9])[a-z][a-z0-9+.\-]{1,20}://[^\s:/@\"']{0,100}:([^\s/@\"']{3,200})@")
WORD = re.compile(r"[A-Za-z]+")
LETTERS_ONLY = re.compile(r"(?<![^\s(\"'])[A-Za-z]{4,}(?![^\s.,;:!?)\"'])")
CONTEXT_CHARS = 60
SECRET_WORDS = {"token", "secret", "password", "passwd", "pwd", "key", "apikey", "auth", "authorization", "bearer",
                "credential", "credentials", "access", "private"}
HARMLESS_WORDS = {"commit", "sha", "sha1", "sha256", "md5", "hash", "digest", "checksum", "integrity", "uuid", "id",
                  "revision", "build", "version", "etag", "file", "path", "url", "href", "src", "import"}
HARMLESS_PATH = re.compile(r"(?i)(^|[/_.\-])(tests?|examples?|samples?|fixtures?|docs?|lock|min|dist)([/_.\-]|$)")
PLACEHOLDERS = re.compile(r"(?i)example|sample|dummy|placeholder|change_?me|your|here|insert|todo|none|null|true|false|xxxx|\*\*\*")
VARIABLE = re.compile(r"[$({\[]|^[a-z_]\w*\.[a-z_]\w*")
TREES = 60
DEPTH = 8
CONFIRMED_FROM = 0.5


def character_kinds(text: str) -> np.ndarray:
    """0 for signs, 1 for digits, 2 for capitals, 3 for other letters."""
    return np.array([1 if c.isdigit() else 2 if c.isupper() else 3 if c.isalpha() else 0 for c in text])


def describe(text: str, start: int, end: int, path: str | None, words: set[str]) -> list[float]:
    """Features of the candidate text[start:end]; ``words`` are those the text uses on their own."""
    found = text[start:end].rstrip("=") or text[start:end]
    kinds = character_kinds(found)
    _, counts = np.unique(list(found), return_counts=True)
    share = counts / len(found)
    # Words inside the candidate, of the text's own or long enough to be read as one.
    covered = sum(len(part) for part in re.findall(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}", found)
                  if part.lower() in words or len(part) > 5)
    before = text[max(0, start - CONTEXT_CHARS):start].rsplit("\n", 1)[-1]
    near = [word.lower() for word in WORD.findall(before)[-2:]]
    after = text[end:end + 1]
    last = before.rstrip()[-1:] if before else ""
    return [float(value) for value in (
        len(found), np.mean(kinds[1:] != kinds[:-1]) if len(found) > 1 else 0, np.mean(kinds == 1), np.mean(kinds == 2),
        np.mean(kinds == 0), -(share * np.log2(share)).sum(), covered / len(found),
        bool(path and HARMLESS_PATH.search(path)), (path or "").count("/"),
        any(word in SECRET_WORDS for word in near), any(word in HARMLESS_WORDS for word in near),
        last in ("\"", "'", "`") and after == last, last in ("=", ":") or before.rstrip("\"'` ")[-1:] in ("=", ":"),
        bool(PLACEHOLDERS.search(found)), bool(VARIABLE.search(found)), after == "@" and "://" in before)]


def candidates(text: str | None) -> list[tuple[int, int]]:
    """Where the text may hold secrets, in order. Of overlapping places the one that starts first counts."""
    text = text or ""
    spans = [match.span() for match in RUN.finditer(text)]
    spans += [match.span(1) for match in IN_ADDRESS.finditer(text)]
    for match in ASSIGNED.finditer(text):
        start, end = match.span(1)
        spans.append((start, start + len(match.group(1).rstrip(".,;)]}")) or end))
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > start and (not found or start >= found[-1][1]):
            found.append((start, end))
    return found


def findings(files: DataFrame, kept: list[str]) -> DataFrame:
    """All candidates in ``files`` (path, text): the kept columns, start, end, and features."""
    fields = {field.name: field.dataType.simpleString() for field in files.schema}
    schema = ", ".join([f"`{name}` {fields[name]}" for name in kept] + ["start int", "end int", "features array<double>"])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [candidates(text) for text in batch["text"]]
            rows = np.repeat(np.arange(len(batch)), [len(found) for found in spans])
            if not len(rows):
                continue
            features = []
            for text, path, found in zip(batch["text"], batch["path"], spans):
                words = {word.lower() for word in LETTERS_ONLY.findall(text)} if found else set()
                features += [describe(text, start, end, path, words) for start, end in found]
            out = batch[kept].iloc[rows].reset_index(drop=True)
            yield out.assign(start=[start for found in spans for start, _ in found],
                             end=[end for found in spans for _, end in found], features=features)

    return files.select("path", "text", *[name for name in kept if name not in ("path", "text")]).mapInPandas(find, schema)


def train(labelled: DataFrame) -> RandomForestClassificationModel:
    """A forest from labelled findings: path, text, start of the finding, and is_secret (0 or 1)."""
    marked = labelled.select("path", "text", F.col("start").alias("finding"), "is_secret").filter("is_secret is not null")
    rows = (findings(marked, ["finding", "is_secret"]).filter("start = finding")
            .select(array_to_vector("features").alias("features"), F.col("is_secret").cast("double").alias("label")))
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=17).fit(rows)


def find_secrets(files: DataFrame, labelled: DataFrame, key: str = "doc_id") -> DataFrame:
    """Confirmed secrets in ``files`` (``key``, path, text): ``key``, start, end and score, one row each.

    start and end count characters of the text. Null and empty texts hold no
    secrets; a missing path says nothing about a finding. Repeated rows are reported
    once each. ``labelled`` must hold findings of both kinds.
    """
    ship_package(files.sparkSession)
    scored = train(labelled).transform(
        findings(files, [key]).withColumn("features", array_to_vector("features")))
    score = vector_to_array("probability")[1]
    return scored.select(key, "start", "end", score.alias("score")).filter(F.col("score") >= CONFIRMED_FROM)
