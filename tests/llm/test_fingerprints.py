"""Fingerprints of documents against a plain tree built in Python."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from billprep.llm.fingerprints import changed_paragraphs, fingerprint, likeness, root


def _hash(text, digits=16):
    return sha256(text.encode()).hexdigest()[:digits]


def _cut(text, end):
    return [p for p in re.split(end, text) if p]


def _tree(text):
    """Nodes in reading order, and the digests of the paragraphs."""
    nodes, sections = [], []
    for section in _cut(text or "", r"(?<=\n\n)|(?<=\n\r\n)"):
        inner, paragraphs = [], []
        for paragraph in _cut(section, r"(?<=\n)"):
            leaves = [_hash(s) for s in _cut(paragraph, r"(?<=[.!?] )")]
            paragraphs.append(_hash("".join(leaves)))
            inner += ["p" + paragraphs[-1], *(leaf[:8] for leaf in leaves)]
        sections.append(_hash("".join(paragraphs)))
        nodes += ["s" + sections[-1], *inner]
    return ["r" + _hash("".join(sections), 32), *nodes]


TEXTS = [None, "", " ", "\n", "one", "One. Two! Three?", "One. Two! Three? ", "a\nb\n\nc\r\n\r\nd", "a\nb\n\nc\r\n\r\nd\n",
         "Same.\nSame.\nSame.", "x" * 100_000, "Über. 漢字。é\n\n\n\nend", "One. Two! Three?"]


def test_trees(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id int, text string, fingerprint string")
    found = {r.id: r.f for r in df.select("id", fingerprint(F.col("text")).alias("f")).collect()}
    assert found == {i: " ".join(_tree(t)) for i, t in enumerate(TEXTS)}


def test_pairs(spark):
    pairs = [(a, b) for a in TEXTS[1:] for b in TEXTS[1:]]
    df = spark.createDataFrame(pairs, "a string, b string")
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    for r in df.select("a", "b", likeness(a, b).alias("near"), (root(a) == root(b)).alias("same")).collect():
        x, y = set(_tree(r.a)), set(_tree(r.b))
        assert r.same == (r.a == r.b) and (r.near == 1) == r.same
        assert abs(r.near - 2 * len(x & y) / (len(x) + len(y))) < 1e-12


LINES = st.lists(st.sampled_from(["One. Two.\n", "Three.\n", "\n", "Four"]), max_size=8)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(LINES, LINES), min_size=5, max_size=30))
def test_changed_paragraphs(spark, pairs):
    df = spark.createDataFrame([("".join(a), "".join(b)) for a, b in pairs], "a string, b string")
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    for r in df.select("a", "b", changed_paragraphs(a, b).alias("changed")).collect():
        paragraphs, known = _cut(r.a, r"(?<=\n)"), set(_cut(r.b, r"(?<=\n)"))
        assert r.changed == [i + 1 for i, p in enumerate(paragraphs) if p not in known]
