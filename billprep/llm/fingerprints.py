"""Merkle-tree fingerprints of documents, in Spark's own functions.

A document is a tree: sections end at blank lines, paragraphs at line breaks
and sentences after ``.``, ``!`` or ``?`` and a blank.  Every character belongs
to one sentence.  A sentence's digest comes from its text and any other node's
from the digests below it, so two documents are equal where their roots are,
and a difference lies only below the nodes that differ.

A fingerprint lists the nodes in reading order, separated by blanks: ``r`` and
32 hex digits for the root, ``s`` and 16 for a section, ``p`` and 16 for a
paragraph, 8 for a sentence.  It fits in one string column and can be compared
without the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION_END = r"(?<=\n\r?\n)"
PARAGRAPH_END = r"(?<=\n)"
SENTENCE_END = r"(?<=[.!?] )"
NODE = 16


def _digest(text: Column, digits: int = NODE) -> Column:
    return F.left(F.sha2(text.cast("binary"), 256), F.lit(digits))


def _parts(text: Column, end: str) -> Column:
    """The text cut after each ``end``, nothing lost; a text that closes with one has no empty last part."""
    return F.filter(F.split(text, end), lambda part: part != "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _node(kind: str, children: Column, digits: int = NODE) -> Column:
    """An inner node followed by all nodes below it.

    ``children`` are such lists themselves; each begins with its own digest,
    and those digests alone make up the parent's.
    """
    return _with(children, lambda c: F.concat(
        F.lit(kind), _digest(F.array_join(F.transform(c, lambda n: F.substring(n, 2, NODE)), ""), digits),
        F.lit(" "), F.array_join(c, " ")))


def _paragraph(text: Column) -> Column:
    return _with(F.transform(_parts(text, SENTENCE_END), lambda s: _digest(s)), lambda d: F.concat(
        F.lit("p"), _digest(F.array_join(d, "")), F.lit(" "),
        F.array_join(F.transform(d, lambda one: F.left(one, F.lit(8))), " ")))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as the empty text, which has a root alone."""
    whole = F.coalesce(text, F.lit(""))
    sections = F.transform(_parts(whole, SECTION_END),
                           lambda s: _node("s", F.transform(_parts(s, PARAGRAPH_END), lambda p: _paragraph(p))))
    return F.rtrim(_node("r", sections, 2 * NODE))


def root(fingerprint: Column) -> Column:
    """The root's digest; equal for equal texts only."""
    return F.substring(fingerprint, 2, 2 * NODE)


def likeness(a: Column, b: Column) -> Column:
    """The share of different tree nodes that two fingerprints have in common, from 0 to 1.

    It is 1 for equal texts and below 1 for all others, as their roots differ.
    A node that occurs more than once counts once.  Null where either is null.
    """
    x, y = F.array_distinct(F.split(a, " ")), F.array_distinct(F.split(b, " "))
    return F.when(a == b, 1.0).otherwise(2.0 * F.size(F.array_intersect(x, y)) / (F.size(x) + F.size(y)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions from 1 of the paragraphs of ``a`` that ``b`` does not have.

    Only sections that differ are looked into.  Positions count through the
    whole document.  The list is empty for equal texts.
    """
    known = F.array_distinct(F.regexp_extract_all(b, F.lit(r"\b([sp][0-9a-f]{16})"), F.lit(1)))
    sections = F.filter(F.split(a, r" (?=s)"), lambda s: s.startswith("s"))
    inner = lambda s: F.regexp_extract_all(s, F.lit(r"\b(p[0-9a-f]{16})"), F.lit(1))
    same = F.flatten(F.transform(sections, lambda s: F.when(
        F.array_contains(known, F.substring(s, 1, NODE + 1)), F.transform(inner(s), lambda p: F.lit(True))).otherwise(
        F.transform(inner(s), lambda p: F.array_contains(known, p)))))
    at = F.transform(same, lambda found, i: F.when(~found, i + 1))
    return F.when(a == b, F.array().cast("array<int>")).otherwise(F.filter(at, lambda i: i.isNotNull()))
