"""Removal of long passages that repeat across documents, over a compacted De Bruijn graph of words.

Every window of ``span`` consecutive words is an edge of the graph.  Writing
one row per window would multiply the corpus, so consecutive windows that
share their rarest-hashed short word sequence, their anchor, are compacted
into one path as they are read.  Equal windows have equal anchors, so:

* only paths whose anchor occurs in several documents can repeat; a bitmap of
  fixed size finds them in a second reading, and all other documents are done;
* equal paths are grouped, and every document but the first loses them whole;
* where different paths meet in one anchor the graph branches, and only there
  single windows are compared.

Each comparison uses a 128-bit digest of the words found at the coordinates
of the path or window in its source document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import Words, bit_map, bits_set, map_text, mixed, scratch, text_blocks, texts_of, utf8

ANCHOR_WORDS = 8
# Bits of the map of repeated anchors (16 MB); when it fills, more paths are compared, none are missed.
MAP_BITS = 1 << 27

PATHS = "array<struct<anchor:bigint,digest:binary,start:int,n:int>>"


def _sliding(h: np.ndarray, width: int) -> np.ndarray:
    """The minimum over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        h = np.minimum(h[:-step], h[step:])
        done += step
    return h


def paths_of(words: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word, number of windows and anchor of every path of the texts."""
    total = len(words.starts)
    if total < span:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    h = words.hashes()
    seq = h[:total - ANCHOR_WORDS + 1].copy()
    for k in range(1, ANCHOR_WORDS):
        seq = seq * np.uint64(0xC2B2AE3D27D4EB4F) + h[k:total - ANCHOR_WORDS + 1 + k]
    anchor = _sliding(mixed(seq), span - ANCHOR_WORDS + 1)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    inside = text[:len(anchor)] == text[span - 1:]
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:len(anchor)] != text[:len(anchor) - 1])))
    last = np.append(inside[:-1] & (new[1:] | ~inside[1:]), inside[-1])
    start, end = np.flatnonzero(new & inside), np.flatnonzero(last)
    return text[start], start, end - start + 1, anchor[start]


def _digest(words: Words, first: np.ndarray, last: np.ndarray) -> list[bytes]:
    """128-bit digests of the word ranges ``first`` to ``last``."""
    plain, digest = words.plain, xxhash.xxh3_128_digest
    return [digest(plain[a:b]) for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist())]


def _anchors(docs: DataFrame, span: int) -> DataFrame:
    def run(batches):
        for b in batches:
            texts = texts_of(b)
            for i, j in text_blocks(texts):
                text, _, _, anchor = paths_of(Words(texts[i:j]), span)
                yield pa.RecordBatch.from_arrays(
                    [b.column(1).take(pa.array(text + i)), pa.array(anchor.view(np.int64))], ["id", "anchor"])

    return map_text(docs, run, "id long, anchor long")


def repeated_anchor_map(docs: DataFrame, span: int) -> np.ndarray:
    """One bit for each hash of the anchors found in more than one document."""
    several = _anchors(docs, span).groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    return bit_map(several.select(F.expr(f"pmod(anchor, {MAP_BITS})").alias("bit")), MAP_BITS)


def _scan(docs: DataFrame, span: int, found) -> DataFrame:
    """Documents without a repeated anchor are finished; the others keep their text and paths."""

    def run(batches):
        for b in batches:
            texts = texts_of(b)
            for i, j in text_blocks(texts):
                words = Words(texts[i:j])
                text, start, n, anchor = paths_of(words, span)
                hit = bits_set(found.value, np.mod(anchor.view(np.int64), MAP_BITS))
                text, start, n, anchor = text[hit], start[hit], n[hit], anchor[hit]
                digests = _digest(words, start, start + n + span - 2)
                structs = pa.StructArray.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(digests, pa.binary()),
                     pa.array((start - words.first[text]).astype(np.int32)), pa.array(n.astype(np.int32))],
                    ["anchor", "digest", "start", "n"])
                offsets = np.searchsorted(text, np.arange(j - i + 1)).astype(np.int32)
                open_ = np.diff(offsets) > 0
                plain = words.texts()
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(i, j - i), b.column(1).slice(i, j - i), pa.array(words.counts),
                     pa.array([None if o else hashlib.sha256(t).hexdigest() for t, o in zip(plain, open_)], pa.string()),
                     pa.array([t if o else None for t, o in zip(plain, open_)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets), structs)],
                    ["row", "id", "n_words", "sha", "text", "paths"])

    return map_text(docs, run, f"row long, id long, n_words long, sha string, text binary, paths {PATHS}")


def _windows(texts: DataFrame, span: int) -> DataFrame:
    """One row per window of the given paths: its digest and coordinates."""

    def run(batches):
        for b in batches:
            for row, id_, text, spans in zip(*(b.column(k).to_pylist() for k in range(4))):
                words = Words([text])
                at = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["n"]) for s in spans]))
                for k in range(0, len(at), 50_000):
                    part = at[k:k + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(_digest(words, part, part + span - 1), pa.binary()), pa.array([id_] * len(part), pa.int64()),
                         pa.array([row] * len(part), pa.int64()), pa.array(part.astype(np.int32))],
                        ["digest", "id", "row", "start"])

    return map_text(texts, run, "digest binary, id long, row long, start int")


def _cut(n_words: int, spans: list[dict]) -> np.ndarray:
    """Which words no removed span covers."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, [s["start"] for s in spans], 1)
    np.add.at(edge, [s["start"] + s["n"] for s in spans], -1)
    return np.cumsum(edge[:-1]) == 0


def _shortened(texts: DataFrame) -> DataFrame:
    def run(batches):
        for b in batches:
            rows, removed, kept = b.column(0), [], []
            for text, spans in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                words = text.split()
                stay = _cut(len(words), spans or [])
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(stay).tolist()]))
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], ["row", "n_removed", "kept"])

    return map_text(texts, run, "row long, n_removed long, kept binary")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             span: int = 50) -> DataFrame:
    """Return the id, ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256`` of every row.

    A word is removed where it lies in ``span`` consecutive words that also
    occur in a document with a smaller id; all windows are judged on the
    input, so the first document keeps every passage.  Words are runs without
    ASCII white space, unchanged.  ``kept_text`` joins the words that stay by
    one space and is null where nothing was removed; ``kept_sha256`` is its
    digest either way.  Null, empty and short texts lose nothing.  Repeats
    inside one document stay, also when the document comes in several rows
    with one id; a null id neither owns nor loses passages.  Other columns are
    not read.
    """
    spark = docs.sparkSession
    keep = scratch(spark, "passages")
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                         utf8(F.col(text_col)).alias("text"))
    found = spark.sparkContext.broadcast(repeated_anchor_map(source, span))
    scan = keep(_scan(source, span, found), "scan")
    found.unpersist()

    paths = scan.select("row", "id", F.explode("paths").alias("p")).select("row", "id", "p.*")
    contents = keep(paths.groupBy("anchor", "digest").agg(F.min("id").alias("first_id")), "contents")
    # Equal paths: every document after the first loses the whole path.
    repeats = paths.join(contents, ["anchor", "digest"])
    whole = repeats.where("id > first_id").select("row", "start", (F.col("n") + span - 1).alias("n"))
    # Branches: different paths of several documents at one anchor are compared window by window.
    branches = contents.groupBy("anchor").agg(F.count("*").alias("k"), F.min("first_id").alias("a"),
                                              F.max("first_id").alias("b")).where("k > 1 AND a < b").select("anchor")
    branching = keep(contents.join(branches, "anchor"), "branches")
    asked = paths.join(branching, ["anchor", "digest"]).where("id = first_id")
    asked = asked.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    texts = scan.where("text IS NOT NULL").select("row", "id", "text")
    windows = keep(_windows(texts.join(asked, "row").select("row", "id", "text", "spans"), span), "windows")
    owners = keep(windows.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                  .where("first_id < last_id").drop("last_id"), "owners")
    single = windows.join(owners, "digest").where("id > first_id").select("row", "start", F.lit(span).alias("n"))

    removed = whole.unionByName(single).groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    cut = _shortened(texts.select("row", "text").join(removed, "row", "left"))
    cut = cut.select("row", "n_removed", F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).alias("kept_text"),
                     F.sha2("kept", 256).alias("kept_sha256"))
    done = scan.where("text IS NULL").select("id", "n_words", F.lit(0).cast("long").alias("n_removed"),
                                             F.lit(None).cast("string").alias("kept_text"), F.col("sha").alias("kept_sha256"))
    open_ = scan.where("text IS NOT NULL").select("row", "id", "n_words").join(cut, "row").drop("row")
    return done.unionByName(open_).withColumnRenamed("id", id_col)
