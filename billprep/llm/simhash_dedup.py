"""Near-duplicate documents by SimHash fingerprints, joined through a binary trie."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import components, join_groups, map_text, scratch, texts_of, utf8
from billprep.llm.linked_groups import linked_groups

BITS = 64
HALF = 32
# Node pairs held at once while two tries are traversed.
FRONTIER = 2_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The majority bits of the hashes of all word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    plain = b" ".join(words)
    n = len(words) - shingle_words + 1
    if n <= 1:
        return xxhash.xxh64_intdigest(plain, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:n - 1])).tolist()
    stops = (ends[shingle_words - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(plain[s:e], 42) for s, e in zip(starts, stops)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, 8192):
        block = hashes[part:part + 8192]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, fp`` for every row; ``fp`` holds the 64 bits as a signed long."""

    def run(batches):
        for b in batches:
            fps = np.fromiter((fingerprint(t, shingle_words) for t in texts_of(b)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    return map_text(docs.select(F.col(id_col).cast("long").alias("id"), utf8(F.col(text_col)).alias("text")), run,
                    "id long, fp long")


def close_pairs(x: np.ndarray, y: np.ndarray | None, max_bits: int):
    """Yield index pairs of fingerprints that differ in at most ``max_bits`` bits.

    ``x`` and ``y`` are sorted and hold no value twice; without ``y``, pairs
    within ``x``.  Both tries are walked together from the root: a node pair
    is a pair of ranges, and it is dropped as soon as its prefixes differ in
    more bits than allowed: half the budget over the first 32 bits, all of it
    below.  Pairs whose surplus lies in the first half are found in the trie
    over the swapped halves.
    """
    own = y is None
    y = x if own else y
    depth_ones = {}

    def ones(side: int, depth: int) -> np.ndarray:
        if (side, depth) not in depth_ones:
            bits = ((y if side else x) >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            depth_ones[side, depth] = np.concatenate(([0], np.cumsum(bits, dtype=np.int64)))
        return depth_ones[side, depth]

    stack = [(0, np.array([[0], [len(x)], [0], [len(y)]], np.int64))] if len(x) and len(y) else []
    while stack:
        depth, f = stack.pop()
        if f.shape[1] > FRONTIER:
            mid = f.shape[1] // 2
            stack += [(depth, f[:, :mid]), (depth, f[:, mid:])]
            continue
        size = (f[1] - f[0]) * (f[3] - f[2])
        small = size <= 16
        if small.any() or depth == BITS:
            g = f[:, small] if depth < BITS else f
            n = size[small] if depth < BITS else size
            at = np.repeat(np.arange(len(n)), n)
            k = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
            wide = (g[3] - g[2])[at]
            i, j = g[0][at] + k // wide, g[2][at] + k % wide
            near = np.bitwise_count(x[i] ^ y[j]) <= max_bits
            if own:
                near &= i < j
            yield i[near], j[near]
            f = f[:, ~small] if depth < BITS else f[:, :0]
        if not f.shape[1]:
            continue
        cx, cy = ones(0, depth), ones(1, depth)
        mx, my = f[1] - (cx[f[1]] - cx[f[0]]), f[3] - (cy[f[3]] - cy[f[2]])
        kids = [(f[0], mx, f[2], my), (f[0], mx, my, f[3]), (mx, f[1], f[2], my), (mx, f[1], my, f[3])]
        if own:  # a node paired with itself has one mixed pair of children
            kids[2] = (np.where(f[0] == f[2], f[1], mx), f[1], f[2], my)
        nxt = np.concatenate([np.stack(k) for k in kids], axis=1)
        nxt = nxt[:, (nxt[1] > nxt[0]) & (nxt[3] > nxt[2])]
        apart = np.bitwise_count((x[nxt[0]] ^ y[nxt[2]]) >> np.uint64(BITS - 1 - depth))
        allowed = max_bits // 2 if depth < HALF else max_bits
        stack.append((depth + 1, nxt[:, apart <= allowed]))


def _links_in(fps: np.ndarray, ids: np.ndarray, side: np.ndarray, own: bool,
              max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same documents as all close pairs within one trie node or between two."""
    order = np.lexsort((fps, side))
    fps, ids, side = fps[order], ids[order], side[order]
    shift = 0 if own else int(np.searchsorted(side, 1))
    x, y = (fps, None) if own else (fps[:shift], fps[shift:])
    label = np.arange(len(fps))
    for i, j in close_pairs(x, y, max_bits):
        label = components(i, j + shift, len(fps), label)
    far = label != np.arange(len(fps))
    return ids[far], ids[label[far]]


def trie_links(prints: DataFrame, max_bits: int, node_size: int = 20_000) -> DataFrame:
    """Links ``a, b`` between ids whose distinct fingerprints differ in at most ``max_bits`` bits.

    The links join the same documents as all close pairs would, but each task
    returns at most one per fingerprint it holds.  The top levels of the trie
    are walked by Spark: fingerprints are grouped by a prefix that leaves about
    ``node_size`` in a node, and a node meets itself and every node whose
    prefix differs in at most half the budget.
    """
    n = prints.count()
    prefix = min(HALF, max(4, (max(1, n) // node_size).bit_length()))
    masks = [sum(1 << b for b in c) for k in range(max_bits // 2 + 1) for c in combinations(range(prefix), k)]

    def run(key, table):
        fps = table.column("view_fp").to_numpy().view(np.uint64)
        a, b = _links_in(fps, table.column("id").to_numpy(), table.column("side").to_numpy(), key[2].as_py() == 0,
                         max_bits)
        return pa.table({"a": a, "b": b})

    swapped = F.shiftleft("fp", HALF).bitwiseOR(F.shiftrightunsigned("fp", HALF))
    views = prints.select("id", F.posexplode(F.array(F.col("fp"), swapped)).alias("view", "view_fp"))
    node = F.shiftrightunsigned("view_fp", BITS - prefix)
    pairs = views.select("id", "view", "view_fp", node.alias("node"),
                         F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
    other = F.col("node").bitwiseXOR(F.col("mask"))
    pairs = pairs.select("id", "view", "view_fp", "mask", F.least("node", other).alias("low"),
                         (F.col("node") > other).cast("int").alias("side"))
    return pairs.groupBy("view", "low", "mask").applyInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                   max_bits: int = 4) -> DataFrame:
    """Return the id, ``fp`` and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest id reachable over links.
    Texts are compared by words, ASCII letters in lower case.  Null, empty and
    blank texts have fingerprint 0 and are linked like any other; a text
    shorter than a shingle is one shingle.  Rows that repeat an id are one
    document in several rows; a null id gets its group's smallest id.  Other
    columns are not read.
    """
    keep = scratch(docs.sparkSession, "simhash")
    rows = keep(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = keep(rows.groupBy("fp").agg(F.min("id").alias("first_id"), F.count("*").alias("n")), "classes")
    named = classes.where(F.col("first_id").isNotNull()).select(F.col("first_id").alias("id"), "fp")
    links = keep(trie_links(named, max_bits).distinct(), "links")
    found = linked_groups(links, "a", "b").withColumnRenamed("node", "first_id")
    grouped = keep(classes.join(found, "first_id", "left").select(
        "fp", "n", F.coalesce("component", "first_id").alias("component_id")), "groups")
    return join_groups(rows, grouped, "fp", "n").select(F.col("id").alias(id_col), "fp", "component_id")
