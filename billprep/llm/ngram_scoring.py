"""Language-model scores from word and word-pair counts held in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import Words, map_text, mixed, rows_per_batch, scratch, text_blocks, texts_of, utf8

# Words and pairs seen less often than this are scored as never seen, however large the corpus is.
LEAST = 2
# Counts are held rounded down to a power of the square root of 2.
LEVELS_PER_DOUBLING = 2
PROBES = 3
# The filter is built and read in parts of 1 MB.  Up to so many are broadcast; beyond, texts' n-grams go to the parts.
PART_BITS = 1 << 23
BROADCAST_PARTS = 64
# Counts of words at least this frequent are sent to every worker: 2^23 words at most.  The others are joined.
WORD_SHARE = 2.0 ** -23
PAIR_WEIGHT = 0.4
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, which is no word
HELD = 4_000_000
# N-grams go to the parts from blocks of so many bytes of text, a few blocks at a time, and arrive in slices of at most
# so many n-grams: the memory of a task depends on neither the table nor its partitions.
BLOCK_BYTES = 1_000_000
BLOCKS_PER_BATCH = 8
ASKED_KEYS = 1 << 23


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an end after each text's, and the number of tokens of each text."""
    words = Words([t.lower() for t in texts])
    return np.insert(words.hashes(), words.first + words.counts, END), words.counts + 1


def _blocks(batches, limit: int = 4_000_000) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, tokens and token counts of about ``limit`` bytes of text at a time."""
    for b in batches:
        texts = texts_of(b)
        for i, j in text_blocks(texts, limit):
            yield b.column(0).slice(i, j - i), *_tokens(texts[i:j])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A key for each token together with the one before it; the first of a text follows an end.

    The upper half of a key stands for the word before, so that the pairs after one word can be summed.
    """
    before = mixed(np.concatenate(([END], tokens[:-1])).astype(np.uint64))
    low = np.uint64(0xFFFFFFFF)
    return (before & ~low) | (mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens) & low)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    at, key = pd.factorize(np.concatenate(keys))
    return key, np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)


def _counted(docs: DataFrame, items) -> DataFrame:
    """``key, n`` over all texts; each task adds up what it has read first."""

    def run(batches):
        keys, counts, held = [], [], 0

        def batch():
            key, n = _summed(keys, counts)
            keys.clear(), counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

        for b in batches:
            texts = texts_of(b)
            for i, j in text_blocks(texts):
                key, n = np.unique(items(_tokens(texts[i:j])[0]), return_counts=True)
                keys.append(key), counts.append(n)
                held += len(key)
                if held > HELD:
                    key, n = _summed(keys, counts)
                    keys[:], counts[:], held = [key], [n], len(key)
                    if held > HELD // 2:
                        yield batch()
                        held = 0
        if keys:
            yield batch()

    return map_text(docs, run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _level(count: str) -> Column:
    """How many steps a count lies above the least one held; 1 at least."""
    return (1 + F.floor(LEVELS_PER_DOUBLING * F.log2(F.col(count) / LEAST) + 1e-9)).cast("int")


def _rounded(level):
    """The smallest count of a level, of a column or an array."""
    return LEAST * 2.0 ** ((level - 1) / LEVELS_PER_DOUBLING)


def _bits(keys: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    salt = 0xA0761D6478BD642F * (level * PROBES + probe + 1) % 2 ** 64
    return (mixed(keys ^ np.uint64(salt)) & np.uint64(size - 1)).view(np.int64)


def _filter_parts(held: DataFrame, parts: int, part_bits: int) -> DataFrame:
    """``part, bits`` of the filter that holds each ``key`` at its ``level`` and all levels below."""

    def run(key, table):
        keys, level = table.column("key").to_numpy().view(np.uint64), table.column("level").to_numpy()
        found = np.zeros(part_bits, bool)
        for step in range(1, int(level.max()) + 1):
            for probe in range(PROBES):
                found[_bits(keys[level >= step], step, probe, part_bits)] = True
        return pa.table({"part": [key[0].as_py()], "bits": [np.packbits(found, bitorder="little").tobytes()]})

    part = F.pmod("key", F.lit(parts)).alias("part")
    return held.select(part, "key", "level").groupBy("part").applyInArrow(run, "part long, bits binary")


def _levels(keys: np.ndarray, part: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Levels read from the filter: they are probed upwards until one is missing."""
    level = np.zeros(len(keys), np.uint8)
    alive = np.arange(len(keys))
    step = 1
    while len(alive):
        for probe in range(PROBES):
            bit = _bits(keys[alive], step, probe, found.shape[1] * 8)
            alive = alive[(found[part[alive], bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
        level[alive] = step
        step += 1
    return level


@dataclass
class NgramModel:
    """What every worker needs to score a text; ``found`` is None if the filter is too large for that."""

    tokens: int
    distinct: int
    total: float
    words: np.ndarray
    counts: np.ndarray
    parts: int
    part_bits: int
    found: np.ndarray | None

    def exact(self, keys: np.ndarray) -> np.ndarray:
        """Counts of frequent words; 0 for others."""
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, self.counts[at], 0)

    def asked(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct filter keys, their parts, and where each word, pair and word before lies among them.

        The texts of a block end with an end, which thus stands before the first token as well.
        """
        (word, words), (pair, pairs) = pd.factorize(tokens), pd.factorize(_pairs(tokens))
        keys = np.concatenate((words, pairs, mixed(words) >> np.uint64(32)))
        at = np.concatenate((word, len(words) + pair, len(words) + len(pairs) + np.roll(word, 1)))
        return keys, keys.view(np.int64) % self.parts, at

    def log10(self, levels: np.ndarray) -> np.ndarray:
        """Smoothed log10 probability of each token, from the levels of the words, pairs and words before.

        Words that are not held count as seen once.  Pairs are rounded down and
        the sum over all pairs after a word is rounded up, so that the
        probabilities after a word add up to 1 at most, false hits of the
        filter aside.  After a word without held pairs, words count alone.
        """
        counts = np.concatenate(([0.0], _rounded(np.arange(1.0, 256.0))))
        word, pair, before = counts[levels].reshape(3, -1)
        alone = np.maximum(word, 1.0) / self.total
        follows = np.minimum(1.0, pair / np.maximum(before * 2.0 ** (1 / LEVELS_PER_DOUBLING), LEAST))
        return np.log10(np.where(before > 0, PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * alone, alone))


@dataclass
class NgramTables:
    """The full counts of words, ``key, n``, and the parts of the filter, ``part, bits``."""

    words: DataFrame
    filter: DataFrame


def train_ngrams(docs: DataFrame, text_col: str = "text", bits_per_entry: int = 10, part_bits: int = PART_BITS,
                 broadcast_parts: int = BROADCAST_PARTS) -> tuple[NgramModel, NgramTables]:
    """Count the words and word pairs of all texts and hold those seen twice or more in a filter.

    The filter grows with the number of distinct words and pairs.  It is part
    of the model, which goes to every worker, up to ``broadcast_parts`` parts
    of ``part_bits`` bits, a power of two; a larger one stays a table.
    """
    spark = docs.sparkSession
    keep = scratch(spark, "ngrams")
    texts = docs.select(utf8(F.col(text_col)).alias("text"))
    words = keep(_counted(texts, lambda tokens: tokens), "words")
    common = F.col("n") >= LEAST
    tokens, distinct, total = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
        F.coalesce(F.sum(F.when(common, _rounded(_level("n"))).otherwise(1.0)), F.lit(0.0)) + 1.0).first()
    frequent = words.where(F.col("n") >= tokens * WORD_SHARE).toArrow()
    keys, counts = frequent.column("key").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    order = np.argsort(keys)

    pairs = keep(_counted(texts, _pairs).where(common).select("key", _level("n").alias("level")), "pairs")
    before = pairs.groupBy(F.shiftrightunsigned("key", 32).alias("key")).agg(F.sum(_rounded(F.col("level"))).alias("n"))
    held = keep(words.where(common).select("key", _level("n").alias("level")).unionByName(pairs).unionByName(
        before.select("key", _level("n").alias("level"))), "held")
    entries = held.agg(F.coalesce(F.sum("level"), F.lit(0))).first()[0]
    parts = max(1, -(-entries * bits_per_entry // part_bits))
    table = keep(_filter_parts(held, parts, part_bits), "filter")
    found = None
    if parts <= broadcast_parts:
        found = np.zeros((parts, part_bits // 8), np.uint8)
        for part, bits in table.toLocalIterator():
            found[part] = np.frombuffer(bits, np.uint8)
    return NgramModel(tokens, distinct, total, keys[order], counts[order], parts, part_bits, found), NgramTables(words, table)


def _scores(model: NgramModel, ids: pa.Array, tokens: np.ndarray, counts: np.ndarray, keys: np.ndarray, at: np.ndarray,
            levels: np.ndarray) -> pa.RecordBatch:
    """One row for each text: sums over its tokens, and the words whose counts are still to be joined."""
    text = np.repeat(np.arange(len(counts)), counts)
    word = at[:len(tokens)]
    exact = model.exact(keys[:word.max() + 1])
    rare = (exact == 0)[word]
    first = np.searchsorted(text[rare], np.arange(len(counts) + 1)).astype(np.int32)
    add = lambda x: pa.array(np.bincount(text, x, len(counts)))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(counts), pa.array(np.bincount(text, ~rare, len(counts)).astype(np.int64)),
         add(np.log10(exact + 1.0)[word]), add(model.log10(levels[at])),
         pa.ListArray.from_arrays(pa.array(first), pa.array(tokens[rare].view(np.int64)))],
        ["id", "n_tokens", "known", "logs", "score", "rare"])


def _packed_blocks(batches) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: ids, token counts, distinct tokens, and each token's place among these.

    Places are stored by byte, the lowest bytes of all first, as the upper ones are mostly 0 and compress well.
    """
    for ids, tokens, counts in _blocks(batches, BLOCK_BYTES):
        places, words = pd.factorize(tokens)
        places = places.astype("<u4").view(np.uint8).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([len(tokens)]),
             pa.array([counts.tobytes()]), pa.array([words.tobytes()]), pa.array([places.tobytes()])],
            ["ids", "size", "counts", "words", "places"])


def _unpacked(words: pa.Scalar, places: pa.Scalar) -> np.ndarray:
    """The tokens of a block."""
    places = np.ascontiguousarray(np.frombuffer(places.as_buffer(), np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.frombuffer(words.as_buffer(), np.uint64)[places]


def _score_far(blocks: DataFrame, table: DataFrame, shared, fields: str) -> DataFrame:
    """Score blocks of texts with the levels of their n-grams read where the parts of the filter are.

    Blocks ask once for each distinct n-gram, so that no part is asked much more than others.  Requests to one part
    are cut into slices, each of which gets the part's bits.
    """
    parts = shared.value.parts
    slices = 1 + 3 * (blocks.agg(F.sum("size")).first()[0] or 0) // parts // ASKED_KEYS

    def ask(batches):
        for b in batches:
            for block, words, places in zip(*(b.column(c) for c in ("block", "words", "places"))):
                keys, part, _ = shared.value.asked(_unpacked(words, places))
                order = np.argsort(part, kind="stable")
                found, first = np.unique(part[order], return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), block.as_py())), pa.array(found),
                     pa.array([k.tobytes() for k in np.split(keys[order], first[1:])], pa.binary())],
                    ["block", "part", "keys"])

    def answer(asked, bits):
        out = []
        if asked.num_rows:
            found = np.frombuffer(bits.column("bits")[0].as_buffer(), np.uint8)[None] if bits.num_rows else np.zeros((1, 1), np.uint8)
            keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in asked.column("keys")]
            every = np.concatenate(keys)
            levels = _levels(every, np.zeros(len(every), np.int64), found)
            out = [x.tobytes() for x in np.split(levels, np.cumsum([len(k) for k in keys])[:-1])]
        return pa.table({"block": asked.column("block"), "part": asked.column("part"), "levels": pa.array(out, pa.binary())})

    def score(blocks, answers):
        m, scored = shared.value, []
        found = b"".join(answers.sort_by("part").column("levels").to_pylist())
        for ids, counts, words, places in zip(*(blocks.column(c) for c in ("ids", "counts", "words", "places"))):
            tokens = _unpacked(words, places)
            keys, part, at = m.asked(tokens)
            levels = np.empty(len(keys), np.uint8)
            levels[np.argsort(part, kind="stable")] = np.frombuffer(found, np.uint8)
            scored.append(_scores(m, ids.values, tokens, np.frombuffer(counts.as_buffer(), np.int64), keys, at, levels))
        return pa.Table.from_batches(scored)

    asked = blocks.select("block", "words", "places").mapInArrow(ask, "block long, part long, keys binary")
    left = asked.withColumn("slice", F.pmod(F.xxhash64("block"), F.lit(slices)))
    right = table.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    answers = left.groupBy("part", "slice").cogroup(right.groupBy("part", "slice")).applyInArrow(
        answer, "block long, part long, levels binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, fields)


def score_texts(docs: DataFrame, model: NgramModel, tables: NgramTables, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    Tokens are the words, ASCII letters in lower case, and one end; null and
    empty texts are an end alone.  ``score`` is the model's log10 probability
    of the text.  ``base_score`` uses each word's exact count c, as the sum of
    log10((c + 1) / (tokens + distinct + 1)): workers know the frequent words,
    and the others are joined to the table of counts.  Every row is judged
    alone, and rows that repeat an id get equal results; other columns are not
    read.
    """
    spark = docs.sparkSession
    keep = scratch(spark, "scores")
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        m = shared.value
        for ids, tokens, counts in _blocks(batches):
            keys, part, at = m.asked(tokens)
            yield _scores(m, ids, tokens, counts, keys, at, _levels(keys, part, m.found))

    source = docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    fields = f"id {id_type}, n_tokens long, known long, logs double, score double, rare array<bigint>"
    row = F.monotonically_increasing_id().alias("row")
    if model.found is not None:
        scored = keep(map_text(source, score, fields).select("*", row), "scored")
    else:
        blocks = map_text(source, _packed_blocks, f"ids array<{id_type}>, size long, counts binary, words binary, places binary")
        blocks = keep(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
        with rows_per_batch(spark, BLOCKS_PER_BATCH):
            scored = keep(_score_far(blocks, tables.filter, shared, fields).select("*", row), "scored")
    rare = scored.select("row", F.explode("rare").alias("key")).join(tables.words, "key")
    found = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    size = float(np.log10(model.tokens + model.distinct + 1.0))
    return scored.drop("rare").join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * size).alias("base_score"), "score")
