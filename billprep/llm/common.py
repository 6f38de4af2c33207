"""Shared helpers of the corpus operators: scratch tables, Arrow maps, joins that survive hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billprep.session import new_run_dir

# Rows of text handed to a Python worker at once; bounds its memory when texts are long.
TEXT_ROWS_PER_BATCH = 1000


def scratch(spark: SparkSession, label: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a DataFrame below a new shared folder and reads it back.

    Written tables cut the lineage: a lost executor costs the tasks it ran,
    not the steps before.
    """
    base = new_run_dir(spark, label)

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    return keep


def map_text(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             schema: str) -> DataFrame:
    """``mapInArrow`` with batches small enough for tables of long texts."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS_PER_BATCH))
    return df.mapInArrow(fn, schema)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python workers so few rows at once in what runs inside; for rows of a megabyte or so."""
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The byte strings of one column.

    ``bytes.split()`` then cuts at the characters 0x20 and 0x09-0x0D, and
    ``bytes.lower()`` changes the letters A-Z only.
    """
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


def hash_percent(id_col: str, modulus: int) -> Column:
    """A stable split of documents: crc32 of the id as text, modulo ``modulus``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % modulus


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, share: float = 0.001) -> DataFrame:
    """Join every row to its group's row when single groups may hold much of the table.

    ``groups`` has one row per ``key`` and the number of its rows in ``size``.
    Groups above ``share`` of all rows, at most ``1 / share`` of them, are
    broadcast; the rest meet in a shuffle in which no key is large.  Both
    inputs are read twice, so pass written tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) >= max(2.0, total * share)))
    small = groups.where(F.col(size) < max(2.0, total * share))
    rest = rows.join(large.select(key), key, "left_anti")
    return rows.join(large, key).unionByName(rest.join(small, key))


def components(a: np.ndarray, b: np.ndarray, n: int, label: np.ndarray | None = None) -> np.ndarray:
    """Smallest node reachable from each of ``n`` nodes over the links ``a[i] - b[i]``."""
    label = np.arange(n) if label is None else label
    while len(a):
        la, lb = label[a], label[b]
        differ = la != lb
        if not differ.any():
            break
        a, b, la, lb = a[differ], b[differ], la[differ], lb[differ]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(label, jumped := label[label]):
            label = jumped
    return label


def text_blocks(texts: list[bytes], limit: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` bytes together, so that long texts are handled alone."""
    start = held = 0
    for i, t in enumerate(texts):
        if held and held + len(t) > limit:
            yield start, i
            start, held = i, 0
        held += len(t)
    if start < len(texts):
        yield start, len(texts)


_FACTOR = 0x9E3779B97F4A7C15


class Words:
    """The words of several texts side by side: one space-joined byte string and where each word lies."""

    def __init__(self, texts: list[bytes]) -> None:
        split = [t.split() for t in texts]
        self.counts = np.fromiter(map(len, split), np.int64, len(split))
        self.first = np.cumsum(self.counts) - self.counts
        self.plain = b" ".join([b" ".join(w) for w in split if w])
        gaps = np.flatnonzero(np.frombuffer(self.plain, np.uint8) == 32)
        n = int(self.counts.sum())
        self.starts = np.concatenate(([0], gaps + 1))[:n]
        self.ends = np.concatenate((gaps, [len(self.plain)]))[:n]

    def texts(self) -> list[bytes]:
        """Each text's words joined by one space."""
        at = zip(self.first.tolist(), (self.first + self.counts - 1).tolist())
        return [self.plain[self.starts[a]:self.ends[b]] if b >= a else b"" for a, b in at]

    def hashes(self, block: int = 100_000) -> np.ndarray:
        """A 64-bit polynomial hash of each word's bytes."""
        out = np.empty(len(self.starts), np.uint64)
        data = np.frombuffer(self.plain, np.uint8)
        powers, inverse = np.ones(1, np.uint64), np.ones(1, np.uint64)
        for a in range(0, len(out), block):
            s, e = self.starts[a:a + block], self.ends[a:a + block]
            length = int(e[-1] - s[0])
            if len(powers) <= length:
                powers, inverse = (np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(length, f, np.uint64))))
                                   for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
                (data[s[0]:e[-1]].astype(np.uint64) + np.uint64(1)) * powers[:length], dtype=np.uint64)))
            out[a:a + block] = mixed((sums[e - s[0]] - sums[s - s[0]]) * inverse[s - s[0]])
        return out


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def bit_map(bits: DataFrame, size: int) -> np.ndarray:
    """A map of ``size`` bits with those set that column ``bit`` names.

    Spark sets the bits in parts of 4 KB; the driver receives each part once,
    ``size / 8`` bytes together.
    """
    parts = bits.groupBy(F.expr("bitmap_bucket_number(bit)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")).collect()
    out = np.zeros((size // 32768 + 1, 4096), np.uint8)
    for part, data in parts:
        out[part] = np.frombuffer(data, np.uint8)
    return out


def bits_set(found: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Which of the bits are set; part 0 holds bit 0 alone, part 1 the bits 1 to 32768, and so on."""
    part, at = np.where(bit > 0, 1 + (bit - 1) // 32768, 0), np.where(bit > 0, (bit - 1) % 32768, 0)
    return (found[part, at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
