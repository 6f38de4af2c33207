"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billprep.llm.common import join_groups, scratch


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space made one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


class DigestIndex:
    """The digests of all texts seen so far and the id that stands for each.

    The index is a Parquet table bucketed and sorted by digest, so matching a
    new batch shuffles the batch's digests but never the index.  It outlives
    the session: opening the same folder again finds the same index.  One
    writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64) -> None:
        self.spark, self.buckets = spark, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def deduplicate(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add a batch to the index and return one row per document of the batch.

        Columns: the id, ``digest``, ``keep_id`` (the document that stays for
        this text), ``group_size`` (rows of the batch with this text) and
        ``kept``.  A text already in the index keeps its earlier document;
        otherwise the smallest id of the batch stays.  Running a batch again
        gives the same result.  Null and empty texts are equal texts.  Rows
        that repeat an id stay or go together; a null id stays only where no
        other row has the text.  Other columns are not read.
        """
        keep = scratch(self.spark, "exact-dedup")
        rows = keep(docs.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest")),
                    "digests")
        groups = keep(rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("group_size")),
                      "groups")
        unseen = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        (unseen.select("digest", F.col("first_id").alias("keep_id")).repartition(self.buckets, "digest")
         .write.insertInto(self.table))
        known = keep(groups.join(self.entries().hint("merge"), "digest").drop("first_id"), "known")
        return join_groups(rows, known, "digest", "group_size").select(
            F.col("id").alias(id_col), "digest", "keep_id", "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
