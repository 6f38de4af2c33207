"""From raw documents to training sequences, one written stage after another.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before has kept and the folder of tables, and returns a
DataFrame; all but the last return documents with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billprep.llm.common import scratch
from billprep.llm.exact_dedup import DigestIndex
from billprep.llm.language_id import identify_languages, train_language_model
from billprep.llm.packing import pack_documents
from billprep.llm.simhash_dedup import simhash_groups
from billprep.llm.substring_dedup import remove_repeated_passages
from billprep.session import new_run_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``; those without id stay."""
    return docs.join(dropped, "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those mostly in scripts of no known language.

    No language has more letters than the one predicted, so known languages
    together have at most its share times their number.  Texts that mix several
    known languages stay.
    """
    found = identify_languages(docs, train_language_model(docs))
    known = F.col("score") * F.size(F.array_distinct("spans.lang"))
    found = scratch(spark, "languages")(found.select("doc_id", "lang_pred", known.alias("known")), "found")
    return _without(docs, found.where("lang_pred = 'und' OR known < 0.3").select("doc_id"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every text."""
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return _without(docs, index.deduplicate(docs).where(~F.col("kept")).select("doc_id"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    groups = simhash_groups(docs, shingle_words=4, max_bits=4)
    return _without(docs, groups.where("doc_id != component_id").select("doc_id"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; documents of which nothing stays go."""
    cut = scratch(spark, "cut")(remove_repeated_passages(docs, span=50).where("n_removed > 0")
                                .select("doc_id", F.col("kept_text").alias("__kept")), "texts")
    kept = F.col("__kept")
    out = docs.join(cut, "doc_id", "left").where(kept.isNull() | (kept != ""))
    columns = {"text": F.coalesce(kept, "text"), "n_chars": F.when(kept.isNull(), F.col("n_chars")).otherwise(F.length(kept))}
    return out.select(*[columns.get(c, F.col(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=False)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is written and read again."""
    keep = scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = keep(stage(spark, docs, sf_dir), f"stage-{i}")
    return docs
