"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billprep.llm.common import hash_percent
from billprep.llm.embedding_dedup import embedding_groups
from billprep.llm.exact_dedup import DigestIndex
from billprep.llm.language_id import identify_languages, train_language_model
from billprep.llm.ngram_scoring import score_texts, train_ngrams
from billprep.llm.packing import pack_documents
from billprep.llm.segmentation import decode_segmentations, sample_segmentations
from billprep.llm.simhash_dedup import simhash_groups
from billprep.llm.site_quality import fit_classifier, score_quality
from billprep.llm.substring_dedup import remove_repeated_passages
from billprep.llm.toxicity import learn_lexicon, score_toxicity
from billprep.llm.whitening import whiten_embeddings
from billprep.session import new_run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays for its text, from a new digest index."""
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return index.deduplicate(_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(_documents(spark, data_dir), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one has the same passage of 50 words."""
    return remove_repeated_passages(_documents(spark, data_dir), span=50).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_documents(spark, data_dir), tokenizer, length=2048, keep_ids=False)


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with its source as the site and the source's part in one language as the section."""
    docs = _documents(spark, data_dir)
    weights = fit_classifier(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, weights, host_col="source", path_col="lang")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs = _documents(spark, data_dir)
    held_out = hash_percent("doc_id", 3) == 1
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    docs = _documents(spark, data_dir)
    held_out = hash_percent("doc_id", 5) == 0
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return embedding_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.95)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of the ids is held out from counting."""
    docs = _documents(spark, data_dir)
    held_out = hash_percent("doc_id", 7) == 2
    model, tables = train_ngrams(docs.where(~held_out))
    return score_texts(docs, model, tables).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, and the digest of the text that each decodes to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = decode_segmentations(sample_segmentations(_documents(spark, data_dir), model, samples=2), model)
    return found.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their first four principal components, each scaled to variance 1.

    ``deviation`` is null where it exceeds the range of a long.
    """
    found = whiten_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
