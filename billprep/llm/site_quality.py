"""Document quality by hierarchical empirical Bayes over sites and their sections."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import join_groups, map_text, scratch, texts_of, utf8
from billprep.llm.toxicity import fit_curve

# Labelled documents that the document classifier is fitted on, at most.
LEARN_FROM = 40_000
FEATURES = 8


def features(text: bytes) -> list[float]:
    """A constant and seven measures of form: length, variety, word length, signs, digits, lines and repeats."""
    words = text.split()
    n = len(words)
    if not n:
        return [1.0] + [0.0] * (FEATURES - 1)
    kinds = set(words)
    size = len(text)
    plain = text.translate(None, b"0123456789")
    signs = len(plain) - len(plain.translate(None, b"#$%&*+/<=>@[]^_{|}~\\"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [1.0, np.log1p(n) / 5, len(kinds) / n ** 0.9, sum(map(len, kinds)) / len(kinds) / 8, 10 * signs / size,
            10 * (size - len(plain)) / size, len(set(lines)) / len(lines), float(np.mean([a == b for a, b in zip(words, words[1:])] or [0]))]


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", learn_from: int = LEARN_FROM) -> np.ndarray:
    """Logistic weights of the features, from at most ``learn_from`` labelled documents chosen by a hash of their id."""
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y"))
              .orderBy(F.xxhash64("id"), "id").limit(learn_from))

    def run(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t) for t in texts_of(b)], pa.list_(pa.float64())), b.column(1)], ["x", "y"])

    sample = docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text")).join(F.broadcast(chosen), "id")
    points = map_text(sample.select("text", "y"), run, "x array<double>, y double").collect()
    if len({y for _, y in points}) < 2:
        return np.zeros(FEATURES)
    return fit_curve(np.array([x for x, _ in points]), np.array([y for _, y in points]))


def _prior_strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior counts for, from the spread of the groups' means (method of moments).

    The spread that chance alone gives is taken off first; without any left,
    groups say nothing of their own and the prior is very strong.
    """
    g = groups.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2), F.sum("n"), F.count("*")).first()
    if not g[1] or g[2] < 2:
        return 1e6
    noise = mean * (1 - mean)
    between = (g[0] - noise * (g[2] - 1)) / g[1]
    return float(np.clip(noise / between - 1, 1.0, 1e6)) if between > 0 else 1e6


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "host", path_col: str = "path", least: float = 0.5) -> DataFrame:
    """Return the id, ``evidence``, ``site_quality``, ``quality`` and ``kept`` of every row.

    ``evidence`` is the classifier's probability from the text alone.  Each
    site's share of good documents is drawn towards the global share, and each
    section's (host and path) towards its site's, the more so the fewer
    documents it has; a document's own evidence is left out of its section's.
    ``quality`` multiplies the odds of the text by the section's odds relative
    to the global ones, and rows at ``least`` or above are kept.  Null hosts
    and paths are one site and one section; null and empty texts have no
    evidence beyond the classifier's constant.  Rows that repeat an id are
    judged alike; other columns are not read.
    """
    keep = scratch(docs.sparkSession, "site-quality")

    def run(batches):
        for b in batches:
            x = np.array([features(t) for t in texts_of(b)]).reshape(-1, FEATURES) @ weights
            yield pa.RecordBatch.from_arrays(
                [b.column(1), b.column(2), pa.array(1 / (1 + np.exp(-np.clip(x, -12, 12))))], ["id", "section", "p"])

    section = F.to_json(F.struct(F.col(host_col).alias("h"), F.col(path_col).alias("p")))
    source = docs.select(utf8(F.col(text_col)).alias("text"), F.col(id_col).alias("id"), section.alias("section"))
    id_type = source.schema["id"].dataType.simpleString()
    rows = keep(map_text(source, run, f"id {id_type}, section string, p double"), "evidence")
    sections = keep(rows.groupBy("section").agg(F.sum("p").alias("good"), F.count("*").alias("n"))
                    .withColumn("host", F.coalesce(F.get_json_object("section", "$.h"), F.lit(""))), "sections")
    hosts = keep(sections.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), "hosts")
    good, n = hosts.agg(F.sum("good"), F.sum("n")).first()
    mean = good / n if n else 0.5
    site_prior, section_prior = _prior_strength(hosts, mean), _prior_strength(sections, mean)
    site = hosts.select("host", ((F.col("good") + site_prior * mean) / (F.col("n") + site_prior)).alias("site"))
    known = keep(sections.join(site, "host").drop("host"), "posteriors")
    share = (F.col("good") - F.col("p") + section_prior * F.col("site")) / (F.col("n") - 1 + section_prior)
    scored = join_groups(rows, known, "section", "n").withColumn("site_quality", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share)))
    odds = _logit(F.col("p")) + _logit(F.col("site_quality")) - float(np.log(mean / (1 - mean)))
    return scored.select("id", F.col("p").alias("evidence"), "site_quality", (1 / (1 + F.exp(-odds))).alias("quality")).withColumn(
        "kept", F.col("quality") >= least).withColumnRenamed("id", id_col)
