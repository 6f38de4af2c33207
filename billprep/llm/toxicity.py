"""Toxicity scores from a weighted lexicon learned from labelled documents."""

from __future__ import annotations

from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import map_text, scratch, texts_of, utf8

# Letters of other scripts that look like Latin ones, and the Latin letters.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһԛԝвкмнтαεορυχικντ", "aeopcyxijsdhqwbkmhtaeopuxikvt"))
# Digits and signs written for letters.  l, 1 and ! all read as i, in the lexicon too.
SUBSTITUTES = {"0": "o", "1": "i", "!": "i", "|": "i", "l": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s",
               "7": "t", "8": "b", "9": "g"}
STEMS = range(4, 11)
# Labelled documents that are learned from, at most.
LEARN_FROM = 40_000
# A term must occur in this share of the toxic texts, and be this much likelier there than elsewhere.
LEAST_SHARE = 0.005
LEAST_WEIGHT = 3.0

_FOLD = str.maketrans({**{chr(c): " " for c in range(128) if not chr(c).isalnum()}, **HOMOGLYPHS, **SUBSTITUTES})

def fold(text: bytes) -> str:
    """Lower case, one spelling for look-alike letters and digits, and spaces for everything else."""
    plain = text.decode("utf-8", "replace").lower()
    for run in ("$$", "!!", "||", "@@"):
        if run in plain:
            plain = plain.replace(run, "  ")
    return f" {' '.join(plain.translate(_FOLD).split())} "


def terms_of(folded: str) -> set[str]:
    """Word beginnings of 4 to 10 letters and whole words, each after a space."""
    out = set()
    for w in set(folded.split()):
        out.add(f" {w} ")
        out.update([f" {w[:k]}" for k in STEMS if k <= len(w)])
    return out


def term_counts(sample: DataFrame) -> DataFrame:
    """``term, toxic, clean``: in how many texts of either label each term occurs."""

    def run(batches):
        found = (Counter(), Counter())

        def counted():
            terms = list(found[0].keys() | found[1].keys())
            columns = [pa.array([c[t] for t in terms], pa.int64()) for c in (found[1], found[0])]
            found[0].clear(), found[1].clear()
            return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *columns], ["term", "toxic", "clean"])

        for b in batches:
            for text, toxic in zip(texts_of(b), b.column(1).to_pylist()):
                found[toxic].update(terms_of(fold(text)))
            if len(found[0]) + len(found[1]) > 1_000_000:
                yield counted()
        yield counted()

    rows = map_text(sample, run, "term string, toxic long, clean long")
    return rows.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the shortest telling terms, and of exception phrases that begin with one but are harmless.

    An exception takes back the weight of the term that it contains.
    """
    weight = {t: float(np.log((a + 0.5) / (toxic + 1)) - np.log((b + 0.5) / (clean + 1))) for t, a, b in counts}
    chosen: dict[str, float] = {}
    for term in sorted(weight, key=lambda t: (len(t), t)):
        shorter = next((term[:k] for k in range(5, len(term)) if term[:k] in chosen and chosen[term[:k]] > 0), None)
        if shorter is None and weight[term] >= LEAST_WEIGHT:
            chosen[term] = weight[term]
        elif shorter is not None and weight[term] < 0 and not any(term[:k] in chosen for k in range(len(shorter) + 1, len(term))):
            chosen[term] = -chosen[shorter]
    return chosen


class ToxicLexicon:
    """Weighted terms and the curve from weight and length to a score."""

    def __init__(self, weights: dict[str, float], curve: np.ndarray | None = None) -> None:
        self.weights, self.curve = weights, curve

    def automaton(self) -> ahocorasick.Automaton | None:
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, weight)
        found.make_automaton()
        return found


def measure(texts: list[bytes], automaton) -> np.ndarray:
    """Constant, summed weight and length of each text, the latter two on a log scale."""
    out = np.ones((len(texts), 3))
    for i, text in enumerate(texts):
        folded = fold(text)
        hits = sum(w for _, w in automaton.iter(folded)) if automaton else 0.0
        out[i, 1:] = np.log1p(max(0.0, hits)), np.log1p(folded.count(" ") - 1)
    return out


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps."""
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (y - p) - ridge * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta)), slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", learn_from: int = LEARN_FROM) -> ToxicLexicon:
    """Learn terms, exceptions and the score curve from at most ``learn_from`` labelled documents.

    The documents are chosen by a hash of their id, and equal texts count
    once.  Rows without label are ignored.  Without labels of both kinds the
    lexicon is empty.
    """
    keep = scratch(docs.sparkSession, "toxicity")
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(learn_from))
    texts = docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text"))
    sample = keep(texts.join(F.broadcast(chosen), "id").select("text", "toxic")
                  .dropDuplicates(["text"]), "sample")
    size = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return ToxicLexicon({})
    counts = keep(term_counts(sample), "terms")
    least = max(5.0, LEAST_SHARE * size[1])
    # At most 7 / LEAST_SHARE terms per word of a text pass; exceptions only matter where such a term is inside.
    telling = [tuple(r) for r in counts.where(F.col("toxic") >= least).where(
        F.log((F.col("toxic") + 0.5) / (size[1] + 1)) - F.log((F.col("clean") + 0.5) / (size[0] + 1)) >= LEAST_WEIGHT)
        .orderBy(F.desc("toxic"), "term").limit(50_000).collect()]
    stems = {t for t in choose_terms(telling, size[1], size[0])}
    inside = F.lit(False)
    for k in STEMS:
        own = [t for t in stems if len(t) == k + 1]
        if own:
            inside = inside | F.substring("term", 1, k + 1).isin(own)
    harmless = counts.where(inside & (F.col("clean") >= 3) & (F.col("clean") * (size[1] + 1) > F.col("toxic") * (size[0] + 1)))
    known = telling + [tuple(r) for r in harmless.orderBy(F.desc("clean"), "term").limit(50_000).collect()]
    lexicon = ToxicLexicon(choose_terms(known, size[1], size[0]))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches):
        automaton = shared.value.automaton()
        for b in batches:
            x = measure(texts_of(b), automaton)
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 1]), pa.array(x[:, 2]), b.column(1)], ["w", "n", "toxic"])

    points = np.array(map_text(sample, run, "w double, n double, toxic int").collect(), dtype=float)
    lexicon.curve = fit_curve(np.column_stack((np.ones(len(points)), points[:, :2])), points[:, 2])
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id and ``score`` (0 to 1) of every row, from its whole text.

    Terms are found by Aho-Corasick in the folded text; null and empty texts
    have no hits and get the score of a text without toxic terms.  Every row
    is judged alone; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches):
        automaton, curve = shared.value.automaton(), shared.value.curve
        for b in batches:
            x = measure(texts_of(b), automaton)
            score = np.zeros(len(x)) if curve is None else 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array(score)], ["id", "score"])

    source = docs.select(utf8(F.col(text_col)).alias("text"), F.col(id_col).alias("id"))
    id_type = source.schema["id"].dataType.simpleString()
    return map_text(source, run, f"id {id_type}, score double").withColumnRenamed("id", id_col)
