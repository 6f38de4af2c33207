"""Scoring operators: held-out accuracy and plain versions of their parts."""

import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from billprep.llm.embedding_dedup import embedding_groups
from billprep.llm.language_id import best_labels, identify_languages, train_language_model
from billprep.llm.ngram_scoring import _packed_blocks, _tokens, _unpacked, score_texts, train_ngrams
from billprep.llm.site_quality import fit_classifier, score_quality
from billprep.llm.toxicity import fold, learn_lexicon, score_toxicity


@pytest.fixture(scope="module")
def labels(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))


def test_best_labels_equal_the_best_of_all_paths():
    rng = np.random.default_rng(2)
    counts = np.array([5, 0, 1, 6, 3, 6])
    scores = rng.normal(0, 3, (counts.sum(), 3)).astype(np.float32)
    found, at = best_labels(scores, counts, 2.0), 0
    value = lambda s, path: sum(s[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
    for n in counts:
        s = scores[at:at + n]
        best = max(value(s, p) for p in itertools.product(range(3), repeat=int(n)))
        assert value(s, found[at:at + n]) == pytest.approx(best, abs=1e-3)
        at += n


def test_languages(spark, documents, odd_docs, no_docs):
    model = train_language_model(documents.where("doc_id % 5 != 0"))
    held_out = documents.where("doc_id % 5 = 0 AND lang IS NOT NULL")
    found = identify_languages(held_out, model).join(held_out.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.99
    odd = {r.doc_id: r for r in identify_languages(odd_docs, model).collect()}
    assert [odd[i].lang_pred for i in (1, 4, 7)] == ["und"] * 3 and odd[1].spans == [] and len(odd) == odd_docs.count()
    assert identify_languages(no_docs, model).count() == 0
    two = documents.where("lang = 'en' AND length(text) > 600").first().text, documents.where("lang = 'de' AND length(text) > 600").first().text
    mixed = spark.createDataFrame([(1, " ".join(two))], "doc_id long, text string")
    assert {s.lang for s in identify_languages(mixed, model).first().spans} == {"en", "de"}


def test_toxicity(documents, labels, odd_docs, no_docs):
    lexicon = learn_lexicon(documents, labels.where("doc_id % 3 != 1"))
    found = score_toxicity(documents, lexicon).join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    assert np.mean([r.score >= 0.7 for r in found if r.toxic]) > 0.85
    assert np.mean([r.score >= 0.7 for r in found if r.toxic == 0]) < 0.01
    assert all(0 <= r.score < 0.7 for r in score_toxicity(odd_docs, lexicon).collect())
    assert score_toxicity(no_docs, lexicon).count() == 0 and not learn_lexicon(no_docs, labels).weights
    assert fold(b"L0ser") == fold("lоser".encode()) == fold(b"(loser)")  # made-up insult in three spellings


def test_site_quality(documents, labels, odd_docs, no_docs):
    weights = fit_classifier(documents, labels.where("doc_id % 2 = 0"))
    found = score_quality(documents, weights, host_col="source", path_col="lang").join(
        labels.where("doc_id % 2 = 1").withColumnRenamed("quality", "good"), "doc_id").collect()
    assert np.mean([r.kept == bool(r.good) for r in found]) > 0.97
    assert score_quality(odd_docs, weights, host_col="id", path_col="text").count() == odd_docs.count()
    assert score_quality(no_docs, weights, host_col="id", path_col="text").count() == 0


def test_ngram_scores(corpus, odd_docs):
    docs = corpus.select("doc_id", "text").unionByName(odd_docs.selectExpr("doc_id + 100000", "text").toDF("doc_id", "text"))
    words = {r.doc_id: re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + ["\n"]
             for r in docs.collect()}
    counts = Counter(w for i, text in words.items() if i % 7 != 2 for w in text)
    size = sum(counts.values())
    train = docs.where("doc_id % 7 != 2")
    model, tables = train_ngrams(train, bits_per_entry=400)  # so many bits that no hit is false

    pairs = Counter(p for i, text in words.items() if i % 7 != 2 for p in zip(["\n"] + text, text))
    rounded = lambda n: 2 * 2 ** (math.floor(2 * math.log2(n / 2) + 1e-9) / 2) if n > 1 else 0
    total = 1 + sum(rounded(n) or 1 for n in counts.values())
    after = Counter()
    for (before, _), n in pairs.items():
        after[before] += rounded(n)

    def probability(before, word):
        alone = (rounded(counts[word]) or 1) / total
        if not after[before]:
            return alone
        return 0.4 * rounded(pairs[before, word]) / (rounded(after[before]) * 2 ** 0.5) + 0.6 * alone

    assert all(0.8 < sum(probability(v, w) for w in counts) <= 1 for v in list(counts)[:20])
    found = score_texts(docs, model, tables).collect()
    for r in found:
        text = words[r.doc_id]
        expected = sum(math.log10((counts[w] + 1) / (size + len(counts) + 1)) for w in text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(w in counts for w in text), size)
        assert r.base_score == pytest.approx(expected)
        assert r.score == pytest.approx(sum(math.log10(probability(*p)) for p in zip(["\n"] + text, text)))
    held_out = [r for r in found if r.doc_id % 7 == 2]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_ngram_filter_in_parts(corpus, odd_docs, no_docs):
    docs = corpus.select("doc_id", "text").limit(300).unionByName(odd_docs.select("doc_id", "text"))
    scores = []
    for broadcast_parts in (1000, 0):
        model, tables = train_ngrams(docs, part_bits=1 << 15, broadcast_parts=broadcast_parts)
        assert model.parts > 5 and (model.found is None) == (broadcast_parts == 0)
        scores.append(sorted((r.doc_id, r.n_known, round(r.score, 6)) for r in score_texts(docs, model, tables).collect()))
        assert score_texts(no_docs, model, tables).count() == 0
    assert scores[0] == scores[1] and len(scores[0]) == docs.count()
    model, tables = train_ngrams(no_docs)
    assert all(r.n_known == 0 and r.score <= 0 for r in score_texts(odd_docs, model, tables).collect())


def test_ngram_blocks_are_small():
    texts = [" ".join(f"w{i * k % 70001}" for i in range(9000)).encode() for k in range(1, 101)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(texts)], ["id", "text"])
    blocks = list(_packed_blocks([batch]))
    assert sum(map(len, texts)) > 5_000_000 and max(b.nbytes for b in blocks) < 3_000_000
    assert [i for b in blocks for i in b.column("ids")[0].as_py()] == list(range(100))
    tokens = np.concatenate([_unpacked(b.column("words")[0], b.column("places")[0]) for b in blocks])
    assert np.array_equal(tokens, _tokens(texts)[0])


def test_embedding_groups(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=8) for _ in range(300)]
    vectors += [v * 3 for v in vectors[:40]] + [v + rng.normal(0, 0.2, 8) for v in vectors[:150] for _ in range(2)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    group = np.arange(len(x))
    while (better := np.minimum(group, np.where(near, group, len(x)).min(axis=1))).tolist() != group.tolist():
        group = better
    out = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_size=30)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out.collect()}
    expected = {i: (int(near[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(x))}
    assert found == expected | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
