"""Each stage of the corpus pipeline on small tables: what goes, what stays, and odd rows."""

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_text string, component_id int"
PASSAGE = " ".join(f"word{i}" for i in range(60))


def _docs(spark, texts, langs=None):
    rows = [(i + 1, t, (langs or {}).get(i), "s", len(t or ""), "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _texts(df):
    return {r.doc_id: r.text for r in df.collect()}


@pytest.fixture(scope="module")
def samples(corpus):
    """A long text in each language."""
    rows = corpus.where("lang IS NOT NULL AND length(text) > 1500").select("lang", "text").limit(400).collect()
    return {r.lang: r.text[:1500] for r in rows}


def test_texts_in_many_known_languages_stay(spark, corpus, samples):
    assert len(samples) == 4
    known = corpus.where("lang IS NOT NULL").select("text", "lang").limit(400).collect()
    texts = [" ".join(samples.values()), "漢字" * 300 + " the end", "123 !?", None, "", *(r.text for r in known)]
    docs = _docs(spark, texts, {i + 5: r.lang for i, r in enumerate(known)})
    left = _texts(P.known_language(spark, docs, ""))
    assert 1 in left and not {2, 3, 4, 5} & left.keys() and len(left) >= len(known) - 5


def test_copies_and_passages(spark):
    docs = _docs(spark, ["a  b c", "a b\tc", None, "", PASSAGE + " one", "two " + PASSAGE, PASSAGE, "other"])
    assert _texts(P.without_copies(spark, docs, "")).keys() == {1, 3, 5, 6, 7, 8}
    found = P.without_repeated_passages(spark, docs, "")
    assert found.schema == docs.schema
    texts = _texts(found)
    assert texts[5] == PASSAGE + " one" and texts[6] == "two" and 7 not in texts and texts[3] is None and texts[8] == "other"


@pytest.mark.parametrize("name,stage", P.STAGES)
def test_no_documents(spark, name, stage):
    assert stage(spark, _docs(spark, ["x"]).where("doc_id < 0"), "").count() == 0
