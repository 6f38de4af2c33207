import pytest

# Texts made up for the tests: white space of all kinds, repeats, no text at all, a long word.
ODD_TEXTS = [None, "", "  \n", "one", "one two three", "One  two\tthree", "ß É 漢字 é", "x" * 5000,
             "a b c d e f g h", "a b c d e f g h", "a b\x0bc d e f g h", "the end <|endoftext|> of it"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, blanks, repeated texts and a column that clashes with common working names."""
    rows = [(i * 3 + 1, t, "x", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n int").repartition(3)


@pytest.fixture(scope="session")
def corpus(spark):
    import os

    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
