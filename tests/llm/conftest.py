"""Small tables with odd rows, shared by the tests of this folder."""

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, Score string, kept int, fingerprint string"
LONG = "word " * 40_000 + "end"
TEXTS = [
    None, "", " \n\t ", "one", "The quick brown fox jumps over the lazy dog, twice a day.", "a" * 50_000, LONG,
    "naïve Ünïcode — 漢字かな 😀 end  two  spaces\n", "tab\tand\x0bother\x1cmarks \x85 here ", "The quick brown fox jumps over the lazy dog, twice a day.",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, repeated rows, and columns named like results."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", None, "x", 7, "y") for i, t in enumerate(TEXTS)]
    rows += [rows[4], rows[4], (None, "no id here", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
