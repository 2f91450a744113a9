"""The audit of sources against its SQL statement."""

import random
from pathlib import Path

import duckdb
import pytest

from cyclewise.llm import divergence

STATEMENT = Path(divergence.__file__).with_name("divergence.sql").read_text()
COLUMNS = "lang, source, part, item, value, rank"


def check(df):
    documents = df.select("text", "lang", "source").toPandas().astype(object).where(lambda d: d.notna(), None)
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR, source VARCHAR)")
    if len(documents):
        con.executemany("INSERT INTO documents VALUES (?, ?, ?)", documents.values.tolist())
    expected = con.execute(f"SELECT {COLUMNS} FROM ({STATEMENT})").fetchall()
    got = [tuple(r) for r in divergence.divergence(df).select(*COLUMNS.split(", ")).collect()]
    assert sorted(got) == sorted(expected)
    return got


@pytest.fixture(scope="module")
def mixed(spark):
    """Three languages: one with many sources, one of a single source, one without frequent terms; some nulls."""
    rng = random.Random(4)
    words = [a + b for a in ("ka", "Lo", "mi", "ré", "漢") for b in ("", "s", ",", "-x", "n't", "1")]
    rows = []
    for i in range(400):
        lang = rng.choice(["a", "a", "a", "b", None])
        source = "one" if lang == "b" else rng.choice([None, *"stuvwxyz"])
        text = rng.choice([None, "", "  "]) if i % 20 == 0 else " ".join(rng.choices(words, weights=range(1, 31), k=rng.randint(1, 30)))
        rows.append((text, lang, source, i))
    rows += [("ka-Mi." * 50_000, "a", "s", 0), ("rare", "c", "p", 1), ("words", "c", "q", 2), (None, "a", "silent", 3)]
    return spark.createDataFrame(rows, "text string, lang string, source string, Term int").repartition(6)


def test_equals_statement(mixed, odd_docs, no_docs):
    got = check(mixed)
    assert {r[2] for r in got} == {"pair", "term"}
    assert ("c", "p", "pair", "q", 0, 1) in got
    check(odd_docs)
    assert check(no_docs) == []


def test_small_tiles_and_parts_change_nothing(mixed, monkeypatch):
    monkeypatch.setattr(divergence, "TILE", 3)
    monkeypatch.setattr(divergence, "STRIPE", 2)
    monkeypatch.setattr(divergence, "AT_ONCE", 500)
    check(mixed)
