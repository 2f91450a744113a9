"""Nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.llm import neighbours
from cyclewise.sources.tables import load


def recall(spark, rows, k=20):
    frame = spark.createDataFrame([(i, v) for i, v in rows.items()], "vec_id long, embedding array<float>")
    out = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k).collect()
    ids = np.array(sorted(rows))
    vectors = np.array([rows[i] for i in ids.tolist()], np.float32).astype(float)
    found, wanted = 0, 0
    for q in ids[ids % 20 == 0].tolist():
        scores = (vectors * vectors[np.searchsorted(ids, q)]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)).tolist() if ids[i] != q][:k]
        mine = sorted((r for r in out if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(best) + 1))
        assert [(-r["score"], r["vec_id"]) for r in mine] == sorted((-r["score"], r["vec_id"]) for r in mine)
        assert all(r["score"] == scores[np.searchsorted(ids, r["vec_id"])] for r in mine)
        found += len({r["vec_id"] for r in mine} & set(ids[best].tolist()))
        wanted += len(best)
    return found / wanted


def test_recall_on_vectors_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 700)
    draw = np.random.default_rng(10)
    vectors = draw.normal(size=(2000, 24)) * draw.uniform(0.2, 3, size=(2000, 1))
    vectors[500:900] = vectors[500]  # one very common vector
    assert recall(spark, dict(enumerate(vectors.tolist()))) >= 0.9


def test_recall_on_embeddings(spark, medium):
    rows = {r["vec_id"]: r["embedding"] for r in load(spark, medium, "embeddings").collect()}
    assert recall(spark, rows) >= 0.9


@pytest.mark.parametrize("n", [10, 30, 150])
def test_small_tables_give_all_neighbours_asked_for(spark, n):
    """``recall`` checks that every query gets 20 neighbours, or all others if there are fewer."""
    vectors = np.random.default_rng(n).normal(size=(n, 16))
    assert recall(spark, dict(enumerate(vectors.tolist()))) >= 0.9


def test_few_and_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
        (7, [0.5, 0.5]), (8, []), (20, None), (40, [-1.0, 0.0]), (None, [1.0, 1.0]), (1, [0.5, 0.5]), (60, [1.0, 2.0, 3.0]),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, 3).where("query_id = 0").orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in out] == [(1, 0.5), (1, 0.5), (7, 0.5)]
    assert neighbours.nearest(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
