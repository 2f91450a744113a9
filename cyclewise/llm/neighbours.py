"""Approximate nearest neighbours by collision counting over sorted projections.

Every vector is projected on single random directions, and the values of each
direction are kept in a sorted array. A query looks at a window around its own
value in every array. Vectors that lie in the windows of at least ``COLLIDE``
of the directions are verified by their exact inner product. While too few
do, the windows are widened, which has the effect of hashing anew with wider
buckets but needs no other index.

The vectors are dealt into blocks by a hash of their id, each indexed on its
own, and all queries search every block. So a task holds one block and one
share of the queries, whatever their number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block and queries of a share, on average.
BLOCK = 10_000
SHARE = 4_000
#: Least number of directions.
DIRECTIONS = 64
#: Share of them in which a vector must be near the query to be verified.
COLLIDE = 0.75
#: Windows widen until so many of a block's vectors are verified, besides the neighbours asked for.
VERIFY = 0.1
#: First half-width of a window, as a distance of unit vectors, and by how much it widens.
WIDTH, WIDEN = 0.3, 1.2
#: Queries whose windows are compared together.
TOGETHER = 32


class SortedProjections:
    """The index of one block.

    Vectors are scaled to the largest length ``longest`` and get one more
    coordinate that makes them unit vectors; for these, the nearest by
    distance have the largest inner product. Directions come in orthogonal sets.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, keep: int, seed: int = 5):
        self.keep = keep
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        # copies are indexed once; of each, only the ``keep`` smallest ids can be among so many neighbours
        self.vectors, copy_of = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(copy_of.ravel(), kind="stable")
        starts = np.searchsorted(copy_of.ravel()[order], np.arange(len(self.vectors) + 1))
        self.ids = [ids[order[a : min(b, a + keep)]] for a, b in zip(starts[:-1], starts[1:])]
        scaled = self.vectors / longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        size = vectors.shape[1] + 1
        random = np.random.default_rng(seed)
        sets = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-DIRECTIONS // size))]
        self.directions = np.concatenate(sets, axis=1)
        values = np.column_stack([scaled, rest]) @ self.directions
        places = np.argsort(values, axis=0, kind="stable")
        self.sorted = np.take_along_axis(values, places, axis=0).T.copy()
        self.ranks = np.empty(places.T.shape, np.uint32 if len(values) > 60_000 else np.uint16)
        np.put_along_axis(self.ranks, places.T, np.arange(len(values), dtype=self.ranks.dtype)[None], axis=1)

    def collisions(self, values: np.ndarray, width: float) -> np.ndarray:
        """For each query (a row of projected ``values``) and vector, in how many windows the vector lies."""
        counts = np.zeros((len(values), self.ranks.shape[1]), np.uint8 if len(self.ranks) < 256 else np.uint16)
        for own, ranks, at in zip(self.sorted, self.ranks, values.T):
            low = np.searchsorted(own, at - width).astype(ranks.dtype)
            size = np.searchsorted(own, at + width, side="right").astype(ranks.dtype) - low
            counts += (ranks - low[:, None]) < size[:, None]  # unsigned: ranks below the window wrap around
        return counts

    def search(self, queries: np.ndarray):
        """Yield the positions of the verified distinct vectors for each query, with its number."""
        units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        values = np.column_stack([units, np.zeros(len(units))]) @ self.directions
        n, size = self.ranks.shape[1], len(self.ranks)
        need = min(n, math.ceil(VERIFY * n) + self.keep)
        for first in range(0, len(queries), TOGETHER):
            waiting, width = np.arange(first, min(first + TOGETHER, len(queries))), WIDTH
            while len(waiting):
                near = self.collisions(values[waiting], width / math.sqrt(len(self.directions))) >= COLLIDE * size
                done = near.sum(axis=1) >= need
                for query, found in zip(waiting[done], near[done]):
                    yield int(query), np.flatnonzero(found)
                waiting, width = waiting[~done], width * WIDEN


def _valid(vector: str) -> Column:
    """Whether a vector takes part: no missing or non-finite component, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Columns query_id, rank, vec_id and score: the ``k`` vectors found with the largest inner products.

    ``queries`` selects the rows that search among all other rows. Scores are
    exact, in double precision; ties go to the smaller id. Vectors that are
    null, zero or not finite throughout, and rows without an id, take no part.
    Only vectors of equal length are compared. With fewer than ``k`` others,
    all are returned. Rows repeated with the same id count once each, but
    never as a neighbour of their own id.
    """
    rows = vectors.select(
        vectors[key].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("vector"), queries.alias("asks")
    ).where(F.col("id").isNotNull() & _valid("vector"))
    rows = rows.withColumn("size", F.size("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, asked, longest = rows.select(F.count("id"), F.count_if("asks"), F.max(length)).first()
    blocks, shares = max(1, -(-total // BLOCK)), max(1, -(-asked // SHARE))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    held = rows.select("id", "vector", "size", deal(blocks).alias("block"), numbers(shares).alias("share"))
    asking = rows.where("asks").select("id", "vector", "size", deal(shares).alias("share"), numbers(blocks).alias("block"))

    def search(candidates: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(questions):
            index = SortedProjections(candidates["id"].to_numpy(), np.stack(candidates["vector"]), longest, k + 1)
            ids, wanted = questions["id"].to_numpy(), np.stack(questions["vector"])
            for query, found in index.search(wanted):
                # row by row, so that equal vectors get equal scores
                exact = (index.vectors[found] * wanted[query]).sum(axis=1)
                if len(found) > 2 * k + 2:
                    least = np.partition(exact, -k - 1)[-k - 1]
                    found, exact = found[exact >= least], exact[exact >= least]
                scores = np.repeat(exact, [len(index.ids[i]) for i in found])
                others = np.concatenate([index.ids[i] for i in found])
                scores, others = scores[others != ids[query]], others[others != ids[query]]
                best = np.lexsort((others, -scores))[:k]
                out.append(pd.DataFrame({"query_id": ids[query], "vec_id": others[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ("size", "block", "share")
    found = held.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
