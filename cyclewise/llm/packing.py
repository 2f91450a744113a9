"""Best-fit packing of documents into sequences of fixed length.

A bin is one training sequence. It takes no two documents of one source and
none of one duplicate cluster, so that a sequence neither dwells on a source
nor repeats a text. Documents are placed from the largest down. Bins are kept
by the room they have left, each with bitmaps of its sources and clusters; the
search starts at the tightest bin that has the room and goes on to the next
larger until one is compatible. If none is, a new bin opens.

Documents are dealt into groups by a hash of their keys, and each group is
packed on its own, so hot sources and clusters spread over all of them.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents packed together, on average; bounds a task and costs a few part-filled bins each.
GROUP = 4000


class _Bitmaps:
    """A bit for every value that more than one document of the group has."""

    def __init__(self, values: list):
        counts = pd.Series(values, dtype=object).value_counts()
        self.bits = {v: 1 << i for i, v in enumerate(counts.index[counts > 1])}

    def __call__(self, value) -> int:
        return self.bits.get(value, 0)


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each document, counted from 0.

    Sizes are at most ``capacity``. Missing sources and clusters are in
    conflict with nothing. Give the documents in descending order of size.
    """
    source_of, cluster_of = _Bitmaps(sources), _Bitmaps(clusters)
    # Bins with equal bitmaps of sources are searched as one list: either all of them conflict or none.
    rooms: dict[int, list[tuple[int, int]]] = {}
    held: list[int] = []  # bitmap of clusters per bin
    out = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit, cluster_bit = source_of(source), cluster_of(cluster)
        best = None
        for having, bins in rooms.items():
            if having & source_bit:
                continue
            at = bisect_left(bins, (size, -1))
            while at < len(bins) and (best is None or bins[at] < best[0]):
                if not held[bins[at][1]] & cluster_bit:
                    best = (bins[at], having)
                    break
                at += 1
        if best is None:
            room, chosen, having = capacity, len(held), 0
            held.append(0)
        else:
            (room, chosen), having = best
            bins = rooms[having]
            del bins[bisect_left(bins, (room, chosen))]
            if not bins:
                del rooms[having]
        held[chosen] |= cluster_bit
        if room > size:
            insort(rooms.setdefault(having | source_bit, []), (room - size, chosen))
        out.append(chosen)
    return out


def pack(
    df: DataFrame,
    size: Column,
    cluster: Column,
    capacity: int,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Per piece of a document: ``key``, piece, size, bin_id, bin_start.

    ``size`` is measured in the unit of ``capacity``, such as tokens. Larger
    documents are cut into pieces of ``capacity``, which fill bins of their
    own, and a rest. bin_start is where the piece starts in its bin. A null or
    zero size gives a piece of size 0 in no bin (null). Repeated rows are
    packed like other copies, and null keys among themselves.
    """
    spark = df.sparkSession
    rows = df.select(
        df[key].cast("long").alias("key"),
        df[source].cast("string").alias("source"),
        F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)).alias("total"),
        cluster.cast("long").alias("cluster"),
    )
    groups = max(1, -(-df.select(F.count(F.lit(1))).first()[0] // GROUP))
    rows = rows.withColumn("deal", F.pmod(F.xxhash64("key", "total", "cluster"), F.lit(groups)).cast("int"))
    whole = F.floor(F.col("total") / capacity).cast("int")
    rest = F.col("total") % capacity
    full = rows.where(whole > 0).select("key", F.posexplode(F.sequence(F.lit(1), whole)).alias("piece", "n"))
    # a piece that fills its bin is named by its document, other bins by their group
    full = full.select(
        "key", "piece", F.lit(capacity).cast("long").alias("size"),
        F.concat_ws("-", F.lit("full"), "key", "piece").alias("bin_id"), F.lit(0).cast("long").alias("bin_start"),
    )
    left = rows.where((rest > 0) | (whole == 0)).select("deal", "key", "source", "cluster", whole.alias("piece"), rest.alias("size"))
    schema = "key long, piece int, size long, bin_id string, bin_start long"

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "key", "source", "cluster"], ascending=[False, True, True, True], kind="stable")
        some = group[group["size"] > 0]
        clean = lambda column: [None if pd.isna(v) else v for v in some[column]]
        bins = best_fit(some["size"].tolist(), clean("source"), clean("cluster"), capacity)
        placed = some.assign(bin=bins)
        placed["bin_start"] = placed.groupby("bin")["size"].cumsum() - placed["size"]
        placed["bin_id"] = [f"{deal}-{b}" for deal, b in zip(placed["deal"], bins)]
        rest = group[group["size"] == 0].assign(bin_id=None, bin_start=None)
        names = ["key", "piece", "size", "bin_id", "bin_start"]
        both = [part[names].astype({"key": "Int64", "bin_start": "Int64", "bin_id": object}) for part in (placed, rest) if len(part)]
        return pd.concat(both)

    packed = left.groupBy("deal").applyInPandas(place, schema)
    return full.unionByName(packed).withColumnRenamed("key", key)
