"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds one bit per position that is set in over half of the
64-bit hashes of a text's word shingles. Texts are linked when their
fingerprints differ in at most ``distance`` bits; groups are the connected
components of these links.

The index has one table per half of the fingerprint, keyed by its value
there. Fingerprints within the distance are within half of it in one of the
halves, so each looks up the few values around its own and compares what it
finds in full. Large groups of near copies crowd a few values; these are
searched by the whole fingerprint, at a cost that doesn't grow with the group.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.llm.batches import with_columns
from cyclewise.operators.components import components
from cyclewise.session import new_run_dir

SEED = 42
WIDTH = 64
SEGMENTS = 2
#: Beyond it, crowded places would need too many entries per fingerprint.
MOST_DISTANCE = 3
#: Fingerprints that may share a segment's value before they are searched as a dense group.
CROWD = 32
LOWER = bytes(range(256)).lower()
LANES = np.uint64(0x0101010101010101)
SHIFTS = np.arange(8, dtype=np.uint64)
#: Hashes whose bits are counted together, in 8-bit lanes.
LANE_MOST = 255


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, A-Z in lower case; of all words if there are fewer."""
    found = text.translate(LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    runs = zip(*(found[i:] for i in range(min(words, len(found)))))
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """Bits set in over half of ``hashes``; zero without any."""
    ones = np.zeros((8, 8), np.int64)
    for first in range(0, len(hashes), LANE_MOST * 256):
        part = hashes[first : first + LANE_MOST * 256]
        rows = np.concatenate([part, np.zeros(-len(part) % LANE_MOST, np.uint64)]).reshape(-1, LANE_MOST)
        counts = ((rows >> SHIFTS[:, None, None]) & LANES).sum(axis=2, dtype=np.uint64)
        ones += counts.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    set_bits = (2 * ones.T.ravel() > len(hashes)).astype(np.uint8)  # of each byte from the lowest, bit by bit
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, words: int = 3, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the column fingerprint, a signed long with the 64 bits; a null text counts as empty."""

    def start():
        return lambda texts: [np.array([fingerprint(shingle_hashes(t or b"", words)) for t in texts], np.uint64).view(np.int64)]

    return with_columns(df, start, [T.StructField("fingerprint", T.LongType())], text, keep, as_bytes=True)


def masks(bits: range, most: int) -> list[int]:
    """All patterns of at most ``most`` set bits out of ``bits``, as signed longs."""
    found = (sum(1 << bit for bit in chosen) for n in range(most + 1) for chosen in combinations(bits, n))
    return [m - (1 << WIDTH) if m >> (WIDTH - 1) else m for m in found]


def radii(distance: int) -> list[int]:
    """How many bits to search around in each segment to find all within ``distance`` bits.

    If every segment differed by more than its radius, the whole would differ
    by more than ``distance``. Segments with a radius below zero need no search.
    """
    each, rest = divmod(distance, SEGMENTS)
    return [each if segment <= rest else each - 1 for segment in range(SEGMENTS)]


def links(prints: DataFrame, distance: int = 2, crowd: int = CROWD) -> DataFrame:
    """Columns a and b: links that connect all distinct values of ``prints.fingerprint`` within ``distance`` bits.

    Each segment has a table of the fingerprints by their value there. Every
    fingerprint asks it for all values near its own, and what it finds is
    compared in full. Values that more than ``crowd`` fingerprints share are
    left to ``crowded_links``.
    """
    if not 0 <= distance <= MOST_DISTANCE:
        raise ValueError(f"the tables find fingerprints within {MOST_DISTANCE} bits")
    value = F.col("fingerprint")
    if distance == 0:
        return prints.select(value.alias("a"), value.alias("b")).limit(0)
    size = WIDTH // SEGMENTS
    own, near = [], []
    for segment, radius in enumerate(radii(distance)):
        if radius >= 0:
            part = F.shiftrightunsigned(value, segment * size).bitwiseAND(F.lit((1 << size) - 1))
            own.append(F.struct(F.lit(segment).alias("segment"), part.alias("at")))
            near += [F.struct(F.lit(segment).alias("segment"), part.bitwiseXOR(F.lit(m)).alias("at")) for m in masks(range(size), radius)]
    table = prints.select(value, F.inline(F.array(*own)))
    crowded = table.groupBy("segment", "at").count().where(F.col("count") > crowd).select("segment", "at")
    asked = _spread(prints).select(value.alias("a"), F.inline(F.array(*near)))
    found = asked.join(table.join(crowded, ["segment", "at"], "left_anti"), ["segment", "at"]).select("a", value.alias("b"))
    found = found.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
    # two fingerprints that no table shows to each other are both in crowded places
    return found.union(crowded_links(table.join(crowded, ["segment", "at"], "left_semi").select(value).distinct(), distance))


def _spread(prints: DataFrame) -> DataFrame:
    """Fingerprints over all tasks, as each is about to become many rows."""
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return prints.select("fingerprint").repartition(tasks, F.xxhash64("fingerprint"))


def crowded_links(prints: DataFrame, distance: int) -> DataFrame:
    """As ``links``, for dense groups: the entries of a fingerprint don't grow with its group.

    Two fingerprints within the distance meet at a value half way between
    them. Few can be that near to one value, and all that meet there are
    linked to the lowest of the nearer ones, which connects them as all their
    pairs would.
    """
    half = distance // 2
    value = F.col("fingerprint")
    ball = F.lit(masks(range(WIDTH), distance - half))
    index = _spread(prints).select(value, F.explode(ball).alias("mask"))
    index = index.select(value, value.bitwiseXOR(F.col("mask")).alias("at"), (F.bit_count("mask") <= half).alias("nearer"))
    met = index.groupBy("at").agg(F.min(F.when(F.col("nearer"), value)).alias("a"), F.collect_list(value).alias("found"))
    return met.where(F.size("found") > 1).select("a", F.explode("found").alias("b")).where("a <> b")


def near_duplicates(df: DataFrame, words: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, fingerprint (16 hexadecimal digits) and component_id.

    component_id is the smallest key of the row's group. Null and empty texts
    have the fingerprint zero and form a group like any other. Repeated rows
    stay, null keys never name a group that has others, and other columns are
    dropped.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "simhash")
    with_fingerprints(df, words, text, keep=[key]).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    # exact copies are reduced to one row per task before they meet
    marked.groupBy("fingerprint").agg(F.min(key).alias("first")).write.parquet(f"{folder}/distinct")
    groups = spark.read.parquet(f"{folder}/distinct")
    roots = components(spark, links(groups, distance)).withColumnRenamed("node", "fingerprint")
    placed = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.select("fingerprint", "root").join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
