"""Distributed positions, running sums and replication against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from cyclewise.operators import ordering
from cyclewise.operators.readings import replicate


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small ranges are not joined, so that positions span several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_positions_and_running_offsets_with_random_64_bit_keys(spark):
    rng = random.Random(5)
    keys = [rng.randint(-2**63, 2**63 - 1) for _ in range(300)]
    rows = [(k, rng.choice(["a", "b", "c"]), rng.randint(0, 9)) for k in keys]
    df = spark.createDataFrame(rows, "key long, grp string, w long")
    got = {r["key"]: r["position"] for r in ordering.with_position(df, "key", by="grp").collect()}
    for g in "abc":
        ordered = sorted(k for k, grp, _ in rows if grp == g)
        assert [got[k] for k in ordered] == list(range(1, len(ordered) + 1))
    off = {r["key"]: r["before"] for r in ordering.with_running_offset(df, "key", "w", "before").collect()}
    running = 0
    for k, _, w in sorted(rows):
        assert off[k] == running
        running += w


def test_rank_by_score_then_key(spark):
    rng = random.Random(9)
    rows = [(k, rng.choice([20, 50, 75, 95])) for k in rng.sample(range(1, 5000), 200)]
    df = spark.createDataFrame(rows, "engine_id long, risk_score int")
    got = {r["engine_id"]: r["rank"] for r in ordering.rank_desc_then_key(df, "risk_score", "engine_id").collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [got[k] for k, _ in expected] == list(range(1, len(rows) + 1))


def test_replicate_in_blocks(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 7), (4, 25)], "id long, times long")
    out = replicate(df, F.col("times"), block=4)
    counts = {r["id"]: r["count"] for r in out.groupBy("id").count().collect()}
    assert counts == {2: 1, 3: 7, 4: 25}


def test_no_range_holds_all_rows(spark):
    df = spark.range(5000).select((F.xxhash64("id")).alias("key"))
    rows = ordering._in_ranges(df, ("key",), F.lit(1))
    assert rows.groupBy("_range").count().agg(F.max("count")).first()[0] < 2000
    assert ordering.numbered(df.limit(0), "key").count() == 0
