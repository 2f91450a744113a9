"""Keyed merges and streams: order independence, replays and restarts."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cyclewise.operators import merge as mg
from cyclewise.plans import curation, requests as request_jobs
from cyclewise.plans.sequences import load_model
from cyclewise.sources import tables
from cyclewise.streaming import jobs
import compare


def land_in_parts(source_file, landing, parts, order_col):
    """Cut a table into arrival-ordered files, as a landing folder receives them."""
    table = pq.read_table(source_file)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{landing}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_merge_report_counts_inserts_and_replacements(spark):
    rows = spark.createDataFrame(
        [(1, 1, 1, 1, 10), (1, 1, 1, 1, 10), (1, 1, 2, 1, 11), (2, 1, 1, 1, 10), (2, 1, 1, 2, 13), (3, 1, 1, 0, 9)],
        "batch_id long, unit_number long, time_cycles int, received_at long, reading_id long",
    ).withColumn("time_cycles", F.col("time_cycles").cast("int"))
    report = {r["batch_id"]: (r["inserted"], r["replaced"]) for r in mg.merge_report(rows, "batch_id").collect()}
    # batch 2 repeats a version and replaces it with a later one; batch 3
    # brings an older version, which changes nothing
    assert report == {1: (2, 0), 2: (0, 1), 3: (0, 0)}


def test_request_stream_answers_each_request_once(spark, small, scratch):
    import os

    os.makedirs(f"{scratch}/landing")
    parts = land_in_parts(tables.table_path(small, "scoring_requests"), f"{scratch}", 2, "received_at")
    for p in parts:
        os.link(p, f"{scratch}/landing/{os.path.basename(p)}")
    # the first file arrives a second time under another name: re-sent requests
    os.link(parts[0], f"{scratch}/landing/resent.parquet")
    model = load_model(spark, small)
    for _ in range(2):
        jobs.score_request_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", model, max_files=1)
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == got.select("request_id").distinct().count()
    batch = request_jobs.score_requests(spark, small).dropDuplicates(["request_id"])
    assert compare.compare(got.toPandas(), batch.toPandas()) is None
    # ids are kept in files of the checkpoint, and the session's own settings are as before
    assert [f for _, _, files in os.walk(f"{scratch}/ck/state") for f in files if f.endswith((".changelog", ".zip"))]
    assert all(spark.conf.get(name, None) != value for name, value in jobs.STATE_ON_DISK.items() if "provider" in name)


def test_no_rows_are_lost_between_merges_and_compactions(spark, scratch):
    def batch(*rows):
        frame = spark.createDataFrame(list(rows), "unit_number long, time_cycles int, reading_id long")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in tables.READINGS_SCHEMA.fields if f.name not in frame.columns]
        return frame.select("*", *others)

    table = curation.curated_readings(spark, f"{scratch}/table")
    table.merge(batch((1, 1, 10)))
    table.merge(batch((2, 1, 11)))  # lands on the same day
    table.compact()
    table.merge(batch((3, 1, 5)))  # older than what was compacted
    table.compact()
    table.merge(batch((1, 1, 10)))  # a stream that starts over
    table.merge(batch((4, 1, 12)))
    table.compact()
    assert sorted(r["unit_number"] for r in table.read().collect()) == [1, 2, 3, 4]
