"""Queries without a DuckDB statement: round trips and brute-force checks."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.columns import READING_COLUMNS
from cyclewise.plans import readings as reading_jobs
from cyclewise.sources import tables


def test_stamp_is_one_fixed_clock(spark, small):
    as_of = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    out = reading_jobs.stamp_ingestion(spark, small, as_of)
    raw = spark.read.parquet(f"{small}/engine_readings.parquet")
    assert out.count() == raw.count()
    stamps = out.select("ingestion_timestamp").distinct().collect()
    assert len(stamps) == 1
    default = reading_jobs.stamp_ingestion(spark, small).select("ingestion_timestamp").distinct().count()
    assert default == 1


def test_processed_table_round_trip_and_overwrite(spark, small, scratch):
    day = dt.date(2026, 3, 2)
    for _ in range(2):
        back = reading_jobs.write_processed_table(spark, small, as_of=day, target=f"{scratch}/t")
    raw = spark.read.parquet(f"{small}/engine_readings.parquet").select(*READING_COLUMNS)
    assert back.count() == raw.count()
    assert back.drop("processed_date").exceptAll(raw).count() == 0
    assert raw.exceptAll(back.drop("processed_date")).count() == 0
    assert back.select("processed_date").distinct().collect()[0][0] == day


def test_ingested_tables_agree_with_labels_and_flags(spark, small, scratch):
    out = reading_jobs.ingest_pipeline(spark, small, target=scratch)
    labels = reading_jobs.label_rul(spark, small)
    joined = out.join(labels.withColumnRenamed("RUL", "want"), ["unit_number", "time_cycles"])
    assert out.count() == labels.count() == joined.count()
    assert joined.where(F.col("RUL") != F.col("want")).count() == 0
    assert out.where(F.col("sensor_3_is_null") != F.col("sensor_3").isNull()).count() == 0
    audit = spark.read.json(f"{scratch}/_audit").collect()
    assert sum(r["rows"] for r in audit) == out.count()


def test_partition_values_keep_their_type(spark, scratch):
    from cyclewise.plans import readings as jobs

    row = {f.name: None for f in tables.READINGS_SCHEMA.fields} | {"fleet": "01", "unit_number": 1, "time_cycles": 1, "reading_id": 1}
    rows = spark.createDataFrame([tuple(row[f.name] for f in tables.READINGS_SCHEMA.fields)], tables.READINGS_SCHEMA)
    rows.write.parquet(tables.table_path(f"{scratch}/in", "engine_readings"))
    out = jobs.write_processed_table(spark, f"{scratch}/in", target=f"{scratch}/out")
    assert [r["fleet"] for r in out.collect()] == ["01"]


def test_numbers_beyond_a_double_are_missing(spark):
    from cyclewise.sources.sensor_text import decimal_value

    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("1e3",), ("nan",)], "t string")
    assert [r[0] for r in rows.select(decimal_value(F.col("t"))).collect()] == [None, None, 1000.0, None]
