"""Curated readings table: batch upserts of landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.columns import READING_COLUMNS
from cyclewise.operators import merge as mg
from cyclewise.operators.readings import nan_to_null
from cyclewise.columns import MEASUREMENTS
from cyclewise.session import new_run_dir
from cyclewise.sources import tables
from cyclewise.sources.keyed_table import KeyedTable


def curated_readings(spark: SparkSession, path: str) -> KeyedTable:
    """The curated readings table at ``path``."""
    return KeyedTable(spark, path, mg.READING_KEYS, mg.READING_ORDER, tables.READINGS_SCHEMA)


def landed(raw: DataFrame) -> DataFrame:
    """Landed readings with NaN measurements read as NULL."""
    return raw.select(*[nan_to_null(c) if c in MEASUREMENTS else c for c in READING_COLUMNS])


def upsert_readings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the landed readings, cut into daily batches, into the curated table.

    Writes the per-batch report of inserted and replaced keys beside the
    table and returns the curated table.
    """
    target = target or new_run_dir(spark, "curated_readings")
    table = curated_readings(spark, f"{target}/table")
    rows = landed(tables.readings(spark, folder)).withColumn("batch_id", mg.date_batch())
    existing = table.read() if table.committed() else None
    mg.merge_report(rows, "batch_id", existing=existing).write.mode("overwrite").parquet(f"{target}/report")
    table.merge(rows)
    return table.read()
