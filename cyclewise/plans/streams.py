"""Streaming jobs over the landed tables: each drains what has landed and
returns the table it keeps current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.operators import requests as rq
from cyclewise.plans.curation import curated_readings
from cyclewise.plans.sequences import DEFAULT_MODEL, load_model
from cyclewise.session import new_run_dir
from cyclewise.sources import tables
from cyclewise.streaming import jobs


def stream_ingest_readings(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream landed readings into the curated table; return it."""
    work = work or new_run_dir(spark, "readings_stream")
    jobs.ingest_readings(spark, tables.table_path(folder, "engine_readings"), f"{work}/table", f"{work}/checkpoint")
    return curated_readings(spark, f"{work}/table").read()


def stream_fleet_snapshot(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream predictions into the snapshot table; return it."""
    work = work or new_run_dir(spark, "snapshot_stream")
    jobs.fleet_snapshot_stream(spark, tables.table_path(folder, "rul_predictions"), f"{work}/table", f"{work}/checkpoint")
    return jobs.snapshot_table(spark, f"{work}/table").read()


def score_request_stream(spark: SparkSession, folder: str, model_version: str = DEFAULT_MODEL,
                         work: str | None = None) -> DataFrame:
    """Stream scoring requests into a response sink; return the responses."""
    work = work or new_run_dir(spark, "request_stream")
    model = load_model(spark, folder, model_version)
    jobs.score_request_stream(spark, tables.table_path(folder, "scoring_requests"), f"{work}/responses",
                              f"{work}/checkpoint", model)
    return spark.read.parquet(f"{work}/responses").select(*rq.RESPONSE_COLUMNS)
