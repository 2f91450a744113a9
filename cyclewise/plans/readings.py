"""Jobs over the landed sensor readings: audit, current versions, features."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.columns import READING_COLUMNS, SENSORS
from cyclewise.operators import features as fe
from cyclewise.operators import history as hs
from cyclewise.operators import precedents
from cyclewise.operators import readings as rd
from cyclewise.operators import regimes
from cyclewise.session import new_run_dir
from cyclewise.sources import sinks, tables

PROCESSED_DATE = T.StructField("processed_date", T.DateType())


def current(spark: SparkSession, folder: str, split: str | None = None) -> DataFrame:
    """Current readings of the landed table, or of one split, keyed for the engine layout.

    An engine belongs to one split, so the split is chosen while scanning.
    """
    raw = tables.readings(spark, folder)
    return rd.current_readings(raw.where(F.col("split") == split) if split else raw)


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per engine cycle with the landed table's columns."""
    return rd.dedupe_readings(tables.readings(spark, folder)).select(*READING_COLUMNS)


def stamp_ingestion(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Every landed reading with one ingestion timestamp for the job."""
    return rd.stamp_ingestion(tables.readings(spark, folder), as_of)


def flag_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed reading, whether each sensor is missing."""
    return rd.flag_nulls(tables.readings(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row count of missing values per sensor over the landed readings."""
    return rd.null_profile(tables.readings(spark, folder))


def validate_readings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write flagged readings to a quarantine table and current valid ones to a
    clean table; return the quarantine table read back."""
    raw = tables.readings(spark, folder)
    target = target or new_run_dir(spark, "validated_readings")
    rd.validate_readings(raw).write.mode("overwrite").parquet(f"{target}/quarantine")
    rd.clean_readings(raw).write.mode("overwrite").parquet(f"{target}/clean")
    return spark.read.parquet(f"{target}/quarantine").select(
        "reading_id", "unit_number", "time_cycles", "received_at", "reason"
    )


def unit_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Per engine: first and last cycle, cycles observed and missing."""
    return rd.unit_lifetimes(rd.dedupe_readings(tables.readings(spark, folder)))


def distinct_units(spark: SparkSession, folder: str) -> DataFrame:
    """Engine ids in the landed readings, ascending."""
    return rd.distinct_units(tables.readings(spark, folder))


def label_rul(spark: SparkSession, folder: str, max_rul: int = fe.MAX_RUL) -> DataFrame:
    """Capped RUL of every current reading, from its engine's last cycle."""
    return fe.label_rul(current(spark, folder), max_rul)


def attach_truth(spark: SparkSession, folder: str, max_rul: int = fe.MAX_RUL) -> DataFrame:
    """Test readings labelled from true remaining life where known."""
    return fe.attach_truth(current(spark, folder, "test"), tables.truth(spark, folder), max_rul)


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling means of the first five sensors over 5, 10 and 20 rows."""
    return fe.rolling_mean(current(spark, folder))


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling sample deviations of the first five sensors, 0 where undefined."""
    return fe.rolling_std(current(spark, folder))


def rolling_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deviation over the row and 5 or 10 preceding rows, unfilled."""
    return fe.rolling_lookback(current(spark, folder))


def trend_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Change from the preceding row of the first five sensors."""
    return fe.trend_diff(current(spark, folder))


def normalize_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor scaled to 0-1 by its engine's whole-history range."""
    return fe.normalize_by_unit(current(spark, folder))


def feature_names(spark: SparkSession, folder: str, model_version: str | None = None) -> list[str]:
    """The model input order stored in the registry (one small row)."""
    reg = tables.registry(spark, folder)
    if model_version is not None:
        reg = reg.where(F.col("model_version") == model_version)
    row = reg.orderBy(F.desc("created_at")).select("feature_names").first()
    return list(row["feature_names"]) if row else list(fe.FEATURES)


def assemble_features(spark: SparkSession, folder: str, max_rul: int = fe.MAX_RUL) -> DataFrame:
    """The 59 model inputs of every current reading, in registry order, with its RUL."""
    names = feature_names(spark, folder)
    return fe.assemble_features(current(spark, folder), max_rul, names)


def feature_pipeline(spark: SparkSession, folder: str, max_rul: int = fe.MAX_RUL) -> DataFrame:
    """The 62-column feature table of both splits."""
    return fe.feature_table(current(spark, folder), max_rul)


def ingest_pipeline(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None,
                    target: str | None = None, max_rul: int = fe.MAX_RUL) -> DataFrame:
    """Audit, label and roll the current readings; write them by split and fleet.

    The table gets a processing date. Rows and missing values per sensor are
    counted for each split while writing. Returns the table read back.
    """
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc)
    target = target or new_run_dir(spark, "ingested_readings")
    splits = ("train", "test")
    table = fe.ingest_table(current(spark, folder), as_of, max_rul).where(F.col("split").isin(*splits))
    counted = {"rows": F.lit(True)} | {f"{s}_nulls": rd.is_missing(s) for s in SENSORS}
    audit = [
        F.count_if((F.col("split") == split) & condition).alias(f"{split}_{name}")
        for split in splits for name, condition in counted.items()
    ]
    observed = sinks.write_table(table, f"{target}/readings", as_of.date(), ["split", "fleet"], audit)
    profiles = [{"split": split} | {name: observed[f"{split}_{name}"] for name in counted} for split in splits]
    spark.createDataFrame(profiles).write.mode("overwrite").json(f"{target}/_audit")
    schema = T.StructType([*table.schema.fields, PROCESSED_DATE])
    return spark.read.schema(schema).parquet(f"{target}/readings").select(*table.columns, "processed_date")


def write_processed_table(spark: SparkSession, folder: str, as_of: _dt.date | None = None,
                          target: str | None = None, partition_by: str | None = "fleet") -> DataFrame:
    """Write the readings with a processing date, replacing earlier output."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).date()
    target = target or new_run_dir(spark, "processed_readings")
    sinks.write_table(tables.readings(spark, folder), target, as_of, partition_by)
    # with the schema given, a partition value such as 01 stays text
    schema = T.StructType([*tables.READINGS_SCHEMA.fields, PROCESSED_DATE])
    return spark.read.schema(schema).parquet(target).select(*READING_COLUMNS, "processed_date")


def sensor_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which sensors of which engines changed their trend since the engine's first cycles."""
    return hs.sensor_trend_report(dedupe_readings(spark, folder))


def normalize_by_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings with their operating regime and sensors freed from its effect."""
    return regimes.normalize_by_regime(rd.dedupe_readings(tables.readings(spark, folder)))


def nearest_failures(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each running engine, the failed ones that once looked most like it, and how long those still ran."""
    scored = regimes.normalize_by_regime(rd.dedupe_readings(tables.readings(spark, folder)), keep=("split",))
    return precedents.nearest_failures(scored, k)
