"""Jobs over the raw sensor text lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.operators import text_features as tf
from cyclewise.plans.readings import feature_names
from cyclewise.session import new_run_dir
from cyclewise.sources import sensor_text as st
from cyclewise.sources import tables

log = logging.getLogger(__name__)


def parse_sensor_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse train and test lines; write the readings and the rows per file."""
    target = target or new_run_dir(spark, "parsed_readings")
    parsed = st.parse_sensor_lines(tables.sensor_lines(spark, folder))
    parsed.write.mode("overwrite").parquet(f"{target}/readings")
    out = spark.read.parquet(f"{target}/readings")
    st.rows_per_file(out).write.mode("overwrite").parquet(f"{target}/rows_per_file")
    return out


def read_rul_truth(spark: SparkSession, folder: str) -> DataFrame:
    """True RUL per test unit from the RUL text lines."""
    return st.read_rul_truth(tables.sensor_lines(spark, folder))


def quarantine_sensor_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write rejected lines to a quarantine table and return it read back."""
    target = target or new_run_dir(spark, "quarantined_lines")
    st.quarantine_sensor_lines(tables.sensor_lines(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("file_name", "line_no", "line", "reason")


def features_from_text_files(spark: SparkSession, folder: str, text_folder: str | None = None,
                             target: str | None = None) -> DataFrame:
    """Labelled feature rows of the engines in raw text; the table and its rows per split are written.

    The lines come from the landed table, or from the files in ``text_folder``.
    """
    lines = st.read_text_files(spark, text_folder) if text_folder else tables.sensor_lines(spark, folder)
    target = target or new_run_dir(spark, "text_features")
    tf.features_from_lines(lines, feature_names(spark, folder)).write.mode("overwrite").parquet(f"{target}/features")
    out = spark.read.parquet(f"{target}/features")
    counts = out.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    counts.write.mode("overwrite").parquet(f"{target}/rows_per_split")
    for row in spark.read.parquet(f"{target}/rows_per_split").collect():
        log.warning("%d %s rows in %s", row["rows"], row["split"], target)
    return out
