"""Explicit schemas of the landed tables and a loader for a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cyclewise.columns import MEASUREMENTS

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("fleet", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("unit_number", T.LongType()),
        T.StructField("time_cycles", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MEASUREMENTS]
    + [T.StructField("received_at", T.TimestampType())]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("unit_number", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("current_cycle", T.IntegerType()),
        T.StructField("predicted_rul", T.DoubleType()),
        T.StructField("uncertainty", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("unit_number", T.LongType()),
        T.StructField("sequence_length", T.IntegerType()),
        T.StructField("sensor_data", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

TRUTH_SCHEMA = T.StructType(
    [T.StructField("unit_number", T.LongType()), T.StructField("true_rul", T.IntegerType())]
)

SENSOR_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("input_size", T.IntegerType()),
        T.StructField("hidden_size", T.IntegerType()),
        T.StructField("num_layers", T.IntegerType()),
        T.StructField("dropout", T.DoubleType()),
        T.StructField("sequence_length", T.IntegerType()),
        T.StructField("max_rul", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
    ]
)

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("tensor_name", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.FloatType())),
    ]
)

SCHEMAS = {
    "engine_readings": READINGS_SCHEMA,
    "rul_predictions": PREDICTIONS_SCHEMA,
    "scoring_requests": REQUESTS_SCHEMA,
    "rul_truth": TRUTH_SCHEMA,
    "sensor_lines": SENSOR_LINES_SCHEMA,
    "model_registry": REGISTRY_SCHEMA,
    "model_weights": WEIGHTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, selecting its known columns by name."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def readings(spark, folder):
    return load(spark, folder, "engine_readings")


def predictions(spark, folder):
    return load(spark, folder, "rul_predictions")


def requests(spark, folder):
    return load(spark, folder, "scoring_requests")


def truth(spark, folder):
    return load(spark, folder, "rul_truth")


def sensor_lines(spark, folder):
    return load(spark, folder, "sensor_lines")


def registry(spark, folder):
    return load(spark, folder, "model_registry")


def weights(spark, folder):
    return load(spark, folder, "model_weights")
