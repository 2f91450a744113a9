"""Jobs over scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.operators import requests as rq
from cyclewise.operators.features import assemble_features
from cyclewise.plans.readings import current
from cyclewise.plans.sequences import DEFAULT_MODEL, load_model
from cyclewise.sources import tables


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Defaults and the first error, if any, of every scoring request."""
    return rq.validate_requests(tables.requests(spark, folder)).select(
        "request_id", "unit_number", "sequence_length", "n_steps", "error"
    )


def score_requests(spark: SparkSession, folder: str, model_version: str | None = None, store: str | None = None) -> DataFrame:
    """One response or error per scoring request."""
    model = load_model(spark, folder, model_version, store)
    return rq.score_requests(tables.requests(spark, folder), model).select(*rq.RESPONSE_COLUMNS)


def request_drift(spark: SparkSession, folder: str, model_version: str = DEFAULT_MODEL) -> DataFrame:
    """Per model input, how its distribution in scoring requests differs from the training readings'."""
    registered = tables.registry(spark, folder).where(F.col("model_version") == model_version)
    names = registered.select("feature_names").first()["feature_names"]
    training = assemble_features(current(spark, folder, "train"), names=names)
    return rq.input_drift(training, tables.requests(spark, folder), names)
