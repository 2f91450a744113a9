"""Scoring requests that carry their own feature history.

Each request is validated on its own: a bad one gets an error code and the
others are scored. Validation uses array functions only, so it stays in the
JVM; the network runs in Arrow tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.functions import fuzzy as Z
from cyclewise.operators import model as md
from cyclewise.sources.model_store import SequenceModel

DEFAULT_LENGTH = 30
INPUT_WIDTH = 59
CONFIDENCE = 1.0 - Z.DEFAULT_UNCERTAINTY

RESPONSE_COLUMNS = [
    "request_id", "unit_number", "predicted_rul", "risk_level", "risk_label", "action_label",
    "recommendation", "confidence", "error",
]


def validate_requests(requests: DataFrame, width: int = INPUT_WIDTH, default_length: int = DEFAULT_LENGTH) -> DataFrame:
    """Apply defaults and give each request the first error that applies.

    no_data: no history; bad_length: length below 1; too_short: fewer steps
    than the length; bad_width: a step not ``width`` wide; bad_value: a NULL
    or NaN value. Other columns of the request are kept.
    """
    data = F.col("sensor_data")
    n_steps = F.coalesce(F.size(data), F.lit(0))
    length = F.coalesce(F.col("sequence_length"), F.lit(default_length))
    bad_width = F.exists(data, lambda s: F.coalesce(F.size(s) != width, F.lit(True)))
    bad_value = F.exists(data, lambda s: F.exists(s, lambda v: v.isNull() | F.isnan(v)))
    error = (
        F.when(data.isNull() | (n_steps == 0), "no_data")
        .when(length < 1, "bad_length")
        .when(n_steps < length, "too_short")
        .when(bad_width, "bad_width")
        .when(bad_value, "bad_value")
    )
    return requests.withColumns(
        {
            "unit_number": F.coalesce(F.col("unit_number"), F.lit(0).cast("long")),
            "sequence_length": length.cast("int"),
            "n_steps": n_steps.cast("int"),
            "error": error,
        }
    )


def score_requests(requests: DataFrame, model: SequenceModel) -> DataFrame:
    """One response or error per request: tail, predict, grade at the default uncertainty."""
    checked = validate_requests(requests, int(model.config.get("input_size") or INPUT_WIDTH))
    data = F.col("sensor_data")
    k = F.col("sequence_length")
    tail = F.when(
        F.col("error").isNull(), F.slice(data, F.greatest(F.size(data) - k + 1, F.lit(1)), k)
    )
    staged = checked.select("request_id", "unit_number", "error", tail.alias("steps"))
    scored = md.predict(staged, model, "steps", keep=["request_id", "unit_number", "error"])
    graded = scored.withColumn("_g", F.when(F.col("error").isNull(), Z.grade(F.col("predicted_rul"), F.lit(None).cast("double"))))
    ok = F.col("error").isNull()
    return graded.select(
        "request_id",
        "unit_number",
        F.when(ok, F.col("predicted_rul")).alias("predicted_rul"),
        F.col("_g.risk_level").alias("risk_level"),
        F.col("_g.risk_label").alias("risk_label"),
        F.col("_g.action_label").alias("action_label"),
        Z.recommendation(F.col("_g.risk_label")).alias("recommendation"),
        F.when(ok, F.lit(CONFIDENCE)).alias("confidence"),
        "error",
    )


def input_statistics(vectors: DataFrame, names: list[str]) -> DataFrame:
    """Mean and sample deviation of each position of ``features``, one row per name; NULL values are left out."""
    columns = [F.get("features", F.lit(i)).cast("double").alias(f"v{i}") for i in range(len(names))]

    def statistics(i: int, name: str):
        v = F.col(f"v{i}")
        # equal values have no deviation, whatever rounding says
        deviation = F.when((F.count(v) > 1) & (F.min(v) == F.max(v)), 0.0).otherwise(F.stddev_samp(v))
        return F.struct(F.lit(name).alias("feature"), F.avg(v).alias("mean"), deviation.alias("std"))

    found = vectors.select(*columns).agg(F.array(*[statistics(i, n) for i, n in enumerate(names)]).alias("found"))
    return found.select(F.inline("found"))


def input_drift(training: DataFrame, requests: DataFrame, names: list[str]) -> DataFrame:
    """Per model input: mean and deviation in training and in valid requests, and the shift between the means.

    Of a request, the steps that the model reads count; a re-sent request
    counts once. The shift is in training deviations, NULL where there is none.
    """
    valid = validate_requests(requests, len(names)).where("error IS NULL")
    tail = F.slice("sensor_data", -F.col("sequence_length"), F.col("sequence_length"))
    read = valid.select("request_id", tail.alias("steps")).dropDuplicates(["request_id"])
    sent = input_statistics(read.select(F.explode("steps").alias("features")), names)
    known = input_statistics(training, names)
    both = known.select("feature", F.col("mean").alias("train_mean"), F.col("std").alias("train_std")).join(
        sent.select("feature", F.col("mean").alias("request_mean"), F.col("std").alias("request_std")), "feature"
    )
    shift = F.when(F.col("train_std") != 0, (F.col("request_mean") - F.col("train_mean")) / F.col("train_std"))
    return both.select("feature", "train_mean", "train_std", "request_mean", "request_std", shift.alias("shift"))
