"""What to make of the fleet's predictions: how far to trust them, and when to service each engine."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.operators.features import MAX_RUL
from cyclewise.operators.metrics import counted_predictions
from cyclewise.operators.ordering import numbered
from cyclewise.session import checkpoint

DAY_MICROS = 86_400_000_000.0
#: Predicted cycles beyond which a plan doesn't look.
FARTHEST = 300


def error_bounds(preds: DataFrame, truth: DataFrame, readings: DataFrame, coverage: float = 0.9,
                 max_rul: int = MAX_RUL) -> DataFrame:
    """Per model version: n_past, its past predictions, and half_width, the error that the share ``coverage`` keeps to.

    half_width is one of the errors, not a value between two. The errors are
    put in order over all tasks, as one version may have made most of them.
    """
    if not 0 < coverage <= 1:
        raise ValueError("coverage is a share above 0 and up to 1")
    past = counted_predictions(preds, truth, readings, max_rul).where(F.abs("predicted_rul") < float("inf"))
    errors = past.select("model_version", F.abs(F.col("predicted_rul") - F.col("target")).alias("error"))
    placed = checkpoint(numbered(errors, "model_version", "error"))
    # in decimals, as 0.55 * 100 is above 55 in doubles
    needed = F.ceil(F.lit(Decimal(str(coverage))) * F.col("n_past")).cast("long")
    versions = placed.groupBy("model_version").agg(F.count(F.lit(1)).alias("n_past"), F.min("position").alias("first"))
    versions = versions.select("model_version", "n_past", (F.col("first") + needed - 1).alias("position"))
    return placed.join(versions, ["model_version", "position"]).select("model_version", "n_past", F.col("error").alias("half_width"))


def rul_ranges(snapshot: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each engine's predicted life with the range that its model's past errors suggest; none below 0."""
    rul, width = F.col("predicted_rul"), F.col("half_width")
    bounded = lambda end: F.when(width.isNotNull(), F.greatest(end, F.lit(0.0)))
    return snapshot.join(bounds, "model_version", "left").select(
        "engine_id", "model_version", "predicted_rul", F.coalesce("n_past", F.lit(0).cast("long")).alias("n_past"),
        "half_width", bounded(rul - width).alias("low"), bounded(rul + width).alias("high"),
    )


def days_per_cycle(readings: DataFrame) -> DataFrame:
    """Per engine, the mean days between its cycles, from when its first and its last cycle were first heard of."""
    at = F.unix_micros("received_at")
    ends = readings.groupBy("unit_number").agg(
        F.min(F.struct("time_cycles", at.alias("at"))).alias("first"),
        F.max(F.struct("time_cycles", (-at).alias("at"))).alias("last"),
    )
    cycles = F.col("last.time_cycles") - F.col("first.time_cycles")
    days = (-F.col("last.at") - F.col("first.at")) / F.lit(DAY_MICROS)
    return ends.select("unit_number", F.when(cycles > 0, days / cycles).alias("pace"))


def maintenance_schedule(snapshot: DataFrame, readings: DataFrame, capacity: int = 10) -> DataFrame:
    """A service day for every engine, ``capacity`` a day, those with the fewest days left first.

    An engine whose pace is unknown has no days left, so that it is not
    forgotten. The schedule keeps each engine's place in the queue.
    """
    if capacity < 1:
        raise ValueError("at least one engine a day must be served")
    paced = snapshot.join(days_per_cycle(readings), F.col("engine_id") == F.col("unit_number"), "left")
    pace = F.when(F.col("pace") > 0, F.col("pace")).otherwise(0.0)
    cycles = F.greatest(F.lit(0.0), F.least(F.lit(float(FARTHEST)), F.col("predicted_rul")))
    queue = numbered(paced.select("engine_id", (cycles * pace).alias("days_left")), "days_left", "engine_id", name="place")
    day = F.floor((F.col("place") - 1) / F.lit(capacity)).cast("long")
    return queue.select("engine_id", "days_left", day.alias("service_day"), (day < F.col("days_left")).alias("in_time"), "place")


def least_capacity(schedule: DataFrame) -> DataFrame:
    """One row: the fewest engines a day that serve all with days left in time; 0 if no engine has any.

    The engine at place p with d days left is in time if fewer than d days
    are filled before it.
    """
    needed = F.floor((F.col("place") - 1) / F.ceil("days_left")) + 1
    return schedule.where("days_left > 0").agg(F.coalesce(F.max(needed), F.lit(0)).cast("long").alias("least_capacity"))
