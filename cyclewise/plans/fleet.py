"""Fleet jobs over the stored RUL predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.operators import fleet as fl
from cyclewise.operators import history as hs
from cyclewise.operators import planning
from cyclewise.operators import risk as rk
from cyclewise.operators.metrics import regression_metrics as _regression_metrics
from cyclewise.session import new_run_dir
from cyclewise.sources import tables


def fleet_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the current fleet snapshot table and return it read back.

    Reports read this table: it has one row per engine, and filters on its
    labels reach the Parquet scan instead of re-grading predictions.
    """
    target = target or new_run_dir(spark, "fleet_snapshot")
    fl.fleet_snapshot(tables.predictions(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*fl.SNAPSHOT_COLUMNS)


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet snapshot table, written and read back."""
    return fleet_snapshot(spark, folder)


def classify_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy risk and action scores, labels and advice for every stored prediction."""
    return rk.classify_risk(tables.predictions(spark, folder)).select(*rk.CLASSIFIED_COLUMNS)


def classify_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Crisp-band labels for every stored prediction, ignoring uncertainty."""
    return rk.classify_threshold(tables.predictions(spark, folder)).select(*rk.CLASSIFIED_COLUMNS)


def fuzzy_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """The six membership degrees of every stored prediction."""
    return rk.fuzzy_memberships(tables.predictions(spark, folder))


def fuzzy_rule_strengths(spark: SparkSession, folder: str) -> DataFrame:
    """Risk and action term activations of every stored prediction."""
    return rk.fuzzy_rule_strengths(tables.predictions(spark, folder))


def risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Display rank (higher is worse) of every graded prediction."""
    graded = rk.classify_risk(tables.predictions(spark, folder))
    return rk.with_risk_score(graded).select("prediction_id", "risk_label", "risk_score")


def fleet_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Engines monitored, critical engines, mean predicted RUL, high-or-critical engines."""
    return fl.fleet_kpis(snapshot(spark, folder))


def action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot engines per maintenance action, most frequent first."""
    return fl.action_counts(snapshot(spark, folder))


def rul_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot engines per risk label and equal-width RUL bin."""
    return fl.rul_histogram(snapshot(spark, folder))


def risk_worklist(spark: SparkSession, folder: str, levels=tuple(fl.LABELS), k: int | None = None) -> DataFrame:
    """Snapshot engines in the chosen labels, worst first, optionally the top k."""
    return fl.risk_worklist(snapshot(spark, folder), levels, k)


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines: counts by risk, critical and high engines, a recommendation."""
    return fl.daily_report(snapshot(spark, folder))


def explain_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """A plain-language explanation per snapshot engine."""
    return fl.explain_alerts(snapshot(spark, folder))


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One summary line per snapshot engine."""
    return fl.alert_digest(snapshot(spark, folder))


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot engines per risk label with their share."""
    return fl.risk_distribution(snapshot(spark, folder))


def filter_by_risk(spark: SparkSession, folder: str, levels=tuple(fl.LABELS)) -> DataFrame:
    """Snapshot engines whose risk label is in ``levels``."""
    return fl.filter_by_risk(snapshot(spark, folder), levels)


def unit_status(spark: SparkSession, folder: str, engine_id: int = 1000000) -> DataFrame:
    """One engine's snapshot row with an attention status."""
    own = tables.predictions(spark, folder).where(F.col("unit_number") == engine_id)
    return fl.unit_status(fl.fleet_snapshot(own), engine_id)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error of stored predictions against truth-based RUL, per model version."""
    return _regression_metrics(
        tables.predictions(spark, folder), tables.truth(spark, folder), tables.readings(spark, folder)
    )


def fleet_risk_history(spark: SparkSession, folder: str) -> DataFrame:
    """Engines per risk label on every day of the prediction history."""
    return hs.fleet_risk_history(tables.predictions(spark, folder))


def prediction_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How much consecutive predictions of one engine and model version disagree."""
    return hs.prediction_stability(tables.predictions(spark, folder))


def risk_label_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often each model version's risk labels are right for test engines."""
    return hs.risk_label_accuracy(
        tables.predictions(spark, folder), tables.truth(spark, folder), tables.readings(spark, folder)
    )


def warning_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """How many cycles before an engine's failure its predictions warned."""
    return hs.warning_lead_time(tables.predictions(spark, folder), tables.readings(spark, folder))


def rul_ranges(spark: SparkSession, folder: str, coverage: float = 0.9) -> DataFrame:
    """How far each engine's predicted life can be trusted, by its model's past errors."""
    preds, truth, readings = (load(spark, folder) for load in (tables.predictions, tables.truth, tables.readings))
    return planning.rul_ranges(snapshot(spark, folder), planning.error_bounds(preds, truth, readings, coverage))


def maintenance_schedule(spark: SparkSession, folder: str, capacity: int = 10, target: str | None = None) -> DataFrame:
    """Write a service day for every engine to ``target``/schedule and return it.

    ``target``/capacity tells how many engines a day would have to be served
    to reach all of them in time.
    """
    target = target or new_run_dir(spark, "maintenance")
    plan = planning.maintenance_schedule(snapshot(spark, folder), tables.readings(spark, folder), capacity)
    plan.write.mode("overwrite").parquet(f"{target}/schedule")
    plan = spark.read.parquet(f"{target}/schedule")
    planning.least_capacity(plan).write.mode("overwrite").parquet(f"{target}/capacity")
    return plan.select("engine_id", "days_left", "service_day", "in_time")
