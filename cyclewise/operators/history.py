"""How predictions and sensors developed over time.

Engines may hold a large share of all rows. Their rows are therefore reduced
by day before anything is put in order per engine, or only the first and last
few are kept, which Spark does before it shuffles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.columns import SENSORS
from cyclewise.operators.features import MAX_RUL
from cyclewise.operators.fleet import LABELS, valid_predictions
from cyclewise.operators.metrics import counted_predictions
from cyclewise.operators.risk import classify_risk
from cyclewise.session import checkpoint

DAY_MICROS = 86_400_000_000
TREND_CYCLES = 30
#: A trend is degrading if its change moves the sensor, within ``TREND_CYCLES``, by so many of its first deviations.
MARKED_CHANGE = 2.0


def utc_day(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def _distinct(preds: DataFrame) -> DataFrame:
    finite = F.abs("predicted_rul") < float("inf")
    return valid_predictions(preds).where(finite).dropDuplicates(["prediction_id"])


def fleet_risk_history(preds: DataFrame) -> DataFrame:
    """Engines per UTC day and risk label, each under its latest label so far.

    Each engine's last prediction of a day is graded; where its label changes
    it leaves one count and joins another, and running sums of these changes
    over the days give the counts.
    """
    dated = valid_predictions(preds).withColumn("day", utc_day("scored_at"))
    columns = [c for c in dated.columns if c not in ("unit_number", "day")]
    last = F.max_by(F.struct(*columns), F.struct("scored_at", "prediction_id"))
    daily = dated.groupBy("unit_number", "day").agg(last.alias("p")).select("unit_number", "day", "p.*")
    graded = classify_risk(daily).select("unit_number", "day", "risk_label")
    before = F.lag("risk_label").over(Window.partitionBy("unit_number").orderBy("day"))
    graded = graded.withColumn("before", before)
    moves = graded.select("day", F.explode(F.array(
        F.struct(F.col("risk_label").alias("risk_label"), F.lit(1).alias("move")),
        F.struct(F.col("before").alias("risk_label"), F.lit(-1).alias("move")),
    )).alias("m")).select("day", "m.*").where("risk_label is not null")
    changes = moves.groupBy("day", "risk_label").agg(F.sum("move").alias("change"))
    span = dated.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    grid = days.select("day", F.explode(F.array(*map(F.lit, LABELS))).alias("risk_label"))
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("risk_label").orderBy("day"))
    return grid.join(changes, ["day", "risk_label"], "left").select("day", "risk_label", running.cast("long").alias("engines"))


def prediction_stability(preds: DataFrame) -> DataFrame:
    """Per engine and model version, how much each prediction differs from the one before.

    Rows are put in order within a day; the first of a day follows the last
    of the engine's day before, taken from a table with one row per day.
    Graded predictions are checkpointed, as both steps read them and grading
    takes most of the time.
    """
    own = ["unit_number", "model_version"]
    severity = F.array_position(F.array(*map(F.lit, LABELS)), F.col("risk_label"))
    graded = classify_risk(_distinct(preds)).select(
        *own, utc_day("scored_at").alias("day"),
        F.struct("scored_at", "prediction_id", "predicted_rul", "current_cycle", severity.alias("severity")).alias("now"),
    )
    graded = checkpoint(graded)
    ends = graded.groupBy(*own, "day").agg(F.max("now").alias("end"))
    ends = ends.select(*own, "day", F.lag("end").over(Window.partitionBy(*own).orderBy("day")).alias("day_before"))
    earlier = F.lag("now").over(Window.partitionBy(*own, "day").orderBy("now"))
    pairs = graded.withColumn("earlier", earlier).join(ends, [*own, "day"])
    pairs = pairs.select(*own, "now", F.coalesce("earlier", "day_before").alias("then"))
    change = F.col("now.predicted_rul") - F.col("then.predicted_rul")
    aged = F.col("now.current_cycle") - F.col("then.current_cycle")
    return pairs.groupBy(*own).agg(
        F.count("now").alias("n_predictions"),
        F.avg(F.abs(change)).alias("mean_change"),
        F.avg(F.abs(change + aged)).alias("mean_end_shift"),
        F.count_if(F.col("now.severity") != F.col("then.severity")).alias("label_changes"),
        F.count_if(F.col("now.severity") > F.col("then.severity")).alias("label_recoveries"),
    )


def risk_label_accuracy(preds: DataFrame, truth: DataFrame, readings: DataFrame, max_rul: int = MAX_RUL) -> DataFrame:
    """Precision and recall of each model version's risk labels on test engines.

    Predicted and true remaining life are graded alike, at the default uncertainty.
    """
    usual = F.lit(None).cast("double").alias("uncertainty")
    counted = counted_predictions(preds, truth, readings, max_rul)
    lives = counted.select("model_version", "predicted_rul", F.col("target").cast("double"), usual)
    actual = classify_risk(lives, "target").select("model_version", "predicted_rul", usual, F.col("risk_label").alias("actual"))
    both = classify_risk(actual).select("model_version", "risk_label", "actual")
    hit = F.col("risk_label") == F.col("actual")
    sides = both.select("model_version", F.explode(F.array(
        F.struct("risk_label", F.lit(1).alias("predicted"), F.lit(0).alias("real"), hit.cast("int").alias("hit")),
        F.struct(F.col("actual").alias("risk_label"), F.lit(0).alias("predicted"), F.lit(1).alias("real"), F.lit(0).alias("hit")),
    )).alias("s")).select("model_version", "s.*")
    counts = sides.groupBy("model_version", "risk_label").agg(
        F.sum("predicted").alias("n_predicted"), F.sum("real").alias("n_actual"), F.sum("hit").alias("n_correct")
    )
    share = lambda of: F.try_divide(F.col("n_correct"), F.col(of))
    return counts.withColumns({"precision": share("n_predicted"), "recall": share("n_actual")})


def warning_lead_time(preds: DataFrame, readings: DataFrame) -> DataFrame:
    """Per engine run to failure, the cycles from its first and its lasting alert to its end."""
    failed = readings.where("split = 'train'").groupBy("unit_number").agg(F.max("time_cycles").alias("failure_cycle"))
    made = _distinct_valid(preds).join(failed, "unit_number").where("current_cycle <= failure_cycle")
    at = F.struct("scored_at", "prediction_id")
    graded = classify_risk(made).select(
        "unit_number", "current_cycle", at.alias("at"), F.col("risk_label").isin("CRITICAL", "HIGH").alias("alert")
    )
    alerts = F.when(F.col("alert"), F.col("at"))
    whole = graded.groupBy("unit_number").agg(
        F.count("at").alias("n_predictions"),
        F.min_by("current_cycle", alerts).alias("first_alert_cycle"),
        F.max(F.when(~F.col("alert"), F.col("at"))).alias("last_calm"),
    )
    later = graded.join(whole.select("unit_number", "last_calm"), "unit_number")
    later = later.where(F.col("last_calm").isNull() | (F.col("at") > F.col("last_calm")))
    lasting = later.groupBy("unit_number").agg(F.min_by("current_cycle", "at").alias("lasting_alert_cycle"))
    lead = lambda cycle: F.col("failure_cycle") - F.col(cycle)
    return failed.join(whole, "unit_number", "left").join(lasting, "unit_number", "left").select(
        "unit_number", "failure_cycle", F.coalesce("n_predictions", F.lit(0)).alias("n_predictions"),
        "first_alert_cycle", lead("first_alert_cycle").alias("first_lead"),
        "lasting_alert_cycle", lead("lasting_alert_cycle").alias("lasting_lead"),
    )


def _distinct_valid(preds: DataFrame) -> DataFrame:
    return valid_predictions(preds).dropDuplicates(["prediction_id"])


def sensor_trend_report(current: DataFrame, cycles: int = TREND_CYCLES) -> DataFrame:
    """Per engine and sensor, its slope over the first and the last ``cycles`` readings, and the change."""
    finite = [F.when(F.abs(s) < float("inf"), F.col(s)).alias(s) for s in SENSORS]
    rows = current.select("unit_number", "time_cycles", *finite)

    def slopes(order: Column, name: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("unit_number").orderBy(order))
        ends = rows.withColumn("place", place).where(F.col("place") <= cycles)
        per_sensor = [
            F.struct(
                F.lit(s).alias("sensor"),
                F.when(F.count(s) >= 2, F.regr_slope(s, "time_cycles")).alias(name),
                F.stddev_samp(s).alias(f"{name}_spread"),
            )
            for s in SENSORS
        ]
        return ends.groupBy("unit_number").agg(F.array(*per_sensor).alias("s")).select("unit_number", F.inline("s"))

    both = slopes(F.asc("time_cycles"), "first").join(slopes(F.desc("time_cycles"), "last"), ["unit_number", "sensor"])
    change = F.col("last") - F.col("first")
    marked = (F.abs(change) * cycles > MARKED_CHANGE * F.col("first_spread")) & (F.round(change, 9) != 0)
    rounded = both.select(
        "unit_number", "sensor", F.round("first", 9).alias("first_slope"), F.round("last", 9).alias("last_slope"),
        F.coalesce(marked, F.lit(False)).alias("marked"),
    )
    change = F.round(F.col("last_slope") - F.col("first_slope"), 9)
    return rounded.select(
        "unit_number", "sensor", "first_slope", "last_slope", change.alias("slope_change"),
        F.coalesce(F.col("marked") & (change != 0), F.lit(False)).alias("degrading"),
    )
