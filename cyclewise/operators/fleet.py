"""Fleet views over RUL predictions: the current snapshot and its reports.

The snapshot holds each engine's latest valid prediction, graded by the fuzzy
classifier. Reports (headline figures, worklist, histogram, daily report,
alert texts) read the snapshot, which has one row per engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.operators.ordering import rank_desc_then_key, with_position
from cyclewise.operators.risk import classify_risk, with_risk_score

LABELS = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]

SNAPSHOT_COLUMNS = [
    "engine_id", "prediction_id", "scored_at", "current_cycle", "predicted_rul", "uncertainty",
    "model_version", "risk_level", "maintenance_action", "risk_label", "action_label", "risk_score",
]


def valid_predictions(preds: DataFrame) -> DataFrame:
    """Predictions with a RUL that is neither NULL nor NaN."""
    return preds.where(F.col("predicted_rul").isNotNull() & ~F.isnan("predicted_rul"))


def latest_predictions(preds: DataFrame) -> DataFrame:
    """Each engine's latest valid prediction: greatest scored_at, then prediction_id.

    A grouped ``max_by`` aggregates partially before the shuffle, so an engine
    with very many predictions costs one row per task, not one task.
    """
    cols = ["prediction_id", "unit_number", "scored_at", "current_cycle", "predicted_rul", "uncertainty", "model_version"]
    latest = F.max_by(F.struct(*cols), F.struct("scored_at", "prediction_id"))
    return valid_predictions(preds).groupBy("unit_number").agg(latest.alias("_p")).select("_p.*")


def fleet_snapshot(preds: DataFrame) -> DataFrame:
    """One graded row per engine with its display risk score."""
    latest = latest_predictions(preds).withColumnRenamed("unit_number", "engine_id")
    graded = with_risk_score(classify_risk(latest))
    return graded.select(*SNAPSHOT_COLUMNS)


def rul_whole(rul: Column) -> Column:
    """Predicted RUL rounded half to even, as a whole number (-0 prints as 0); NULL if it is infinite."""
    return F.bround(rul, 0).try_cast("long")


def told(rul: Column) -> Column:
    """A whole RUL as text."""
    return F.coalesce(rul.cast("string"), F.lit("unknown"))


def fleet_kpis(snapshot: DataFrame) -> DataFrame:
    """Headline figures in one row; counts are 0 and the mean NULL for an empty fleet."""
    return snapshot.agg(
        F.count(F.lit(1)).alias("total_engines"),
        F.count_if(F.col("risk_label") == "CRITICAL").alias("critical_engines"),
        F.avg("predicted_rul").alias("mean_predicted_rul"),
        F.count_if(F.col("risk_label").isin("HIGH", "CRITICAL")).alias("high_or_critical_engines"),
    )


def action_counts(snapshot: DataFrame) -> DataFrame:
    """Engines per maintenance action, most frequent first.

    The ranking window runs over the grouped table, at most one row per label.
    """
    counts = snapshot.groupBy("action_label").agg(F.count(F.lit(1)).alias("engines"))
    order = Window.orderBy(F.desc("engines"), F.asc("action_label"))
    return counts.select(F.row_number().over(order).cast("int").alias("rank"), "action_label", "engines").orderBy("rank")


def risk_distribution(snapshot: DataFrame) -> DataFrame:
    """Engines per risk label and their share of the fleet.

    The share's window has no partition key, but it runs over the grouped
    table, which has at most one row per label.
    """
    counts = snapshot.groupBy("risk_label").agg(F.count(F.lit(1)).alias("engines"))
    total = F.sum("engines").over(Window.partitionBy())
    return counts.select("risk_label", "engines", (F.col("engines") / total).alias("share"))


def filter_by_risk(snapshot: DataFrame, levels=tuple(LABELS)) -> DataFrame:
    """Snapshot engines whose label is in ``levels``; none for an empty set."""
    levels = list(levels)
    cond = F.col("risk_label").isin(levels) if levels else F.lit(False)
    return snapshot.where(cond).select("engine_id", "predicted_rul", "risk_label", "action_label", "risk_score")


def risk_worklist(snapshot: DataFrame, levels=tuple(LABELS), k: int | None = None) -> DataFrame:
    """Engines in the chosen labels, worst first; the top k when k is given."""
    chosen = filter_by_risk(snapshot, levels)
    ranked = rank_desc_then_key(chosen, "risk_score", "engine_id")
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("rank", "engine_id", "predicted_rul", "risk_label", "action_label", "risk_score").orderBy("rank")


def unit_status(snapshot: DataFrame, engine_id: int = 1000000) -> DataFrame:
    """One engine's row: attention for HIGH or CRITICAL, service_soon for MEDIUM."""
    status = (
        F.when(F.col("risk_label").isin("HIGH", "CRITICAL"), "attention")
        .when(F.col("risk_label") == "MEDIUM", "service_soon")
        .otherwise("normal")
    )
    return snapshot.where(F.col("engine_id") == F.lit(engine_id)).select(
        "engine_id", "predicted_rul", "current_cycle", "risk_label", "action_label", status.alias("status")
    )


HISTOGRAM_BINS = 20


def rul_histogram(snapshot: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Engines per (risk label, equal-width RUL bin) between the fleet's min and max.

    The two bounds are one aggregate row; they come back to the driver as
    scalars and enter the plan as literals.
    """
    bounds = snapshot.agg(F.min("predicted_rul").alias("lo"), F.max("predicted_rul").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return snapshot.sparkSession.createDataFrame(
            [], "risk_label string, bin int, bin_low double, bin_high double, engines bigint"
        )
    span = hi - lo
    x = F.col("predicted_rul")
    if span == 0:
        b = F.lit(1)
    else:
        b = F.least(F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(span)) + 1, F.lit(bins))
    counts = snapshot.groupBy("risk_label", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("engines"))
    return counts.select(
        "risk_label",
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(span) / F.lit(float(bins))).alias("bin_low"),
        (F.lit(lo) + F.col("bin") * F.lit(span) / F.lit(float(bins))).alias("bin_high"),
        "engines",
    )


# Texts ---------------------------------------------------------------------

EXPLANATIONS = {
    "critical": "Engine %d may fail soon: cycles left %s. Take it out of service and repair it now.",
    "high": "Engine %d wears out fast: cycles left %s. Book a workshop slot for the coming two days.",
    "medium": "Engine %d has visible wear: cycles left %s. Inspect it when it next comes in.",
    "normal": "No concern about engine %d: cycles left %s. The usual checks are enough.",
}

REPORT_RECOMMENDATION = (
    "Prioritise the critical engines first, then schedule the high-risk engines, "
    "and keep monitoring the rest of the fleet."
)


def explain_alerts(snapshot: DataFrame) -> DataFrame:
    """An explanation per engine from one of four templates chosen by risk label."""
    label = F.col("risk_label")
    template = (
        F.when(label == "CRITICAL", "critical")
        .when(label == "HIGH", "high")
        .when(label == "MEDIUM", "medium")
        .otherwise("normal")
    )
    whole = rul_whole(F.col("predicted_rul"))
    staged = snapshot.select("engine_id", template.alias("template"), whole.alias("rul_whole"))
    text = F.lit(None).cast("string")
    for name, fmt in EXPLANATIONS.items():
        text = F.when(F.col("template") == name, F.format_string(fmt, "engine_id", told(F.col("rul_whole")))).otherwise(text)
    return staged.withColumn("explanation", text)


def alert_digest(snapshot: DataFrame) -> DataFrame:
    """One line per engine with its id, whole RUL, risk and action, in that order."""
    whole = rul_whole(F.col("predicted_rul")).alias("rul_whole")
    staged = snapshot.select("engine_id", whole, "risk_label", "action_label")
    line = F.format_string(
        "Engine %d: RUL %s cycles, risk %s, action %s", "engine_id", told(F.col("rul_whole")), "risk_label", "action_label"
    )
    return staged.withColumn("line", line)


def daily_report(snapshot: DataFrame) -> DataFrame:
    """Ordered report lines: overview counts, critical and high engines, advice."""
    spark = snapshot.sparkSession
    label = F.col("risk_label")
    counts = snapshot.agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(label == lab).alias(lab) for lab in LABELS]
    )
    heads = [("total", "Engines monitored: %d")] + [(lab, f"{lab} risk engines: %d") for lab in LABELS]
    overview = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.col(c).alias("value"),
                        F.format_string(fmt, F.col(c)).alias("line"),
                    )
                    for i, (c, fmt) in enumerate(heads)
                ]
            )
        ).alias("r")
    ).select(
        F.lit("overview").alias("section"),
        F.col("r.position").cast("int").alias("position"),
        F.lit(None).cast("long").alias("engine_id"),
        F.col("r.value").cast("long").alias("value"),
        F.col("r.line").alias("line"),
    )
    engines = snapshot.where(label.isin("CRITICAL", "HIGH")).select(
        F.lower(label).alias("section"), "engine_id", rul_whole(F.col("predicted_rul")).alias("value")
    )
    numbered = with_position(engines, "engine_id", by="section", name="position")
    detail = numbered.select(
        "section",
        F.col("position").cast("int").alias("position"),
        "engine_id",
        "value",
        F.format_string("Engine %d (%s): about %s cycles left", "engine_id", F.upper("section"), told(F.col("value"))).alias("line"),
    )
    advice = spark.createDataFrame(
        [("recommendation", 1, None, None, REPORT_RECOMMENDATION)],
        "section string, position int, engine_id bigint, value bigint, line string",
    )
    return overview.unionByName(detail).unionByName(advice)
