"""Developments over time, on hand-worked cases and against other reports."""

import datetime as dt

from pyspark.sql import functions as F

from cyclewise.operators import history as hs
from cyclewise.plans import fleet, readings
from cyclewise.sources import tables

SCHEMA = "prediction_id long, unit_number long, scored_at timestamp, current_cycle int, predicted_rul double, uncertainty double, model_version string"


def predictions(spark, rows):
    """Rows of (id, engine, day, cycle, remaining life)."""
    at = lambda day: dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return spark.createDataFrame([(i, u, at(d), c, r, 0.1, "m") for i, u, d, c, r in rows], SCHEMA)


def test_history_carries_labels_forward(spark):
    rows = [(1, 1, 0, 10, 190.0), (2, 2, 1, 10, 3.0), (3, 1, 3, 90, 3.0), (3, 1, 3, 90, 3.0), (4, 1, 3, 91, None)]
    out = hs.fleet_risk_history(predictions(spark, rows)).where("engines > 0").collect()
    counts = {(r["day"].day, r["risk_label"]): r["engines"] for r in out}
    assert counts == {(1, "LOW"): 1, (2, "LOW"): 1, (2, "CRITICAL"): 1, (3, "LOW"): 1, (3, "CRITICAL"): 1, (4, "CRITICAL"): 2}


def test_last_day_of_history_is_the_current_distribution(spark, small):
    history = fleet.fleet_risk_history(spark, small)
    last = history.agg(F.max("day")).first()[0]
    now = {r["risk_label"]: r["engines"] for r in history.where((F.col("day") == F.lit(last)) & (F.col("engines") > 0)).collect()}
    snapshot = fleet.fleet_snapshot(spark, small).groupBy("risk_label").count().collect()
    assert now == {r["risk_label"]: r["count"] for r in snapshot}


def test_stability_pairs_predictions_across_days(spark):
    rows = [(1, 1, 0, 10, 190.0), (2, 1, 0, 20, 188.0), (3, 1, 4, 30, 3.0), (4, 1, 9, 40, 190.0), (4, 1, 9, 40, 190.0), (5, 2, 1, 5, 7.0)]
    out = {r["unit_number"]: r.asDict() for r in hs.prediction_stability(predictions(spark, rows)).collect()}
    assert out[1]["n_predictions"] == 4 and (out[1]["label_changes"], out[1]["label_recoveries"]) == (2, 1)
    assert abs(out[1]["mean_change"] - (2 + 185 + 187) / 3) < 1e-9
    assert abs(out[1]["mean_end_shift"] - (8 + 175 + 197) / 3) < 1e-9
    assert out[2] == {"unit_number": 2, "model_version": "m", "n_predictions": 1, "mean_change": None,
                      "mean_end_shift": None, "label_changes": 0, "label_recoveries": 0}


def test_stability_grades_each_prediction_once(spark, monkeypatch):
    graded, classify = spark.sparkContext.accumulator(0), hs.classify_risk

    def seen(life):
        graded.add(1)
        return life

    counted = F.udf(seen, "double").asNondeterministic()
    monkeypatch.setattr(hs, "classify_risk", lambda preds: classify(preds.withColumn("predicted_rul", counted("predicted_rul"))))
    rows = [(i, i % 3, i % 5, i, 10.0 * i) for i in range(1, 13)]
    assert sum(r["n_predictions"] for r in hs.prediction_stability(predictions(spark, rows)).collect()) == 12
    assert graded.value == 12


def test_lead_time_of_first_and_lasting_alert(spark):
    rows = [(1, 1, 0, 10, 3.0), (2, 1, 1, 20, 190.0), (3, 1, 2, 30, 3.0), (4, 1, 3, 40, 3.0), (5, 1, 4, 99, 190.0), (6, 2, 0, 5, 3.0), (7, 2, 1, 6, 190.0)]
    ends = spark.createDataFrame([(1, "train", 50), (2, "train", 9), (3, "train", 7), (4, "test", 7)], "unit_number long, split string, time_cycles int")
    out = {r[0]: tuple(r)[1:] for r in hs.warning_lead_time(predictions(spark, rows), ends).collect()}
    assert out == {1: (50, 4, 10, 40, 30, 20), 2: (9, 2, 5, 4, None, None), 3: (7, 0, None, None, None, None)}


def test_label_counts_add_up_to_the_metrics(spark, small):
    out = fleet.risk_label_accuracy(spark, small)
    sums = out.groupBy("model_version").agg(F.sum("n_predicted").alias("p"), F.sum("n_actual").alias("a"))
    rows = sums.join(fleet.regression_metrics(spark, small), "model_version").collect()
    assert rows and all(r["p"] == r["a"] == r["n"] for r in rows)
    assert all(r["n_correct"] <= min(r["n_predicted"], r["n_actual"]) for r in out.collect())


def test_labels_of_a_prediction_without_an_id_count(spark):
    preds = spark.createDataFrame([(None, 1, 10, 5.0, "a"), (1, 1, 10, 300.0, "a")],
                                  "prediction_id long, unit_number long, current_cycle int, predicted_rul double, model_version string")
    truth = spark.createDataFrame([(1, 3)], "unit_number long, true_rul int")
    cycles = spark.createDataFrame([(1, 12)], "unit_number long, time_cycles int")
    out = {r["risk_label"]: tuple(r)[2:5] for r in hs.risk_label_accuracy(preds, truth, cycles).collect()}
    assert out == {"CRITICAL": (1, 2, 1), "LOW": (1, 0, 0)}


def test_trends_of_straight_lines(spark, small):
    schema = tables.READINGS_SCHEMA
    base = {f.name: None for f in schema.fields}
    rows = [
        base | {"unit_number": 1, "time_cycles": c, "sensor_1": 2.0 * c if c <= 50 else 100.0 - 3 * c, "sensor_2": 5.0,
                "sensor_3": float("nan") if c > 1 else 1.0}
        for c in range(1, 101)
    ]
    frame = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    out = {r["sensor"]: tuple(r)[2:] for r in hs.sensor_trend_report(frame).collect()}
    assert out["sensor_1"] == (2.0, -3.0, -5.0, True)
    assert out["sensor_2"] == (0.0, 0.0, 0.0, False) and out["sensor_3"] == (None, None, None, False)
    report = readings.sensor_trend_report(spark, small)
    assert report.count() == 21 * readings.distinct_units(spark, small).count()
