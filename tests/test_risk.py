"""Fuzzy grading, crisp fallback and fleet reports on worked values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.functions import fuzzy
from cyclewise.operators import fleet as fl
from cyclewise.operators import risk as rk

# (RUL, uncertainty) -> (risk score, action score, risk label), worked out
# from the triangles, rules and centroid.
WORKED = [
    (0, 0.2, 10.556, 8.444, "CRITICAL"),
    (30, 0.2, 10.556, 8.444, "CRITICAL"),
    (50, 0.2, 10.556, 8.444, "CRITICAL"),
    (60, 0.2, 31.200, 38.172, "HIGH"),
    (80, 0.2, 45.961, 54.729, "MEDIUM"),
    (83.06, 0.2, 47.449, 56.219, "MEDIUM"),
    (150, 0.2, 60.000, 67.889, "MEDIUM"),
    (190, 0.2, 75.687, 77.633, "LOW"),
    (250, 0.2, 87.333, 91.556, "LOW"),
    (300, 0.0, 90.000, 93.333, "LOW"),
    (30, 0.9, 38.194, 33.194, "HIGH"),
    (125, 0.9, 38.194, 33.194, "HIGH"),
    (250, 0.5, 60.000, 68.194, "MEDIUM"),
]


def preds(spark, rows):
    return spark.createDataFrame(
        [(i, 1, None if r is None else float(r), None if u is None else float(u)) for i, (r, u) in enumerate(rows)],
        "prediction_id long, unit_number long, predicted_rul double, uncertainty double",
    )


def test_worked_values(spark):
    out = rk.classify_risk(preds(spark, [(r, u) for r, u, *_ in WORKED])).orderBy("prediction_id").collect()
    for row, (_, _, risk, action, label) in zip(out, WORKED):
        assert row["risk_level"] == pytest.approx(risk, abs=1e-3)
        assert row["maintenance_action"] == pytest.approx(action, abs=1e-3)
        assert row["risk_label"] == label


def test_edges_of_the_inputs(spark):
    rows = [(None, 0.2), (float("nan"), None), (-5.0, 0.2), (400.0, 0.2), (80.0, float("nan")), (80.0, 7.0)]
    out = rk.classify_risk(preds(spark, rows)).orderBy("prediction_id").collect()
    assert out[0]["risk_level"] is None and out[0]["risk_label"] is None and out[0]["recommendation"] is None
    assert out[1]["risk_label"] == "CRITICAL" and out[1]["uncertainty"] == 0.2
    assert out[2]["risk_label"] == "CRITICAL" and out[2]["predicted_rul"] == -5.0
    assert out[3]["risk_label"] == "LOW"
    assert out[4]["uncertainty"] == 0.2 and out[4]["risk_level"] == pytest.approx(45.961, abs=1e-3)
    assert out[5]["uncertainty"] == 7.0


def test_memberships_and_rules(spark):
    m = rk.fuzzy_memberships(preds(spark, [(75.0, 0.25), (None, 0.5)])).orderBy("prediction_id").collect()
    assert m[0]["rul_low"] == pytest.approx(0.25) and m[0]["rul_medium"] == pytest.approx(1 / 3)
    assert m[0]["unc_low"] == pytest.approx(1 / 6) and m[0]["unc_medium"] == pytest.approx(1 / 6)
    assert m[1]["rul_low"] is None and m[1]["unc_medium"] == 1.0
    a = rk.fuzzy_rule_strengths(preds(spark, [(75.0, 0.25), (None, 0.5)])).orderBy("prediction_id").collect()
    assert a[0]["risk_critical"] == pytest.approx(1 / 6)
    assert a[0]["risk_low"] == 0.0
    assert all(v is None for k, v in a[1].asDict().items() if k != "prediction_id")


def test_threshold_bands(spark):
    rows = [(49.9, None), (50.0, None), (100.0, None), (180.0, None), (float("nan"), None), (None, None)]
    out = rk.classify_threshold(preds(spark, rows)).orderBy("prediction_id").collect()
    assert [r["risk_label"] for r in out] == ["CRITICAL", "HIGH", "MEDIUM", "LOW", "CRITICAL", None]
    assert out[3]["maintenance_action"] is None and out[3]["risk_level"] == 15.0
    assert out[5]["risk_level"] is None


def snapshot(spark, rows):
    return spark.createDataFrame(
        rows, "engine_id long, predicted_rul double, current_cycle int, risk_label string, action_label string"
    ).withColumn("risk_score", rk.Z.risk_score(F.col("risk_label")))


def test_daily_report_and_texts(spark):
    # A small made-up fleet; halves round to even.
    snap = snapshot(spark, [(1, 45.0, 180, "HIGH", "SCHEDULE_SOON"), (2, 120.0, 200, "MEDIUM", "PLAN_NEXT"),
                            (3, 2.5, 280, "CRITICAL", "IMMEDIATE"), (4, 3.5, 10, "CRITICAL", "IMMEDIATE"),
                            (5, -0.3, 10, "UNKNOWN", "MONITOR")])
    rep = {(r["section"], r["position"]): r for r in fl.daily_report(snap).collect()}
    assert [rep[("overview", i)]["value"] for i in range(1, 6)] == [5, 2, 1, 1, 0]
    assert (rep[("critical", 1)]["engine_id"], rep[("critical", 1)]["value"]) == (3, 2)
    assert (rep[("critical", 2)]["engine_id"], rep[("critical", 2)]["value"]) == (4, 4)
    assert rep[("high", 1)]["engine_id"] == 1 and ("recommendation", 1) in rep
    alerts = {r["engine_id"]: r for r in fl.explain_alerts(snap).collect()}
    assert alerts[5]["template"] == "normal" and alerts[5]["rul_whole"] == 0
    assert "3" in alerts[3]["explanation"] and "2" in alerts[3]["explanation"]
    digest = {r["engine_id"]: r["line"] for r in fl.alert_digest(snap).collect()}
    line = digest[1]
    assert line.index("1") < line.index("45") < line.index("HIGH") < line.index("SCHEDULE_SOON")


def test_empty_fleet(spark):
    snap = snapshot(spark, [])
    assert fl.fleet_kpis(snap).first().asDict() == {
        "total_engines": 0, "critical_engines": 0, "mean_predicted_rul": None, "high_or_critical_engines": 0
    }
    assert fl.rul_histogram(snap).count() == 0
    sections = [r["section"] for r in fl.daily_report(snap).collect()]
    assert sections.count("overview") == 5 and "critical" not in sections


def test_worklist_top_k_and_filters(spark):
    snap = snapshot(spark, [(i, float(i), 1, lab, "X") for i, lab in
                            enumerate(["LOW", "HIGH", "CRITICAL", "HIGH", "MEDIUM", "CRITICAL"], start=1)])
    top = fl.risk_worklist(snap, k=3).orderBy("rank").collect()
    assert [r["engine_id"] for r in top] == [3, 6, 2]
    assert fl.filter_by_risk(snap, []).count() == 0
    assert [r["engine_id"] for r in fl.risk_worklist(snap, levels=["LOW"]).collect()] == [1]


def test_reports_tell_of_infinite_predictions(spark):
    """One broken prediction must not stop the report on the others."""
    rows = [(1, float("inf"), 5, "LOW", "a"), (2, 2.5, 5, "CRITICAL", "b"), (3, float("-inf"), 5, "CRITICAL", "b")]
    snapshot = spark.createDataFrame(rows, "engine_id long, predicted_rul double, current_cycle int, risk_label string, action_label string")
    alerts = {r.engine_id: r for r in fl.explain_alerts(snapshot).collect()}
    assert [alerts[i].rul_whole for i in (1, 2, 3)] == [None, 2, None]
    assert "unknown" in alerts[1].explanation and "left 2." in alerts[2].explanation
    assert {r.line for r in fl.alert_digest(snapshot).collect() if r.rul_whole is None} == {
        "Engine 1: RUL unknown cycles, risk LOW, action a", "Engine 3: RUL unknown cycles, risk CRITICAL, action b"}
    report = fl.daily_report(snapshot).where("section = 'critical'").orderBy("position").collect()
    assert [(r.position, r.engine_id, r.value) for r in report] == [(1, 2, 2), (2, 3, None)]


def test_scores_from_few_knots_equal_those_of_all_integers(spark):
    draw = np.random.default_rng(2)
    # all terms, some of them idle, and equal neighbours
    rows = [tuple(map(float, v * (draw.random(4) < 0.7))) for v in draw.random((200, 4)).round(2)] + [(0.3, 0.3, 0.3, 0.3), (1.0, 1.0, 1.0, 1.0)]
    rows = [r for r in rows if any(r)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double")
    for terms in (fuzzy.RISK_TERMS, fuzzy.ACTION_TERMS):
        assert len(fuzzy.bends(terms, [F.col(c) for c in "abcd"])) < 25
        found = frame.select(*"abcd", fuzzy.centroid(terms, [F.col(c) for c in "abcd"]).alias("score")).collect()
        for *acts, score in found:
            triangles = list(zip(terms.values(), acts))
            clipped = [x for (a, b, c), h in triangles for x in (a + h * (b - a), c - h * (c - b))]
            x = np.sort([*range(101), *clipped])
            sides = lambda a, b, c: np.minimum(1.0 if a == b else (x - a) / (b - a), 1.0 if b == c else (c - x) / (c - b))
            y = np.max([np.minimum(h, np.maximum(0, sides(*t))) for t, h in triangles], axis=0)
            step, x1, x2, y1, y2 = np.diff(x), x[:-1], x[1:], y[:-1], y[1:]
            moment = (step * (x1 * (2 * y1 + y2) + x2 * (y1 + 2 * y2)) / 6).sum()
            assert score == pytest.approx(moment / (step * (y1 + y2) / 2).sum(), abs=1e-9)
