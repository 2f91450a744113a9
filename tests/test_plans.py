"""Physical plans keep the properties the jobs are designed for."""

from cyclewise.plans import fleet, readings, sequences
from cyclewise.operators import risk as rk
from cyclewise.sources import tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_grading_runs_without_python(spark, small):
    text = plan(rk.classify_risk(tables.predictions(spark, small)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_no_window_over_all_readings_in_one_task(spark, small):
    for job in (readings.assemble_features, sequences.sliding_sequences, readings.label_rul, readings.rolling_mean):
        text = plan(job(spark, small))
        assert "SinglePartition" not in text
        # windows over readings are partitioned by engine chunk or bucket;
        # windows by engine alone only read the per-bucket profile
        for line in text.splitlines():
            if "Window [" in line:
                per_reading = "window_chunk" in line or "cycle_bucket" in line
                per_bucket = any(f"{c}#" in line for c in ("_n", "_first", "_last"))
                assert per_reading or per_bucket, line


def test_feature_plan_shuffles_readings_once_by_engine_bucket(spark, small):
    text = plan(readings.assemble_features(spark, small))
    assert text.count("hashpartitioning(unit_number#") >= 1
    assert "hashpartitioning(unit_number" in text and "cycle_bucket" in text


def test_filters_reach_the_snapshot_scan(spark, small):
    snap = fleet.fleet_snapshot(spark, small)
    text = snap.where("risk_label = 'CRITICAL'")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(risk_label), EqualTo(risk_label,CRITICAL)]" in text


def test_projection_is_pruned_at_the_scan(spark, small):
    text = plan(readings.null_profile(spark, small))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "received_at" not in scan and "fleet" not in scan
