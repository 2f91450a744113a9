"""Labels, window features and model windows on hand-worked and forced-split cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cyclewise.columns import MEASUREMENTS, SENSORS
from cyclewise.operators import features as fe
from cyclewise.operators import layout
from cyclewise.operators import readings as rd
from cyclewise.operators import sequences as sq
from cyclewise.plans import readings as reading_jobs
from cyclewise.plans import sequences as sequence_jobs
from cyclewise.sources.tables import READINGS_SCHEMA
import compare

T0 = dt.datetime(2026, 1, 1)


def readings(spark, rows):
    """rows: (unit, cycle, sensor_1, received_minute, reading_id); other values 1.0."""
    data = []
    for unit, cycle, s1, minute, rid in rows:
        values = {c: 1.0 for c in MEASUREMENTS}
        values["sensor_1"] = s1
        data.append(
            [rid, "fx01", "train", unit, cycle] + [values[c] for c in MEASUREMENTS] + [T0 + dt.timedelta(minutes=minute)]
        )
    return spark.createDataFrame(data, READINGS_SCHEMA)


def test_hand_worked_window_case(spark):
    # One unit, window 2, label cap 2; expected values worked out by hand.
    raw = readings(spark, [(1, c, v, c, c) for c, v in [(1, 10.0), (2, 12.0), (3, 17.0), (4, 20.0)]])
    cur = rd.current_readings(raw)
    labels = {r["time_cycles"]: r["RUL"] for r in fe.label_rul(cur, max_rul=2).collect()}
    assert labels == {1: 2, 2: 2, 3: 1, 4: 0}
    cols = fe.rolling_mean_columns((2,), ["sensor_1"]) + fe.rolling_std_columns((2,), ["sensor_1"])
    cols += fe.diff_columns(["sensor_1"])
    got = {r["time_cycles"]: r for r in fe.windowed(cur, cols, ["time_cycles"], 1).collect()}
    assert [got[c]["sensor_1_roll_mean_2"] for c in (1, 2, 3, 4)] == [10, 11, 14.5, 18.5]
    assert [round(got[c]["sensor_1_roll_std_2"], 6) for c in (1, 2, 3, 4)] == [0, 1.414214, 3.535534, 2.12132]
    assert [got[c]["sensor_1_diff"] for c in (1, 2, 3, 4)] == [0, 2, 5, 3]
    look = {r["time_cycles"]: r for r in fe.windowed(cur, fe.lookback_columns((2,), ["sensor_1"]), ["time_cycles"], 2).collect()}
    assert look[1]["sensor_1_roll_std_2"] is None
    assert round(look[3]["sensor_1_roll_mean_2"], 6) == 13
    assert round(look[4]["sensor_1_roll_mean_2"], 6) == 16.333333
    assert round(look[4]["sensor_1_roll_std_2"], 6) == 4.041452
    norm = {r["time_cycles"]: r["sensor_1_norm"] for r in fe.normalize_by_unit(cur, ["sensor_1"]).collect()}
    assert norm == {1: 0.0, 2: 0.2, 3: 0.7, 4: 1.0}


def test_sliding_and_next_step_windows(spark):
    raw = readings(spark, [(1, c, float(c), c, c) for c in range(1, 5)])
    cur = rd.current_readings(raw)
    slide = sq.sliding_sequences(cur, length=3, max_rul=2).orderBy("time_cycles").collect()
    assert [[step[3] for step in r["sequence"]] for r in slide] == [[1.0, 2.0, 3.0], [2.0, 3.0, 4.0]]
    assert [r["label"] for r in slide] == [1.0, 0.0]
    nxt = sq.next_step_sequences(cur, length=3, max_rul=2).collect()
    assert len(nxt) == 1 and nxt[0]["label"] == 0.0
    assert [s[3] for s in nxt[0]["sequence"]] == [1.0, 2.0, 3.0]


def test_short_units_give_no_windows_and_gaps_are_not_filled(spark):
    # Unit 2 has a gap after cycle 2: windows count rows, not cycles.
    raw = readings(spark, [(1, 1, 1.0, 1, 1), (1, 2, 2.0, 2, 2)] + [(2, c, float(c), c, 10 + c) for c in (1, 2, 5)])
    cur = rd.current_readings(raw)
    rows = sq.sliding_sequences(cur, length=3).collect()
    assert [(r["unit_number"], r["time_cycles"]) for r in rows] == [(2, 5)]


def test_latest_version_wins_and_nan_is_null(spark):
    raw = readings(spark, [(1, 1, 5.0, 1, 10), (1, 1, 6.0, 9, 11), (1, 1, 6.0, 9, 11), (1, 2, float("nan"), 2, 12)])
    rows = {r["time_cycles"]: r for r in rd.dedupe_readings(raw).collect()}
    assert rows[1]["reading_id"] == 11 and rows[1]["sensor_1"] == 6.0
    assert rows[2]["sensor_1"] is None


SPLIT_CASES = {
    "rolling_mean": reading_jobs.rolling_mean,
    "rolling_lookback": reading_jobs.rolling_lookback,
    "trend_diff": reading_jobs.trend_diff,
    "label_rul": reading_jobs.label_rul,
    "normalize_by_unit": reading_jobs.normalize_by_unit,
    "attach_truth": reading_jobs.attach_truth,
    "sliding_sequences": sequence_jobs.sliding_sequences,
    "next_step_sequences": sequence_jobs.next_step_sequences,
    "latest_window": sequence_jobs.latest_window,
    "ordered_split": sequence_jobs.ordered_split,
}


def test_short_engines_are_shuffled_once_and_long_ones_keep_their_windows(spark, monkeypatch):
    monkeypatch.setattr(layout, "BUCKET_CYCLES", 100)
    monkeypatch.setattr(layout, "CHUNK_ROWS", 60)
    cycles = {1: range(1, 41), 2: range(1, 251), 3: range(150, 190)}  # the first engine is short
    raw = readings(spark, [(u, c, float(c * u % 17), c, 1000 * u + c) for u in cycles for c in cycles[u]])
    for make in (sq.sliding_sequences, sq.next_step_sequences):
        short = make(rd.current_readings(raw.where("unit_number = 1")), length=5)
        assert short._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
        key = ["unit_number", "time_cycles"]
        mixed = make(rd.current_readings(raw), length=5).select(*key, "sequence", "label").orderBy(*key).collect()
        monkeypatch.setattr(layout, "MOST_LONG", 0)  # now all engines are cut alike
        alike = make(rd.current_readings(raw), length=5).select(*key, "sequence", "label").orderBy(*key).collect()
        monkeypatch.setattr(layout, "MOST_LONG", 1000)
        assert mixed == alike and len(mixed) == sum(len(c) - (4 if make is sq.sliding_sequences else 5) for c in cycles.values())


def test_a_reading_is_flagged_once_per_reason_and_repeat(spark):
    # made-up readings: (id, engine, cycle, second received, split, sensor value)
    rows = [
        (1, 7, 1, 0, "train", 1.0),
        (2, 7, 1, 5, "train", 1.5),
        (3, 7, 2, 0, "train", None),
        (4, 7, 0, 0, "held", None),
        (5, 7, None, 0, None, 2.0),
    ]
    raw = spark.createDataFrame(
        [rows[i] for i in (0, 0, 0, 1, 2, 3, 3, 4)],
        "reading_id long, unit_number long, time_cycles int, second long, split string, value double",
    ).select("*", F.timestamp_seconds("second").alias("received_at"), *[F.col("value").alias(s) for s in SENSORS])
    found = rd.validate_readings(raw).groupBy("reading_id", "reason").count().collect()
    assert {(r["reading_id"], r["reason"]): r["count"] for r in found} == {
        (1, "repeat"): 2, (1, "superseded"): 1, (3, "no_sensor_values"): 1,
        (4, "repeat"): 1, (4, "no_sensor_values"): 1, (4, "bad_key"): 1, (5, "bad_key"): 1,
    }
