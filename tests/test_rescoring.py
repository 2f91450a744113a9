"""Predictions scored again from what was known when they were made."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import duck
from cyclewise.operators import rescoring
from cyclewise.plans import sequences
from cyclewise.sources import tables

KNOWN = """
SELECT prediction_id, max(time_cycles), least(count(DISTINCT time_cycles), 30)
FROM (SELECT DISTINCT prediction_id, unit_number, scored_at, current_cycle FROM rul_predictions) p
LEFT JOIN engine_readings r
  ON r.unit_number = p.unit_number AND received_at <= scored_at AND time_cycles <= current_cycle
GROUP BY prediction_id
"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("rescored")


@pytest.fixture(scope="module")
def rescored(spark, small, folder):
    return {r.prediction_id: r for r in sequences.rescore_predictions(spark, small, str(folder)).collect()}


def test_known_cycles_of_every_prediction(rescored, small):
    expected = duck(small).execute(KNOWN).fetchall()
    assert sorted((r.prediction_id, r.last_cycle, r.n_steps) for r in rescored.values()) == sorted(expected)


def test_every_window_is_written_once(rescored, folder):
    """A turn writes one window at most for each prediction that waits for it, and nothing copies them."""
    files = list(folder.rglob("*.parquet"))
    windows = sum(pq.read_metadata(f).num_rows for f in files if "window" in pq.read_schema(f).names)
    waiting = sum(pq.read_metadata(f).num_rows for f in files if f.relative_to(folder).parts[0].startswith("waiting-"))
    assert 0 < windows <= waiting


def test_gaps_late_rows_and_corrections(spark, scratch):
    """Hand-worked: most of 200 cycles are missing, some arrived late, one was corrected later."""
    day = lambda n: f"2026-01-{n:02d} 00:00:00"
    cycles = [*range(1, 60), 150, 199, 200]
    rows = [(c, 1, c, day(1), float(c)) for c in cycles]
    rows += [(900, 1, 200, day(9), -1.0), (901, 1, 198, day(9), -2.0), (902, 2, 5, day(1), 7.0), (903, 1, 201, day(1), 5.0)]
    readings = spark.createDataFrame(rows, "reading_id long, unit_number long, time_cycles int, received_at string, sensor_1 double")
    readings = readings.withColumn("received_at", F.to_timestamp("received_at"))
    missing = [f.name for f in tables.READINGS_SCHEMA if isinstance(f.dataType, T.DoubleType) and f.name != "sensor_1"]
    readings = readings.withColumns({c: F.lit(0.0) for c in missing})
    asked = spark.createDataFrame(
        [(1, 1, day(5), 200), (2, 1, day(10), 200), (3, 1, day(5), 3), (4, 3, day(5), 3), (5, None, None, None), (6, 2, day(5), 0)],
        "prediction_id long, unit_number long, scored_at string, current_cycle int").withColumn("scored_at", F.to_timestamp("scored_at"))
    got = {r.prediction_id: r for r in rescoring.known_windows(asked, readings, scratch, length=5, names=["sensor_1", "sensor_1_diff"]).collect()}
    assert got[1].window == [[58.0, 1.0], [59.0, 1.0], [150.0, 91.0], [199.0, 49.0], [200.0, 1.0]]
    assert got[2].window == [[59.0, 1.0], [150.0, 91.0], [-2.0, -152.0], [199.0, 201.0], [-1.0, -200.0]]
    assert got[3].window == [[1.0, 0.0], [2.0, 1.0], [3.0, 1.0]] and got[3].last_cycle == 3
    assert [(got[i].n_steps, got[i].last_cycle) for i in (4, 5, 6)] == [(0, None)] * 3
