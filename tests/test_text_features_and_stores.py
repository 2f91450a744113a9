"""Features from raw text, models scored from their store, and drift of requests."""

import pytest
from pyspark.sql import functions as F

from cyclewise.operators.requests import input_drift
from cyclewise.operators.text_features import features_from_lines
from cyclewise.plans import text


def sensor_line(unit, cycle, first_sensor):
    return f"{unit} {cycle} 0 0 0 {first_sensor} " + " ".join(["1.5"] * 20)


def test_features_of_a_folder_of_text_files(spark, small, tmp_path):
    # made-up readings of two engines
    (tmp_path / "train_a.txt").write_text("\n".join([sensor_line(1, 1, 5), sensor_line(1, 2, 7), sensor_line(1, 2, 9)]) + "\n")
    (tmp_path / "test_a.txt").write_text(sensor_line(1, 1, 3) + "\n" + sensor_line(2, 4, 3) + "\n")
    (tmp_path / "RUL_a.txt").write_text("40\n")
    rows = text.features_from_text_files(spark, small, str(tmp_path)).collect()
    found = {(r["file_name"].rsplit("/", 1)[-1], r["unit_number"], r["time_cycles"]): r for r in rows}
    assert {k: r["RUL"] for k, r in found.items()} == {
        ("train_a.txt", 1, 1): 1, ("train_a.txt", 1, 2): 0, ("test_a.txt", 1, 1): 40, ("test_a.txt", 2, 4): 0,
    }
    assert all(len(r["features"]) == 59 for r in rows)
    last = found["train_a.txt", 1, 2]["features"]
    assert 9.0 in last and 7.0 in last  # the later line counts; 7 is the mean of 5 and 9
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "test_a.txt").write_text("")
    with pytest.raises(ValueError, match="no train file"):
        text.features_from_text_files(spark, small, str(tmp_path / "other"))


def test_order_of_lines_does_not_matter(spark, small):
    from cyclewise.sources import tables

    lines = tables.sensor_lines(spark, small)
    a = features_from_lines(lines)
    b = features_from_lines(lines.orderBy(F.xxhash64("line", "line_no")))
    assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_drift_of_two_inputs(spark):
    training_rows = spark.createDataFrame([([1.0, 4.0],), ([3.0, 4.0],), ([None, 4.0],)], "features array<double>")
    sent = [(1, 7, 1, [[9.0, 9.0], [4.0, 5.0]]), (1, 7, 1, [[9.0, 9.0], [4.0, 5.0]]), (2, 7, 1, [[6.0, 5.0]]), (3, 7, 5, [[0.0, 0.0]])]
    requests = spark.createDataFrame(sent, "request_id long, unit_number long, sequence_length int, sensor_data array<array<double>>")
    a, b = input_drift(training_rows, requests, ["a", "b"]).orderBy("feature").collect()
    assert (a["train_mean"], a["request_mean"]) == (2.0, 5.0) and a["shift"] == pytest.approx(3 / 2**0.5)
    assert (b["train_std"], b["request_std"], b["shift"]) == (0.0, 0.0, None)
