"""Raw text parsing and request validation on made-up edge cases."""

import math

from cyclewise.operators import requests as rq
from cyclewise.operators import sequences as sq
from cyclewise.sources import sensor_text as st

GOOD = " ".join(["1", "7"] + [str(i + 0.5) for i in range(24)])


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_parse_quarantine_and_truth_account_for_every_line(spark):
    # Made-up landing lines covering the dirty cases.
    rows = [
        ("landing/a/train_a_b0.txt", 1, "﻿" + GOOD + "\r\r"),
        ("landing/a/train_a_b0.txt", 2, GOOD.replace(" ", "\t  ") + "   "),
        ("landing/a/train_a_b0.txt", 3, GOOD.replace(" 2.5 ", " NaN ")),
        ("landing/a/train_a_b0.txt", 4, "unit cycle " + " ".join(["x"] * 24)),
        ("landing/a/train_a_b0.txt", 5, GOOD + " 99"),
        ("landing/a/train_a_b0.txt", 6, "   \t "),
        ("landing/a/train_a_b0.txt", 7, GOOD),
        ("landing/a/test_a_b0.txt", 1, GOOD),
        ("landing/a/RUL_a_b0.txt", 1, "﻿112 "),
        ("landing/a/RUL_a_b0.txt", 2, ""),
        ("landing/a/RUL_a_b0.txt", 3, "9x"),
        ("landing/a/RUL_a_b0.txt", 4, "\t45\r"),
    ]
    df = lines(spark, rows)
    parsed = {(r["file_name"], r["line_no"]): r for r in st.parse_sensor_lines(df).collect()}
    assert set(parsed) == {("landing/a/train_a_b0.txt", n) for n in (1, 2, 3, 7)} | {("landing/a/test_a_b0.txt", 1)}
    first = parsed[("landing/a/train_a_b0.txt", 1)]
    assert (first["unit_number"], first["time_cycles"], first["split"]) == (1, 7, "train")
    assert first["sensor_21"] == 23.5
    assert parsed[("landing/a/train_a_b0.txt", 3)]["op_setting_3"] is None
    assert parsed[("landing/a/train_a_b0.txt", 3)]["sensor_1"] == 3.5
    bad = {(r["line_no"], r["reason"]) for r in st.quarantine_sensor_lines(df).collect()}
    assert bad == {(4, "bad_key"), (5, "token_count"), (3, "bad_truth")}
    truth = sorted((r["unit_number"], r["true_rul"], r["test_file"]) for r in st.read_rul_truth(df).collect())
    assert truth == [(1, 112, "landing/a/test_a_b0.txt"), (3, 45, "landing/a/test_a_b0.txt")]


def requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, unit_number long, sequence_length int, sensor_data array<array<double>>"
    )


def test_request_validation_order_and_defaults(spark):
    ok = [[0.5] * 59 for _ in range(30)]
    rows = [
        (1, None, None, ok),
        (2, 7, 40, ok),
        (3, 7, 0, ok),
        (4, 7, None, None),
        (5, 7, None, []),
        (6, 7, 30, ok[:-1] + [[0.5] * 58]),
        (7, 7, 30, ok[:-1] + [[0.5] * 58 + [float("nan")]]),
        (8, 7, 30, ok[:-1] + [[0.5] * 58 + [None]]),
        (9, 7, 20, [[1.0] * 24] * 5 + ok),
    ]
    got = {r["request_id"]: r for r in rq.validate_requests(requests(spark, rows)).collect()}
    assert got[1]["unit_number"] == 0 and got[1]["sequence_length"] == 30 and got[1]["error"] is None
    assert [got[i]["error"] for i in range(2, 10)] == [
        "too_short", "bad_length", "no_data", "no_data", "bad_width", "bad_value", "bad_value", "bad_width"
    ]
    assert got[4]["n_steps"] == 0
    trimmed = {r["request_id"]: r for r in sq.trim_sequences(requests(spark, rows)).collect()}
    assert trimmed[9]["n_steps"] == 20 and trimmed[2]["n_steps"] == 30 and trimmed[4]["n_steps"] is None
    assert trimmed[3]["n_steps"] == 0


def test_scored_requests_do_not_depend_on_each_other(spark, small):
    from cyclewise.plans.sequences import load_model

    model = load_model(spark, small)
    ok = [[float(i % 7) for i in range(59)] for _ in range(35)]
    alone = rq.score_requests(requests(spark, [(1, 3, 30, ok)]), model).first()
    mixed = {r["request_id"]: r for r in rq.score_requests(
        requests(spark, [(1, 3, 30, ok), (2, 3, 30, None), (3, 3, 30, ok[:5])]), model).collect()}
    assert math.isclose(alone["predicted_rul"], mixed[1]["predicted_rul"], rel_tol=1e-12)
    assert mixed[1]["confidence"] == 0.8 and mixed[1]["risk_label"] is not None
    assert mixed[2]["error"] == "no_data" and mixed[2]["predicted_rul"] is None and mixed[2]["confidence"] is None
    assert mixed[3]["error"] == "too_short"
