"""Trust ranges and the maintenance schedule on rows made for the tests."""

import datetime as dt

import pytest

from cyclewise.operators import planning

PREDICTION = "prediction_id long, unit_number long, current_cycle int, predicted_rul double, model_version string"
DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("coverage, width", [(0.55, 55.0), (0.9, 90.0), (0.901, 91.0), (1.0, 100.0), (0.001, 1.0)])
def test_width_is_the_least_error_that_covers_the_share(spark, coverage, width):
    errors = [(i, 1, 10, 20.0 + i, "a") for i in range(1, 101)]
    odd = [(200, 1, 10, float("inf"), "a"), (201, 1, 10, None, "a"), (202, 1, 11, 20.0, "a"), (1, 1, 10, 21.0, "a")]
    preds = spark.createDataFrame(errors + odd, PREDICTION)
    truth = spark.createDataFrame([(1, 20)], "unit_number long, true_rul int")
    readings = spark.createDataFrame([(1, 10)], "unit_number long, time_cycles int")
    bounds = planning.error_bounds(preds, truth, readings, coverage)
    assert [tuple(r) for r in bounds.collect()] == [("a", 100, width)]
    fleet = spark.createDataFrame([(1, "a", 30.0), (2, "new", 30.0)], "engine_id long, model_version string, predicted_rul double")
    ranges = {r["engine_id"]: tuple(r)[3:] for r in planning.rul_ranges(fleet, bounds).collect()}
    assert ranges == {1: (100, width, max(0.0, 30 - width), 30 + width), 2: (0, None, None, None)}


def test_schedule_serves_the_most_urgent_first_and_tells_the_needed_capacity(spark):
    ruls = {1: 2.5, 2: 0.5, 3: 1.5, 4: 1.0, 5: float("inf"), 6: 50.0, 7: -3.0}
    fleet = spark.createDataFrame(list(ruls.items()), "engine_id long, predicted_rul double")
    # one cycle a day; engine 6 was never heard of, the second delivery of a cycle doesn't count
    heard = [(u, c, DAY + dt.timedelta(days=c)) for u in ruls if u != 6 for c in (1, 5)]
    heard += [(1, 5, DAY + dt.timedelta(days=90)), (2, 1, DAY + dt.timedelta(days=90))]
    readings = spark.createDataFrame(heard, "unit_number long, time_cycles int, received_at timestamp")
    rows = {r["engine_id"]: r for r in planning.maintenance_schedule(fleet, readings, 1).collect()}
    assert sorted(rows, key=lambda e: rows[e]["service_day"]) == [6, 7, 2, 4, 3, 1, 5]
    assert {e: r["days_left"] for e, r in rows.items()} == {1: 2.5, 2: 0.5, 3: 1.5, 4: 1.0, 5: 300.0, 6: 0.0, 7: 0.0}
    assert [e for e in rows if rows[e]["in_time"]] == [5]
    least = planning.least_capacity(planning.maintenance_schedule(fleet, readings, 1)).first()[0]
    late = {}
    for capacity in (least - 1, least):
        plan = planning.maintenance_schedule(fleet, readings, capacity).where("days_left > 0 and not in_time")
        late[capacity] = plan.count()
    assert late[least] == 0 < late[least - 1]


def test_nothing_to_plan(spark):
    fleet = spark.createDataFrame([], "engine_id long, predicted_rul double")
    readings = spark.createDataFrame([], "unit_number long, time_cycles int, received_at timestamp")
    plan = planning.maintenance_schedule(fleet, readings)
    assert plan.count() == 0 and planning.least_capacity(plan).first()[0] == 0
