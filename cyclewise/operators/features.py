"""Remaining-useful-life labels and per-engine window features.

All windows count rows, not cycle distance, so gaps are not filled. They run
over the chunked engine layout of ``cyclewise.operators.layout``: one
shuffle by ``(unit_number, window_chunk)`` and one sort serve every rolling,
lookback and difference column at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.columns import (
    CYCLE,
    FEATURES,
    LOOKBACK_WINDOWS,
    MEASUREMENTS,
    ROLLING_WINDOWS,
    SENSORS,
    TREND_SENSORS,
    UNIT,
)
from cyclewise.operators import layout as L

MAX_RUL = 125


# Labels -------------------------------------------------------------------

def rul_label(last_cycle: Column, cycle: Column, max_rul: int = MAX_RUL) -> Column:
    """Cycles left until the engine's last observed cycle, capped at max_rul."""
    return F.least(last_cycle - cycle, F.lit(max_rul)).cast("int")


def label_rul(current: DataFrame, max_rul: int = MAX_RUL) -> DataFrame:
    """Every current reading with its RUL counted from the engine's last cycle."""
    profiled = L.with_unit_profile(current)
    return profiled.select(UNIT, CYCLE, rul_label(F.col("unit_last_cycle"), F.col(CYCLE), max_rul).alias("RUL"))


def truth_rul(last_cycle: Column, cycle: Column, has_truth: Column, true_rul: Column, max_rul: int = MAX_RUL) -> Column:
    """Truth-based RUL where the engine has truth, otherwise the observed-end RUL."""
    observed_end = last_cycle - cycle
    return F.least(
        F.when(has_truth, true_rul + observed_end).otherwise(observed_end), F.lit(max_rul)
    ).cast("int")


def truth_by_unit(truth: DataFrame) -> DataFrame:
    """Per-engine truth columns: ``has_truth`` and ``true_rul`` (0 without)."""
    return truth.select(UNIT, F.col("true_rul").alias("_true_rul"), F.lit(True).alias("_has_truth"))


def with_truth(current: DataFrame, truth: DataFrame, extra_aggs=(), extra_unit=()) -> DataFrame:
    """Attach per-engine totals and the engine's truth to test readings.

    Truth is joined to the small per-bucket profile, never to the readings,
    so a long engine does not skew the join.
    """
    profile = L.bucket_profile(current, extra_aggs, extra_unit)
    t = truth.select(UNIT, F.col("true_rul").alias("_true_rul"), F.lit(True).alias("has_truth"))
    profile = profile.join(t, UNIT, "left").select(
        *[c for c in profile.columns],
        F.coalesce(F.col("has_truth"), F.lit(False)).alias("has_truth"),
        F.coalesce(F.col("_true_rul"), F.lit(0)).alias("true_rul"),
    )
    return current.join(profile, [UNIT, L.BUCKET])


def attach_truth(current: DataFrame, truth: DataFrame, max_rul: int = MAX_RUL) -> DataFrame:
    """Test readings labelled from true remaining life where it is known."""
    test = current.where(F.col("split") == "test")
    joined = with_truth(test, truth)
    return joined.select(
        UNIT,
        CYCLE,
        "has_truth",
        "true_rul",
        truth_rul(F.col("unit_last_cycle"), F.col(CYCLE), F.col("has_truth"), F.col("true_rul"), max_rul).alias("RUL"),
    )


# Window features ----------------------------------------------------------

def _frame(rows_back: int) -> Window:
    return L.chunk_window().rowsBetween(-rows_back, 0)


def rolling_mean_columns(windows=ROLLING_WINDOWS, sensors=TREND_SENSORS) -> list[Column]:
    """Mean over the row and up to w-1 preceding rows."""
    return [
        F.avg(s).over(_frame(w - 1)).alias(f"{s}_roll_mean_{w}") for w in windows for s in sensors
    ]


def rolling_std_columns(windows=ROLLING_WINDOWS, sensors=TREND_SENSORS) -> list[Column]:
    """Sample deviation over the same frame, 0 when fewer than two values."""
    return [
        F.coalesce(F.stddev_samp(s).over(_frame(w - 1)), F.lit(0.0)).alias(f"{s}_roll_std_{w}")
        for w in windows
        for s in sensors
    ]


def lookback_columns(windows=LOOKBACK_WINDOWS, sensors=TREND_SENSORS) -> list[Column]:
    """Mean and sample deviation over the row and w preceding rows; no fill."""
    cols = []
    for w in windows:
        for s in sensors:
            cols.append(F.avg(s).over(_frame(w)).alias(f"{s}_roll_mean_{w}"))
            cols.append(F.stddev_samp(s).over(_frame(w)).alias(f"{s}_roll_std_{w}"))
    return cols


def diff_columns(sensors=TREND_SENSORS) -> list[Column]:
    """Change from the preceding row; 0 for the first row or a missing value."""
    return [
        F.coalesce(F.col(s) - F.lag(s).over(L.chunk_window()), F.lit(0.0)).alias(f"{s}_diff")
        for s in sensors
    ]


def windowed(current: DataFrame, columns: list[Column], keep: list[str], lag_rows: int) -> DataFrame:
    """Evaluate window columns over chunked engines and keep each row once."""
    return L.over_chunks(current, lambda rows: rows.select(*keep, L.HALO, *columns).where(~F.col(L.HALO)).drop(L.HALO), lag_rows)


def rolling_mean(current: DataFrame) -> DataFrame:
    """Rolling means of the first five sensors over 5, 10 and 20 rows."""
    return windowed(current, rolling_mean_columns(), [UNIT, CYCLE], max(ROLLING_WINDOWS) - 1)


def rolling_std(current: DataFrame) -> DataFrame:
    """Rolling sample deviations of the first five sensors, 0 where undefined."""
    return windowed(current, rolling_std_columns(), [UNIT, CYCLE], max(ROLLING_WINDOWS) - 1)


def rolling_lookback(current: DataFrame) -> DataFrame:
    """Mean and deviation over the row and 5 or 10 preceding rows, unfilled."""
    return windowed(current, lookback_columns(), [UNIT, CYCLE], max(LOOKBACK_WINDOWS))


def trend_diff(current: DataFrame) -> DataFrame:
    """Change from the preceding row of the first five sensors, 0 where undefined."""
    return windowed(current, diff_columns(), [UNIT, CYCLE], 1)


def normalize_by_unit(current: DataFrame, sensors=SENSORS) -> DataFrame:
    """Scale each sensor to 0-1 by the engine's whole-history min and max."""
    aggs = [F.min(s).alias(f"_mn_{s}") for s in sensors] + [F.max(s).alias(f"_mx_{s}") for s in sensors]
    unit_cols = [
        (lambda u, s=s: F.min(f"_mn_{s}").over(u).alias(f"_mn_{s}")) for s in sensors
    ] + [(lambda u, s=s: F.max(f"_mx_{s}").over(u).alias(f"_mx_{s}")) for s in sensors]
    joined = L.with_unit_profile(current, aggs, unit_cols)
    out = []
    for s in sensors:
        rng = F.col(f"_mx_{s}") - F.col(f"_mn_{s}")
        out.append(((F.col(s) - F.col(f"_mn_{s}")) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)).alias(f"{s}_norm"))
    return joined.select(UNIT, CYCLE, *out)


def feature_columns() -> list[Column]:
    """The 30 rolling and 5 difference columns, named as in the feature list."""
    cols = []
    for w in ROLLING_WINDOWS:
        for s in TREND_SENSORS:
            frame = _frame(w - 1)
            cols.append(F.avg(s).over(frame).alias(f"{s}_roll_mean_{w}"))
            cols.append(F.coalesce(F.stddev_samp(s).over(frame), F.lit(0.0)).alias(f"{s}_roll_std_{w}"))
    return cols + diff_columns()


def features_vector(names=FEATURES) -> Column:
    """Pack the named columns into one float vector, NULLs kept as elements."""
    return F.array(*[F.col(n).cast("float") for n in names]).alias("features")


FEATURE_LAG = max(ROLLING_WINDOWS) - 1


def feature_rows(current: DataFrame, max_rul: int = MAX_RUL, truth: DataFrame | None = None,
                 names=FEATURES, extra_lag: int = 0, lead_rows: int = 0,
                 unit_table: DataFrame | None = None, tail_rows: int | None = None,
                 chunk_rows: int | None = None,
                 finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Chunked engines with the 59 inputs as ``features`` and the RUL label.

    The output keeps the layout columns (``cycle_index``, ``window_chunk``,
    ``is_halo``, ``unit_rows``) so that ``finish`` can cut sequence windows from
    it without another shuffle: halo rows reach ``extra_lag`` rows further back
    than the features themselves need, and their features are exact as long
    as they have ``FEATURE_LAG`` rows before them in the chunk.

    With ``tail_rows`` only each engine's last ``tail_rows`` rows are kept
    right after indexing; their first ``FEATURE_LAG`` rows then lack history
    and only serve as look-back for the later ones.
    """
    if truth is not None:
        t = truth_by_unit(truth)
        unit_table = t if unit_table is None else unit_table.join(t, UNIT, "left")
    extra = [c for c in (unit_table.columns if unit_table is not None else []) if c != UNIT and not c.startswith("_")]
    if truth is None:
        label = rul_label(F.col("unit_last_cycle"), F.col(CYCLE), max_rul)
    else:
        label = truth_rul(F.col("unit_last_cycle"), F.col(CYCLE), F.col("has_truth"), F.col("true_rul"), max_rul)
        extra = extra + ["has_truth"]
    base = [UNIT, CYCLE, "split", L.INDEX, L.CHUNK, L.HALO, "unit_rows", *extra]

    def with_features(chunked: DataFrame) -> DataFrame:
        if truth is not None:
            chunked = chunked.withColumns(
                {
                    "has_truth": F.coalesce(F.col("_has_truth"), F.lit(False)),
                    "true_rul": F.coalesce(F.col("_true_rul"), F.lit(0)),
                }
            )
        with_feats = chunked.select(*base, *MEASUREMENTS, *feature_columns(), label.alias("RUL"))
        return finish(with_feats.select(*base, features_vector(names), "RUL"))

    return L.over_chunks(current, with_features, FEATURE_LAG + extra_lag, lead_rows, chunk_rows, unit_table, tail_rows)


def feature_table(current: DataFrame, max_rul: int = MAX_RUL) -> DataFrame:
    """The wide feature table: readings, RUL, 30 rolling and 5 difference columns.

    Fitting learns nothing, so the same transformation serves training and
    test engines.
    """
    label = rul_label(F.col("unit_last_cycle"), F.col(CYCLE), max_rul).alias("RUL")
    return windowed(current, [label, *feature_columns()], [UNIT, CYCLE, *MEASUREMENTS], FEATURE_LAG)


def ingest_table(current: DataFrame, as_of, max_rul: int = MAX_RUL) -> DataFrame:
    """The lakehouse table: readings, ingestion time, null flags, RUL and the
    lookback rolling statistics (row plus 5 or 10 preceding rows)."""
    from cyclewise.operators.readings import is_missing

    label = rul_label(F.col("unit_last_cycle"), F.col(CYCLE), max_rul).alias("RUL")
    flags = [is_missing(s).alias(f"{s}_is_null") for s in SENSORS]
    columns = [F.lit(as_of).cast("timestamp").alias("ingestion_timestamp"), *flags, label, *lookback_columns()]
    keep = ["reading_id", "fleet", "split", UNIT, CYCLE, *MEASUREMENTS, "received_at"]
    return windowed(current, columns, keep, max(LOOKBACK_WINDOWS))


def assemble_features(current: DataFrame, max_rul: int = MAX_RUL, names=FEATURES) -> DataFrame:
    """One row per current reading: its split, 59-float input vector and RUL."""
    rows = feature_rows(current, max_rul, names=names)
    return rows.where(~F.col(L.HALO)).select(UNIT, CYCLE, "split", "features", "RUL")
