"""Model windows cut from engine histories.

A window is L consecutive rows of one engine (rows, not cycles), holding the
59-float input vectors oldest first. Windows are cut from the chunked layout
that the features were computed on, so no extra shuffle is needed; halo
rows reach L - 1 rows back (and one row ahead for next-step labels).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.columns import CYCLE, FEATURES, UNIT
from cyclewise.operators import layout as L
from cyclewise.operators.features import MAX_RUL, feature_rows
from cyclewise.operators.ordering import with_running_offset
from cyclewise.session import checkpoint

SEQUENCE_LENGTH = 30
VAL_SPLIT = 0.2


def _window_column(length: int):
    return F.collect_list("features").over(L.chunk_window().rowsBetween(-(length - 1), 0))


def sliding_sequences(current: DataFrame, length: int = SEQUENCE_LENGTH, max_rul: int = MAX_RUL,
                      truth: DataFrame | None = None, names=FEATURES, unit_table: DataFrame | None = None) -> DataFrame:
    """Every run of ``length`` rows, labelled by the RUL of its last row.

    An engine with n rows gives max(0, n - length + 1) windows; none are
    padded. With ``truth`` the label is truth-based and ``has_truth`` is kept.
    """

    def windows(rows: DataFrame) -> DataFrame:
        keep = [c for c in rows.columns if c not in (L.CHUNK, "features", "RUL", "split")]
        out = rows.select(*keep, _window_column(length).alias("sequence"), F.col("RUL").cast("float").alias("label"))
        return out.where(~F.col(L.HALO) & (F.col(L.INDEX) >= length - 1)).drop(L.HALO)

    return feature_rows(current, max_rul, truth, names, extra_lag=length - 1, unit_table=unit_table, finish=windows)


def next_step_sequences(current: DataFrame, length: int = SEQUENCE_LENGTH, max_rul: int = MAX_RUL,
                        names=FEATURES) -> DataFrame:
    """Every run of ``length`` rows that has a following row, labelled by it."""

    def windows(rows: DataFrame) -> DataFrame:
        nxt = F.lead("RUL").over(L.chunk_window())
        out = rows.select(
            UNIT, CYCLE, L.INDEX, L.HALO, "unit_rows",
            _window_column(length).alias("sequence"), nxt.cast("float").alias("label"),
        )
        has_next = F.col(L.INDEX) < F.col("unit_rows") - 1
        return out.where(~F.col(L.HALO) & (F.col(L.INDEX) >= length - 1) & has_next).select(
            UNIT, CYCLE, "sequence", "label"
        )

    return feature_rows(current, max_rul, None, names, extra_lag=length - 1, lead_rows=1, finish=windows)


def window_counts(current: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Per engine: how many windows it gives and how many come before it.

    ``windows_before`` counts windows of engines with a smaller id, which is
    the engine's offset in (unit_number, time_cycles) order. Only the keys of
    ``current`` are read. The table has one row per engine and is read twice
    (for the total and for the offsets), so it is checkpointed.
    """
    units = current.select(UNIT, CYCLE).groupBy(UNIT).agg(
        F.greatest(F.count(F.lit(1)) - (length - 1), F.lit(0)).alias("n_windows")
    )
    return checkpoint(with_running_offset(units, UNIT, "n_windows", "windows_before"))


def split_cut(counts: DataFrame, val_split: float = VAL_SPLIT) -> int:
    """Index of the first validation window: floor(N * (1 - val_split))."""
    total = counts.agg(F.sum("n_windows")).first()[0] or 0
    return int(total * (1 - val_split))


def subset_column(seq_index, cut: int):
    return F.when(seq_index < F.lit(cut), "train").otherwise("validation")


def ordered_split(current: DataFrame, length: int = SEQUENCE_LENGTH, val_split: float = VAL_SPLIT,
                  keys: DataFrame | None = None) -> DataFrame:
    """Position of every window in (unit, cycle) order and its subset.

    Only the positions are computed: a window ends at each row whose index in
    its engine is at least ``length - 1``. ``keys``, current readings of the
    same engines with key columns only, makes the counting pass cheaper.
    """
    counts = window_counts(current if keys is None else keys, length)
    cut = split_cut(counts, val_split)
    indexed = L.index_cycles(current, unit_table=counts.select(UNIT, "windows_before"))
    seq_index = (F.col("windows_before") + F.col(L.INDEX) - (length - 1)).cast("long")
    return indexed.where(F.col(L.INDEX) >= length - 1).select(
        UNIT, CYCLE, seq_index.alias("seq_index"), subset_column(seq_index, cut).alias("subset")
    )


def training_windows(current: DataFrame, length: int = SEQUENCE_LENGTH, max_rul: int = MAX_RUL,
                     val_split: float = VAL_SPLIT, names=FEATURES, keys: DataFrame | None = None) -> DataFrame:
    """Labelled windows with their train or validation subset."""
    counts = window_counts(current if keys is None else keys, length)
    cut = split_cut(counts, val_split)
    seqs = sliding_sequences(current, length, max_rul, None, names, unit_table=counts.select(UNIT, "windows_before"))
    seq_index = (F.col("windows_before") + F.col(L.INDEX) - (length - 1)).cast("long")
    return seqs.select(
        UNIT, CYCLE, "sequence", "label", seq_index.alias("seq_index"), subset_column(seq_index, cut).alias("subset")
    )


# Rows per engine chunk in training input: small enough that a long engine
# spreads over many training tasks, large enough that the halo stays cheap.
TRAINING_CHUNK_ROWS = 256


def training_rows(current: DataFrame, length: int = SEQUENCE_LENGTH, max_rul: int = MAX_RUL,
                  val_split: float = VAL_SPLIT, names=FEATURES, keys: DataFrame | None = None,
                  chunk_rows: int | None = TRAINING_CHUNK_ROWS) -> DataFrame:
    """Chunked feature rows from which training windows can be cut in tasks.

    Same windows as ``training_windows`` without copying each reading into
    ``length`` windows: a row that ends a window carries its ``label``,
    ``subset`` and position ``seq_index``; halo rows (``subset`` NULL) only give history. Grouped by
    ``(unit_number, window_chunk)`` and sorted by ``cycle_index``, a group
    holds every row its windows need.
    """
    counts = window_counts(current if keys is None else keys, length)
    cut = split_cut(counts, val_split)
    rows = feature_rows(current, max_rul, None, names, extra_lag=length - 1,
                        unit_table=counts.select(UNIT, "windows_before"), chunk_rows=chunk_rows)
    seq_index = (F.col("windows_before") + F.col(L.INDEX) - (length - 1)).cast("long")
    ends = ~F.col(L.HALO) & (F.col(L.INDEX) >= length - 1)
    return rows.select(
        UNIT, L.CHUNK, L.INDEX, "features",
        F.when(ends, F.col("RUL").cast("float")).alias("label"),
        F.when(ends, subset_column(seq_index, cut)).alias("subset"), F.when(ends, seq_index).alias("seq_index"),
    )


def scoring_rows(current: DataFrame, truth: DataFrame | None = None, length: int = SEQUENCE_LENGTH,
                 max_rul: int = MAX_RUL, names=FEATURES, chunk_rows: int | None = TRAINING_CHUNK_ROWS) -> DataFrame:
    """Chunked feature rows marking every window end (subset ``all``), with
    truth-based labels when ``truth`` is given; windows are cut in tasks."""
    rows = feature_rows(current, max_rul, truth, names, extra_lag=length - 1, chunk_rows=chunk_rows)
    ends = ~F.col(L.HALO) & (F.col(L.INDEX) >= length - 1)
    return rows.select(
        UNIT, L.CHUNK, L.INDEX, CYCLE, "features",
        F.when(ends, F.col("RUL").cast("float")).alias("label"),
        F.when(ends, F.lit("all")).alias("subset"),
    )


def latest_window(features: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Each engine's last ``length`` feature vectors, oldest first.

    Rows are filtered to each engine's tail before grouping, so a group never
    holds more than ``length`` rows however long the engine is.
    """
    tail = features.where(F.col(L.INDEX) >= F.col("unit_rows") - length)
    grouped = tail.groupBy(UNIT).agg(
        F.max(CYCLE).alias("last_cycle"),
        F.sort_array(F.collect_list(F.struct(L.INDEX, "features"))).alias("_steps"),
    )
    return grouped.select(
        UNIT,
        "last_cycle",
        F.size("_steps").cast("int").alias("n_steps"),
        F.transform("_steps", lambda s: s["features"]).alias("window"),
    )


def trim_sequences(requests: DataFrame, default_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The last k steps of each request's history (all when shorter)."""
    k = F.coalesce(F.col("sequence_length"), F.lit(default_length))
    data = F.col("sensor_data")
    start = F.greatest(F.size(data) - k + 1, F.lit(1))
    steps = F.when(data.isNotNull(), F.slice(data, start, F.greatest(k, F.lit(0))))
    return requests.select(
        "request_id",
        F.when(data.isNotNull(), F.size(steps)).cast("int").alias("n_steps"),
        steps.alias("steps"),
    )
