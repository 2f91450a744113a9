"""Per-engine ordering that stays balanced when one engine is very long.

Rolling statistics, differences and model windows all look at the preceding
rows of the same engine. Partitioning by engine alone would put an endurance
engine, possibly a third of all readings, into one task. Instead rows are
keyed by ``(unit_number, cycle_bucket)``, where a bucket spans a fixed number
of cycles, and two small steps restore the per-engine order:

1. ``with_unit_profile`` aggregates each bucket (row count, first and last
   cycle), turns the bucket table into per-engine totals and running offsets
   with a window over the *bucket* table, which has one row per bucket, and
   joins them back on ``(unit_number, cycle_bucket)``.
2. ``index_cycles`` numbers rows within a bucket and adds the bucket offset,
   which gives ``cycle_index``, the exact 0-based position of a row in its
   engine.
3. ``chunk_units`` cuts engines into chunks of ``chunk_rows`` consecutive
   rows and copies the last ``lag_rows`` rows of each chunk into the next one
   (and the first ``lead_rows`` rows into the previous one). A window
   partitioned by ``(unit_number, window_chunk)`` and ordered by
   ``cycle_index`` then sees every row it needs, and no partition holds more
   than ``chunk_rows + lag_rows + lead_rows`` rows.

Most engines are short: all their cycles lie in the first bucket. ``over_chunks``
takes that bucket as their only chunk, so their readings stay where the
reduction to current readings has sorted them, and only those of longer engines
are shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.columns import CYCLE, UNIT

BUCKET = "cycle_bucket"
INDEX = "cycle_index"
CHUNK = "window_chunk"
HALO = "is_halo"

# Cycles per (engine, bucket) key and rows per window chunk. Both bound the
# rows one task buffers for a per-engine window.
BUCKET_CYCLES = 65536
CHUNK_ROWS = 65536
# Long engines that are told apart by name; of more, all engines are cut alike.
MOST_LONG = 1000


def bucket_of(cycle: Column, bucket_cycles: int | None = None) -> Column:
    return F.floor(cycle / F.lit(bucket_cycles or BUCKET_CYCLES)).cast("long")


def bucket_profile(current: DataFrame, extra_aggs=(), extra_unit=()) -> DataFrame:
    """One row per (engine, bucket) with the engine's totals and the bucket offset.

    ``extra_aggs`` are per-bucket aggregate columns and ``extra_unit`` turns
    them into per-engine columns given the engine window.
    """
    per_bucket = current.groupBy(UNIT, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(CYCLE).alias("_first"),
        F.max(CYCLE).alias("_last"),
        *extra_aggs,
    )
    unit = Window.partitionBy(UNIT)
    before = unit.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        UNIT,
        BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_bucket_offset"),
        F.sum("_n").over(unit).alias("unit_rows"),
        F.min("_first").over(unit).alias("unit_first_cycle"),
        F.max("_last").over(unit).alias("unit_last_cycle"),
        *[f(unit) for f in extra_unit],
    )


def with_unit_profile(current: DataFrame, extra_aggs=(), extra_unit=(), unit_table: DataFrame | None = None) -> DataFrame:
    """Attach per-engine totals (rows, first and last cycle) to every reading.

    ``unit_table`` (one row per engine) is joined to the small bucket profile
    first, so per-engine values reach the readings through the
    ``(unit_number, cycle_bucket)`` join and a long engine causes no skew.
    """
    profile = bucket_profile(current, extra_aggs, extra_unit)
    if unit_table is not None:
        profile = profile.join(unit_table, UNIT, "left")
    return current.join(profile, [UNIT, BUCKET])


def index_cycles(current: DataFrame, extra_aggs=(), extra_unit=(), unit_table: DataFrame | None = None) -> DataFrame:
    """Add ``cycle_index``, the 0-based position of a row within its engine.

    ``current`` must hold one row per (unit_number, time_cycles) and carry
    ``cycle_bucket``, as ``current_readings`` produces.
    """
    joined = with_unit_profile(current, extra_aggs, extra_unit, unit_table)
    in_bucket = Window.partitionBy(UNIT, BUCKET).orderBy(CYCLE)
    return joined.withColumn(
        INDEX, (F.col("_bucket_offset") + F.row_number().over(in_bucket) - 1).cast("long")
    ).drop("_bucket_offset")


def chunk_units(
    indexed: DataFrame, lag_rows: int, lead_rows: int = 0, chunk_rows: int | None = None
) -> DataFrame:
    """Assign rows to bounded window chunks with halo copies of neighbours.

    Adds ``window_chunk`` and ``is_halo``. Windows must be partitioned by
    ``(unit_number, window_chunk)`` and ordered by ``cycle_index``; results
    must be kept only for rows with ``is_halo`` false.
    """
    chunk_rows = chunk_rows or CHUNK_ROWS
    if lag_rows + lead_rows > chunk_rows:
        raise ValueError("chunk_rows must cover the halo")
    idx = F.col(INDEX)
    own = F.floor(idx / F.lit(chunk_rows)).cast("long")
    pos = idx - own * F.lit(chunk_rows)
    rows = F.col("unit_rows")
    targets = [own]
    if lag_rows > 0:
        to_next = (pos >= F.lit(chunk_rows - lag_rows)) & ((own + 1) * F.lit(chunk_rows) < rows)
        targets.append(F.when(to_next, own + 1))
    if lead_rows > 0:
        to_prev = (pos < F.lit(lead_rows)) & (own > 0)
        targets.append(F.when(to_prev, own - 1))
    chunks = F.filter(F.array(*targets), lambda c: c.isNotNull()) if len(targets) > 1 else F.array(own)
    return (
        indexed.withColumn("_own_chunk", own)
        .withColumn(CHUNK, F.explode(chunks))
        .withColumn(HALO, F.col(CHUNK) != F.col("_own_chunk"))
        .drop("_own_chunk")
    )


def over_chunks(current: DataFrame, work: Callable[[DataFrame], DataFrame], lag_rows: int, lead_rows: int = 0,
                chunk_rows: int | None = None, unit_table: DataFrame | None = None,
                tail_rows: int | None = None) -> DataFrame:
    """Index engines, cut them into chunks and apply ``work``, which may use ``chunk_window``, to the chunked rows.

    With ``tail_rows`` only each engine's last rows are kept before chunking.
    Given ``chunk_rows``, short engines are cut into chunks of that size too.
    """

    def kept(indexed: DataFrame) -> DataFrame:
        return indexed if tail_rows is None else indexed.where(F.col(INDEX) >= F.col("unit_rows") - tail_rows)

    def cut(rows: DataFrame) -> DataFrame:
        return work(chunk_units(kept(index_cycles(rows, unit_table=unit_table)), lag_rows, lead_rows, chunk_rows))

    if chunk_rows:
        return cut(current)
    beyond = current.where((F.col(BUCKET) != 0) & F.col(UNIT).isNotNull()).select(UNIT).distinct().limit(MOST_LONG + 1).collect()
    if len(beyond) > MOST_LONG:
        return cut(current)
    is_long = F.col(UNIT).isin([r[0] for r in beyond])
    short = current.where((F.col(BUCKET) == 0) & F.col(UNIT).isNotNull() & ~is_long)
    if unit_table is None:
        ordered = Window.partitionBy(UNIT, BUCKET).orderBy(CYCLE)
        whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        short = short.select(
            "*", F.count(F.lit(1)).over(whole).alias("unit_rows"), F.min(CYCLE).over(whole).alias("unit_first_cycle"),
            F.max(CYCLE).over(whole).alias("unit_last_cycle"), (F.row_number().over(ordered) - 1).cast("long").alias(INDEX))
    else:
        short = index_cycles(short, unit_table=unit_table)
    short = kept(short).withColumns({CHUNK: F.col(BUCKET), HALO: F.lit(False)})
    return work(short).unionByName(cut(current.where(is_long))) if beyond else work(short)


def chunk_window() -> Window:
    """The window spec over a chunked engine, in cycle order."""
    return Window.partitionBy(UNIT, CHUNK).orderBy(CYCLE)
