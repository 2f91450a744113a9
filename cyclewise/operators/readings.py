"""Landed sensor readings: audit, flag and reduce to the current version.

Landed readings arrive re-delivered (same ``reading_id``), corrected (a new
``reading_id`` for the same engine cycle with a later ``received_at``), late
and out of order. Feature building only ever sees *current readings*: one row
per ``(unit_number, time_cycles)``, the version with the latest
``received_at`` and then the highest ``reading_id``, with NaN read as NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.columns import CYCLE, MEASUREMENTS, READING_COLUMNS, SENSORS, UNIT
from cyclewise.operators.layout import BUCKET, bucket_of


def nan_to_null(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def is_missing(c: str) -> Column:
    """True when a measurement is NULL or NaN."""
    return F.col(c).isNull() | F.isnan(F.col(c))


def current_readings(raw: DataFrame, bucket_cycles: int | None = None) -> DataFrame:
    """Reduce landed readings to one current row per engine cycle.

    The rows are hash-partitioned once by ``(unit_number, cycle_bucket)``;
    the reduction, the cycle index and the per-engine windows downstream all
    reuse that partitioning, and a long engine spreads over many buckets.
    The result keeps ``cycle_bucket`` for them.
    """
    cols = [c for c in READING_COLUMNS if c in raw.columns]
    keyed = raw.select(
        *[nan_to_null(c) if c in MEASUREMENTS else F.col(c) for c in cols],
        bucket_of(F.col(CYCLE), bucket_cycles).alias(BUCKET),
    ).repartition(UNIT, BUCKET)
    values = [c for c in cols if c not in (UNIT, CYCLE)]
    latest = F.max_by(F.struct(*values), F.struct("received_at", "reading_id"))
    # The keys come from the grouping, not from the struct, so later steps
    # see that the rows are already partitioned by them and that a key-only
    # use of the result needs no struct at all.
    reduced = keyed.groupBy(UNIT, BUCKET, CYCLE).agg(latest.alias("_r"))
    return reduced.select(*[F.col(c) if c in (UNIT, CYCLE) else F.col(f"_r.{c}").alias(c) for c in cols], BUCKET)


def dedupe_readings(raw: DataFrame) -> DataFrame:
    """Current readings with the landed table's columns only."""
    return current_readings(raw).drop(BUCKET)


def stamp_ingestion(raw: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Add one ingestion timestamp, fixed for the whole job, to every reading."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc)
    return raw.select(
        "reading_id", UNIT, CYCLE, F.lit(as_of).cast("timestamp").alias("ingestion_timestamp")
    )


def flag_nulls(raw: DataFrame) -> DataFrame:
    """Per reading, one boolean per sensor telling whether it is missing."""
    return raw.select(
        "reading_id", UNIT, CYCLE, *[is_missing(s).alias(f"{s}_is_null") for s in SENSORS]
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """One-row audit: rows delivered and missing values per sensor."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(is_missing(s)).alias(f"{s}_nulls") for s in SENSORS],
    )


def replicate(df: DataFrame, times: Column, block: int = 1 << 20) -> DataFrame:
    """Emit each row ``times`` times without building one huge array.

    Counts are split into blocks of at most ``block`` copies, the blocks are
    spread over tasks, and each block is expanded on its own.
    """
    blocks = df.withColumn("_times", times.cast("long")).where(F.col("_times") > 0)
    blocks = blocks.withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_times") - 1) / block)))
    )
    blocks = blocks.withColumn(
        "_copies", F.least(F.lit(block).cast("long"), F.col("_times") - F.col("_block") * block)
    )
    blocks = blocks.repartition("_block", df.columns[0])
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).drop(
        "_times", "_block", "_copies", "_copy"
    )


def validate_readings(raw: DataFrame) -> DataFrame:
    """Readings that must not enter feature building, one row per reason.

    ``repeat``: the extra copies of a re-delivered reading; ``superseded``: a
    version that is not the current one of its engine cycle;
    ``no_sensor_values``: a version without any sensor value; ``bad_key``: a
    version with a cycle below 1 or an unknown split.
    """
    out_cols = ["reading_id", UNIT, CYCLE, "received_at"]
    missing_all = F.lit(True)
    for s in SENSORS:
        missing_all = missing_all & is_missing(s)
    # One row per version with its delivery count; the copies are identical.
    versions = raw.groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.first(UNIT).alias(UNIT),
        F.first(CYCLE).alias(CYCLE),
        F.first("received_at").alias("received_at"),
        F.first("split").alias("split"),
        F.first(missing_all).alias("no_values"),
    )
    # The newest version per engine cycle; a window group holds only the
    # versions of one cycle.
    version = F.struct("received_at", "reading_id")
    newest = F.max(version).over(Window.partitionBy(UNIT, CYCLE))
    known_split = F.coalesce(F.col("split").isin("train", "test"), F.lit(False))
    times = {
        "repeat": F.col("deliveries") - 1,
        "superseded": (version != F.col("_newest")).cast("long"),
        "no_sensor_values": F.col("no_values").cast("long"),
        "bad_key": (F.col(CYCLE).isNull() | (F.col(CYCLE) < 1) | ~known_split).cast("long"),
    }
    reasons = F.array(*[F.struct(F.lit(r).alias("reason"), n.alias("times")) for r, n in times.items()])
    flagged = versions.withColumn("_newest", newest).select(
        *out_cols, F.inline(F.filter(reasons, lambda r: r["times"] > 0))
    )
    return replicate(flagged, F.col("times")).select(*out_cols, "reason")


def clean_readings(raw: DataFrame) -> DataFrame:
    """Current readings that have a sensor value and a valid key."""
    cur = dedupe_readings(raw)
    any_value = F.lit(False)
    for s in SENSORS:
        any_value = any_value | F.col(s).isNotNull()
    return cur.where(any_value & (F.col(CYCLE) >= 1) & F.col("split").isin("train", "test"))


def unit_lifetimes(current: DataFrame) -> DataFrame:
    """Per engine: first and last cycle, cycles observed and cycles missing."""
    return (
        current.groupBy(UNIT)
        .agg(
            F.min(CYCLE).alias("first_cycle"),
            F.max(CYCLE).alias("last_cycle"),
            F.count(F.lit(1)).alias("n_cycles"),
            F.max_by(F.struct("fleet", "split"), F.col(CYCLE)).alias("_at_last"),
        )
        .select(
            UNIT,
            "_at_last.fleet",
            "_at_last.split",
            "first_cycle",
            "last_cycle",
            "n_cycles",
            (F.col("last_cycle") - F.col("first_cycle") + 1 - F.col("n_cycles")).cast("long").alias("n_gaps"),
        )
    )


def distinct_units(raw: DataFrame) -> DataFrame:
    """Engine ids present in the readings, ascending."""
    return raw.select(UNIT).distinct().orderBy(UNIT)
