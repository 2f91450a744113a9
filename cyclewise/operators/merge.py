"""Keyed upserts of reading batches and what each batch changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READING_KEYS = ["unit_number", "time_cycles"]
READING_ORDER = ["received_at", "reading_id"]


def date_batch(ts: str = "received_at"):
    """Batch id of a reading: its UTC arrival date as yyyymmdd, whatever the
    session time zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd").cast("long")


def merge_report(batches: DataFrame, batch_col: str, keys=READING_KEYS, order=READING_ORDER,
                 existing: DataFrame | None = None) -> DataFrame:
    """Rows inserted and replaced by each batch, merged in ascending batch order.

    A batch inserts a key no earlier batch (or the existing table) had, and
    replaces a key when its best row is greater by ``order`` than the best
    before it. Windows run per key, so no key's history meets another's.
    """
    best = batches.groupBy(*keys, batch_col).agg(F.max(F.struct(*order)).alias("_best"))
    if existing is not None:
        seed = existing.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_best"))
        best = best.unionByName(seed.withColumn(batch_col, F.lit(None).cast(best.schema[batch_col].dataType)))
    prior = F.max("_best").over(
        Window.partitionBy(*keys).orderBy(F.col(batch_col).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = best.select(batch_col, F.col("_best"), prior.alias("_prior"))
    return (
        flagged.where(F.col(batch_col).isNotNull())
        .groupBy(batch_col)
        .agg(
            F.count_if(F.col("_prior").isNull()).alias("inserted"),
            F.count_if(F.col("_prior").isNotNull() & (F.col("_best") > F.col("_prior"))).alias("replaced"),
        )
    )
