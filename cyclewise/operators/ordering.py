"""Positions and running sums over a whole table, without a window that holds all of it in one task.

Rows are cut into ranges of the wanted order and sorted within them; what lies
before a range is known from one small total per range. No task holds more
than its range, whatever the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.session import checkpoint

#: Bits of ``monotonically_increasing_id`` that number the rows of a partition.
ROW_BITS = 33


def _in_ranges(df: DataFrame, order: tuple, weight: Column) -> DataFrame:
    """Add _range, _place (0 for the first row of a range) and _before, the weight of all ranges before.

    ``df`` and its sorted form are written to the checkpoint folder, as ranges
    are drawn from a sample and must not change later.
    """
    rows = checkpoint(df).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = checkpoint(rows).withColumn("_at", F.monotonically_increasing_id())
    placed = placed.select(*df.columns, F.shiftright("_at", ROW_BITS).alias("_range"),
                           F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("_place"))
    before, offsets = 0, []
    for r in placed.groupBy("_range").agg(F.sum(weight).alias("total")).orderBy("_range").collect():  # one row per partition
        offsets.append((r["_range"], before))
        before += r["total"] or 0
    ranges = df.sparkSession.createDataFrame(offsets, "_range long, _before long")
    return placed.join(F.broadcast(ranges), "_range")


def numbered(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add each row's 1-based position in the order of the columns ``order``.

    ``order`` should tell rows apart: rows that it finds equal share a range
    and come in no set order.
    """
    return _in_ranges(df, order, F.lit(1)).select(*df.columns, (F.col("_before") + F.col("_place") + 1).alias(name))


def with_position(df: DataFrame, key: str, by: str, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row by ascending unique ``key`` within its value of ``by``."""
    rows = checkpoint(numbered(df, by, key, name=name))
    firsts = rows.groupBy(by).agg(F.min(name).alias("_first"))
    joined = rows.alias("r").join(firsts.alias("f"), F.col(f"r.{by}").eqNullSafe(F.col(f"f.{by}")))
    return joined.select(*[f"r.{c}" for c in df.columns], (F.col(name) - F.col("_first") + 1).alias(name))


def with_running_offset(df: DataFrame, key: str, weight: str, name: str) -> DataFrame:
    """Add the sum of ``weight`` over all rows with a smaller unique ``key``."""
    within = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum(weight).over(within), F.lit(0))
    return _in_ranges(df, (key,), F.col(weight)).select(*df.columns, total.cast("long").alias(name))


def rank_desc_then_key(df: DataFrame, score: str, key: str, name: str = "rank") -> DataFrame:
    """1-based rank by ``score`` descending, then unique ``key`` ascending."""
    ranked = numbered(df, F.col(score).desc_nulls_last(), F.col(key), name=name)
    return ranked.withColumn(name, F.col(name).cast("int"))
