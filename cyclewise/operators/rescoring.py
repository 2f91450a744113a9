"""Model windows as they were known at some time, for auditing stored predictions.

A prediction saw only the readings that had arrived when it was made, without
later corrections. Its window needs the last few dozen cycles known then, so
readings are joined by blocks of cycles behind the prediction's current cycle
instead of by engine. Where too many of those cycles were missing or still on
their way, the search goes on with blocks twice as long, until the engine's
first cycle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.columns import CYCLE, FEATURES, MEASUREMENTS, TREND_SENSORS, UNIT
from cyclewise.operators import layout as L
from cyclewise.operators.features import FEATURE_LAG, feature_columns, features_vector
from cyclewise.operators.readings import nan_to_null
from cyclewise.operators.sequences import SEQUENCE_LENGTH

#: Cycles of the first blocks; a window and its look-back must fit.
BLOCK = 64


def _windows(asked: DataFrame, readings: DataFrame, block: int, length: int, names, keep) -> DataFrame:
    """Windows from the readings of the last ``block`` cycles; ``known`` counts the cycles found.

    They come with the ``current_cycle`` and ``keep`` columns of their prediction, as joining
    those later would shuffle the windows, which are far larger than all else here.
    """
    last = F.floor(F.col("current_cycle") / block)
    blocks = asked.select("*", F.explode(F.array(last - 1, last)).alias("_block"))
    versions = readings.select(UNIT, CYCLE, "received_at", "reading_id", *map(nan_to_null, MEASUREMENTS),
                               F.floor(F.col(CYCLE) / block).alias("_block"))
    seen = blocks.join(versions, [UNIT, "_block"]).where(
        (F.col("received_at") <= F.col("scored_at")) & (F.col(CYCLE) <= F.col("current_cycle"))
        & (F.col(CYCLE) > F.col("current_cycle") - block))
    # every step from here works on the few rows of one prediction; only trends need more than single precision
    inputs = [F.col(m) if m in TREND_SENSORS else F.col(m).cast("float").alias(m) for m in MEASUREMENTS]
    own = F.struct("current_cycle", *keep).alias("_own")
    seen = seen.select("prediction_id", own, CYCLE, "received_at", "reading_id", *inputs).repartition("prediction_id")
    version = Window.partitionBy("prediction_id", CYCLE).orderBy(F.desc("received_at"), F.desc("reading_id"))
    back = Window.partitionBy("prediction_id").orderBy(F.desc(CYCLE))
    current = seen.withColumn("_version", F.row_number().over(version)).where("_version = 1").withColumn("_back", F.row_number().over(back))
    # the feature columns read a prediction as an engine of its own
    rows = current.select(F.col("prediction_id").alias(UNIT), F.lit(0).alias(L.CHUNK), CYCLE, "_back", "_own", *MEASUREMENTS)
    rows = rows.select(UNIT, CYCLE, "_back", "_own", *MEASUREMENTS, *feature_columns())
    rows = rows.select(UNIT, CYCLE, "_back", "_own", features_vector(names))
    step = F.when(F.col("_back") <= length, F.struct(CYCLE, "features"))
    return rows.groupBy(F.col(UNIT).alias("prediction_id")).agg(
        F.any_value("_own").alias("_own"), F.max(CYCLE).alias("last_cycle"), F.max("_back").alias("known"),
        F.transform(F.sort_array(F.collect_list(step)), lambda s: s["features"]).alias("window"),
    ).select("prediction_id", "_own.*", "last_cycle", "known", F.least("known", F.lit(length)).alias("n_steps"), "window")


def known_windows(predictions: DataFrame, readings: DataFrame, folder: str, length: int = SEQUENCE_LENGTH,
                  names=FEATURES, block: int = BLOCK, keep: tuple[str, ...] = ()) -> DataFrame:
    """For each prediction, the last ``length`` feature vectors that could be known when it was made.

    ``predictions`` has unique prediction_id, unit_number, scored_at and
    current_cycle; ``readings`` are landed readings in all their versions.
    Returns prediction_id, last_cycle, n_steps and window, oldest step first,
    and the columns ``keep`` of the predictions; those without a known reading
    have n_steps 0. Works in ``folder``, where each window is written once.
    """
    spark, needed = predictions.sparkSession, length + FEATURE_LAG
    block = max(block, needed)
    first = readings.agg(F.min(CYCLE)).first()[0]
    asked = predictions.select("prediction_id", UNIT, "scored_at", "current_cycle", *keep)
    columns = ["prediction_id", "last_cycle", "n_steps", "window", *keep]

    def stored(df: DataFrame) -> DataFrame:
        """Written, so that the few predictions of later turns are known to be few, and readings aren't shuffled for them."""
        df.write.parquet(f"{folder}/waiting-{block}")
        return spark.read.schema(asked.schema).parquet(f"{folder}/waiting-{block}")

    waiting, parts = stored(asked.where(F.col("current_cycle") >= F.lit(first))), []
    while not waiting.isEmpty():
        path = f"{folder}/windows-{block}"
        _windows(waiting, readings, block, length, names, keep).write.option("compression", "zstd").parquet(path)
        whole_life = F.col("current_cycle") - block < first
        found = spark.read.parquet(path).where((F.col("known") >= needed) | whole_life)
        parts.append(found.select(columns))
        left = waiting.where(~whole_life).join(found.select("prediction_id"), "prediction_id", "left_anti")
        block *= 2
        waiting = stored(left.select(asked.columns))
    ids = reduce(DataFrame.union, [p.select("prediction_id") for p in parts], spark.createDataFrame([], "prediction_id long"))
    blank = {"last_cycle": F.lit(None).cast("int"), "n_steps": F.lit(0), "window": F.lit(None).cast("array<array<float>>")}
    unknown = asked.join(ids, "prediction_id", "left_anti").withColumns(blank).select(columns)
    return reduce(DataFrame.unionByName, parts, unknown)
