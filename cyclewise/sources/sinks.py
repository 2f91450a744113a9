"""Table sinks: overwrite a Parquet table with a processing date."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

log = logging.getLogger(__name__)


def write_table(df: DataFrame, target: str, as_of: _dt.date, partition_by: str | list[str] | None = None,
                metrics=()) -> dict:
    """Overwrite ``target`` with ``df`` plus ``processed_date``.

    Returns the rows written (``rows``) and any extra aggregate ``metrics``,
    all observed while writing, so the data is scanned once.
    """
    obs = Observation("rows_written")
    out = df.withColumn("processed_date", F.lit(as_of).cast("date")).observe(
        obs, F.count(F.lit(1)).alias("rows"), *metrics
    )
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    observed = dict(obs.get)
    log.info("wrote %d rows to %s", observed["rows"], target)
    return observed
