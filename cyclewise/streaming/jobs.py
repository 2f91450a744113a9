"""Streaming jobs with explicit source schemas and checkpointed progress.

Each job reads a folder of Parquet files as a stream. Keyed jobs merge every
micro-batch into a ``KeyedTable`` from ``foreachBatch``; the merge is
idempotent, so a batch replayed after a restart leaves the table
unchanged. ``availableNow`` processes what has landed and stops, which is how
a scheduled job drains its landing folder.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cyclewise.operators import fleet as fl
from cyclewise.operators import requests as rq
from cyclewise.operators.risk import classify_risk, with_risk_score
from cyclewise.sources import tables
from cyclewise.sources.keyed_table import KeyedTable
from cyclewise.sources.model_store import SequenceModel
from cyclewise.plans.curation import curated_readings, landed

SNAPSHOT_SCHEMA = (
    "engine_id bigint, prediction_id bigint, scored_at timestamp, current_cycle int, predicted_rul double, "
    "uncertainty double, model_version string, risk_level double, maintenance_action double, "
    "risk_label string, action_label string, risk_score int"
)

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """A file stream over a landing folder, or over one Parquet file.

    A single file is watched through a glob that matches only its own name,
    with its folder as the base path.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)


def _run(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started within keep their state in RocksDB, in files with a bounded cache in memory.

    A query takes the settings over when it starts; those of the session are
    put back afterwards.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ingest_readings(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                    max_files: int | None = None, compact_every: int = 50, available_now: bool = True):
    """Stream landed readings into the curated table keyed by engine cycle."""
    table = curated_readings(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(landed(batch))
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact()

    stream = _source(spark, source, tables.READINGS_SCHEMA, max_files)
    return _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now)


def snapshot_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed snapshot table at ``path``, one row per engine."""
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(SNAPSHOT_SCHEMA)
    return KeyedTable(spark, path, ["engine_id"], ["scored_at", "prediction_id"], schema)


def fleet_snapshot_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          max_files: int | None = None, compact_every: int = 50, available_now: bool = True):
    """Keep each engine's latest graded prediction as predictions stream in.

    A micro-batch keeps each engine's latest valid prediction, grades it and
    merges it by (scored_at, prediction_id); an older prediction arriving late
    never replaces a newer one.
    """
    table = snapshot_table(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = fl.latest_predictions(batch).withColumnRenamed("unit_number", "engine_id")
        graded = with_risk_score(classify_risk(latest)).select(*fl.SNAPSHOT_COLUMNS)
        table.merge(graded)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact()

    stream = _source(spark, source, tables.PREDICTIONS_SCHEMA, max_files)
    return _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now)


def score_request_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, model: SequenceModel,
                         max_files: int | None = None, available_now: bool = True):
    """Score requests as they arrive into an append-only Parquet sink.

    Re-sent copies of a request are dropped by id with streaming state, so
    each request gets one response; the file sink's log and the checkpoint
    make a restart add nothing twice. The model is broadcast once when the
    query starts. Request ids stay in state, since a request may be re-sent
    or arrive late at any time; they are kept on disk, so memory does not grow
    with the requests ever answered.
    """
    stream = _source(spark, source, tables.REQUESTS_SCHEMA, max_files).dropDuplicates(["request_id"])
    responses = rq.score_requests(stream, model).select(*rq.RESPONSE_COLUMNS)
    writer = responses.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    with _state_on_disk(spark):
        return _run(writer.outputMode("append"), available_now)
