"""A Parquet table kept current by keyed merges of arriving batches.

Rows are merged by key: for each key the row that is greatest by the order
columns wins (for readings: the latest ``received_at``, then the highest
``reading_id``). Because that rule is a maximum, merging is associative,
commutative and idempotent, so the table is stored merge-on-read:

* ``merge(batch)`` reduces the batch by key and writes it as a delta under a
  new name, then its commit marker. No delta is ever overwritten, and merging
  the same rows again, as a replayed micro-batch does, changes nothing.
* ``read()`` unions the latest base with the committed deltas it lacks and
  reduces by key; a grouped ``max_by`` aggregates partially before the
  shuffle, so a hot key costs one row per task.
* ``compact()`` writes ``read()`` as a new base and records the names of the
  deltas it folded in, so one that arrives later is always read. Replaced
  files stay for readers that have begun; storage retention may remove them.

Writing a whole micro-batch costs the batch, not the table, which is what a
stream into a large table needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.schema = schema
        self.columns = [f.name for f in schema.fields]

    # filesystem helpers through Hadoop, so any shared store works
    def _fs(self, p: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _exists(self, p: str) -> bool:
        fs, jp = self._fs(p)
        return fs.exists(jp)

    def _touch(self, p: str, text: str = "") -> None:
        fs, jp = self._fs(p)
        out = fs.create(jp, True)
        out.write(bytearray(text.encode()))
        out.close()

    def _read_text(self, p: str) -> str:
        fs, jp = self._fs(p)
        stream = fs.open(jp)
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream)
        )
        line = reader.readLine()
        reader.close()
        return line or ""

    def _list(self, p: str) -> list[str]:
        if not self._exists(p):
            return []
        fs, jp = self._fs(p)
        return sorted(s.getPath().getName() for s in fs.listStatus(jp))

    def committed(self) -> list[str]:
        """Names of the deltas whose writing ended."""
        return self._list(f"{self.path}/_commits")

    def reduce(self, df: DataFrame) -> DataFrame:
        """One row per key: the greatest by the order columns."""
        best = F.max_by(F.struct(*self.columns), F.struct(*self.order))
        return df.groupBy(*self.keys).agg(best.alias("_r")).select("_r.*")

    def merge(self, batch: DataFrame) -> None:
        """Merge one batch, or several at once; merging rows again changes nothing."""
        name = uuid.uuid4().hex
        self.reduce(batch.select(*self.columns)).write.parquet(f"{self.path}/delta/{name}")
        self._touch(f"{self.path}/_commits/{name}")

    def _base(self) -> tuple[int, set[str]]:
        """Version of the latest base (-1: none) and the deltas that it holds."""
        versions = [int(n) for n in self._list(f"{self.path}/_bases") if n.isdigit()]
        if not versions:
            return -1, set()
        return max(versions), set(self._read_text(f"{self.path}/_bases/{max(versions)}").split())

    def _state(self) -> tuple[int, set[str], DataFrame | None]:
        """The latest base version, all deltas committed so far, and their rows."""
        version, folded = self._base()
        done = set(self.committed())
        paths = [f"{self.path}/base/{version}"] if version >= 0 else []
        paths += [f"{self.path}/delta/{name}" for name in sorted(done - folded)]
        rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else None
        return version, done | folded, rows

    def read(self) -> DataFrame:
        rows = self._state()[2]
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return self.reduce(rows).select(*self.columns)

    def compact(self) -> None:
        """Fold all committed deltas into a new base; one writer at a time."""
        version, done, rows = self._state()
        if rows is None:
            return
        self.reduce(rows).select(*self.columns).write.mode("overwrite").parquet(f"{self.path}/base/{version + 1}")
        self._touch(f"{self.path}/_bases/{version + 1}", " ".join(sorted(done)))
