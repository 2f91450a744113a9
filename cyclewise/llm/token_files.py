"""Token-id tables packed in patched frame-of-reference blocks.

Ids are stored in ascending key order. A segment holds the ids of some whole
documents, cut into blocks of ``BLOCK`` ids. A block stores its minimum and
the differences to it, packed at the smallest width that holds ``SHARE`` of
them; larger ones are outliers whose positions and upper bits follow in an
exception list. Each segment indexes where its blocks start, so that one
block can be read alone. Segments are rows of a Parquet table, which any
executor can write and read wherever Spark can.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.llm.chunks import ChunkedTexts

BLOCK = 1024
SHARE = 0.9
#: A segment is closed once it holds this many ids; a document is never split.
SEGMENT = 1 << 18
#: minimum, number of ids, number of exceptions, width
HEADER = np.dtype([("least", "<u4"), ("n", "<u2"), ("exceptions", "<u2"), ("width", "u1")])
#: The visible character that byte-level vocabularies write for each byte that has none of its own.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
#: From here on, versions of Unicode may disagree on what is a letter.
LATER_LETTERS = "\u0530"
SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("part_start", T.LongType()),
        T.StructField("n_ids", T.LongType()),
        T.StructField("keys", T.ArrayType(T.LongType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
        T.StructField("block_starts", T.ArrayType(T.LongType())),
        T.StructField("blocks", T.BinaryType()),
    ]
)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of 1 to ``BLOCK`` unsigned 32-bit ids."""
    least = ids.min()
    rest = (ids - least).astype("<u4")
    width = int(np.partition(rest, k := int(SHARE * (len(rest) - 1)))[k]).bit_length()
    at = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, int)
    part = rest.astype("<u2") if width <= 16 else rest  # the bits that are packed
    bits = np.unpackbits(part.view("u1").reshape(len(part), -1), axis=1, bitorder="little")[:, :width]
    header = np.array([(least, len(ids), len(at), width)], HEADER)
    upper = (rest[at] >> np.uint32(width)).astype("<u4") if len(at) else np.zeros(0, "<u4")
    return header.tobytes() + np.packbits(bits, bitorder="little").tobytes() + at.astype("<u2").tobytes() + upper.tobytes()


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``start``."""
    least, n, exceptions, width = np.frombuffer(data, HEADER, 1, start)[0].tolist()
    start += HEADER.itemsize
    size = (n * width + 7) // 8
    packed = np.frombuffer(data, "u1", size, start)
    bits = np.zeros((n, 16 if width <= 16 else 32), "u1")
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u2" if width <= 16 else "<u4").ravel().astype("<u4")
    at = np.frombuffer(data, "<u2", exceptions, start + size)
    ids[at] |= np.frombuffer(data, "<u4", exceptions, start + size + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(least)


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """All blocks of some ids, and the byte at which each starts."""
    blocks = [pack_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    return starts.tolist(), b"".join(blocks)


def unpack(starts: list[int], blocks: bytes) -> np.ndarray:
    return np.concatenate([np.zeros(0, "<u4"), *(unpack_block(blocks, s) for s in starts)])


@lru_cache(1)
def tokenizer_encoder(path: str) -> ChunkedTexts:
    """Texts to ids with the byte-level BPE tokenizer stored at ``path``; special tokens count as plain text.

    A worker process keeps the encoder, and what it remembers, for its next tasks.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.expandvars(path))
    tokenizer.encode_special_tokens = True
    tokenize = tokenizer.model.tokenize

    def encode(text: str) -> bytes:
        word = text.removeprefix(" ")
        if word.isalpha() and max(word) < LATER_LETTERS:
            # one word is never split, so the model can take it as it is, in a third of the time
            return array("I", [t.id for t in tokenize(text.encode().decode("latin-1").translate(BYTE_LETTERS))]).tobytes()
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return ChunkedTexts(encode)


def write(df: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and write their ids to a new table at ``path`` in ascending order of ``key``.

    Every document ends with ``end_id``; a null text is an empty document.
    Null keys come first, rows with equal keys are ordered by text. Other
    columns are not read. ``tokenizer`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = tokenizer_encoder(tokenizer).ids
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        keys, texts, size, written = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            nonlocal keys, texts, size, written
            starts, blocks = pack(np.frombuffer(b"".join(texts), "<u4"))
            row = {
                "part": part, "part_start": written, "n_ids": size, "keys": keys,
                "counts": [len(t) // 4 for t in texts], "block_starts": starts, "blocks": blocks,
            }
            keys, texts, size, written = [], [], 0, written + size
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(k)
                texts.append(ids_of(t.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield segment()
        if keys:
            yield segment()

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(SEGMENT_SCHEMA)
    ordered = (
        df.select(df[key].cast("long").alias("key"), df[text].cast("string").alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key", "text")
    )
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``, the number of ids before each in the whole table.

    Only the totals of the written parts are put in order by one task; there
    is one per partition of the writing job, which also bounds the broadcast.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(_ordered("part")) - F.col("ids")
    offsets = totals.select("part", before.alias("part_offset"))
    placed = segments.join(F.broadcast(offsets), "part")
    return placed.withColumn("start", F.col("part_offset") + F.col("part_start")).drop("part_offset")


def _ordered(column: str):
    from pyspark.sql import Window

    return Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the table at ``path``: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it, n_tokens includes the
    end id, and ids_crc32 is the checksum of the ids as little-endian
    unsigned 32-bit integers.
    """
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("doc_id", "start", "n_tokens", "ids_crc32")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, counts, starts, blocks, start = (c[i].as_py() for c in batch.columns)
                ids, ends = unpack(starts, blocks).tobytes(), np.cumsum(counts)
                begins = ends - counts
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(begins + start), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                    names=schema.names,
                )

    return read(spark, path).select("keys", "counts", "block_starts", "blocks", "start").mapInArrow(run, schema)
