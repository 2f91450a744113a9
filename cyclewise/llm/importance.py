"""Importance resampling: draw the documents whose words resemble those of a target collection.

A text's features are its words and pairs of neighbouring words, each hashed
to a bucket by its CRC-32. A bucket's gain tells how much more frequent its
features are in the target than in the corpus; a document's weight is the mean
gain of its features. Gumbel noise from the document's id is added, so that
taking the highest scores draws without replacement in proportion to the
weights.

CRC-32 is linear: a byte's contribution depends only on its value and its
distance from the end of the feature. The contributions are looked up for all
bytes of many texts at once and combined by XOR over the span of each feature.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.llm.batches import with_columns
from cyclewise.operators.ordering import numbered

BUCKETS = 10_000
LEAST_WORDS = 20
#: Bytes of one block; longer features are combined from several. A power of two.
BLOCK = 256
#: Bytes of text hashed at once, or one text if that is longer.
AT_ONCE = 1 << 20

#: Lower-cases A-Z and turns all bytes outside words into spaces.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

#: The CRC-32 of so many zero bytes.
OF_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
#: What a byte with so many bytes after it changes in the CRC-32, compared with a zero byte in its place.
AT_DISTANCE = np.array([[zlib.crc32(bytes([b]) + bytes(d)) for b in range(256)] for d in range(BLOCK)], np.uint32)
AT_DISTANCE ^= OF_LENGTH[1:, None]


def followed_by_block(crc: np.ndarray) -> np.ndarray:
    """What the CRC-32 of a first part contributes once a block follows it."""
    out = np.zeros_like(crc)
    for i in range(4):
        out ^= AT_DISTANCE[BLOCK - 1 - i][crc >> np.uint32(8 * i) & np.uint32(255)]
    return out


def span_crcs(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``text``; spans are in order, apart, not empty, and end before the last byte."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    blocks = (ends - starts + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    after = np.repeat(first + blocks, blocks) - np.arange(blocks.sum()) - 1  # blocks between this one and the span's end
    block_ends = np.repeat(ends, blocks) - after * BLOCK
    block_starts = np.maximum(np.repeat(starts, blocks), block_ends - BLOCK)
    distance = np.repeat(block_ends, np.diff(block_ends, prepend=0)) - np.arange(1, block_ends[-1] + 1)
    distance &= BLOCK - 1  # only bytes between spans are farther away
    changes = AT_DISTANCE.ravel()[distance << 8 | text[: len(distance)]]
    edges = np.stack([block_starts, block_ends], axis=1).ravel()[:-1]
    crcs = np.bitwise_xor.reduceat(changes, edges)[::2] ^ OF_LENGTH[block_ends - block_starts]
    out = crcs[first]
    longer, i = np.flatnonzero(blocks > 1), 1
    while len(longer):
        out[longer] = followed_by_block(out[longer]) ^ crcs[first[longer] + i]
        i += 1
        longer = longer[blocks[longer] > i]
    return out


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, and of every feature its CRC-32 and the index of its text."""
    text = np.frombuffer(b" ".join([b"", *texts, b""]).translate(WORD_BYTES), np.uint8)
    in_word = text != 32
    first = np.flatnonzero(in_word[1:] & ~in_word[:-1]) + 1
    limits = np.cumsum([len(t) + 1 for t in texts])
    n_words = np.diff(np.searchsorted(first, limits), prepend=0)
    of_text = np.repeat(np.arange(len(texts)), n_words)
    in_word[1:] |= in_word[:-1]  # one space after each word stays
    text = text[in_word]
    ends = np.flatnonzero(text == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
    text = np.append(text, np.uint8(32))
    crcs, owners = [span_crcs(text, starts, ends)], [of_text]
    for odd in (0, 1):  # pairs that begin at every other word don't overlap
        one, two = slice(odd, len(ends) - 1, 2), slice(odd + 1, None, 2)
        same = of_text[one] == of_text[two]
        crcs.append(span_crcs(text, starts[one][same], ends[two][same]))
        owners.append(of_text[one][same])
    return n_words, np.concatenate(crcs), np.concatenate(owners)


def groups(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``AT_ONCE`` bytes together; null becomes empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1])
        if size >= AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def bucket_counts(df: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for group in groups(batch.column(0).cast(pa.binary()).to_pylist()):
                total += np.bincount(features(group)[1] % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["bucket", "n"])

    found = df.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in found.collect():  # at most one row per bucket
        out[r["bucket"]] = r["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of its smoothed share in the target over that in the corpus, floored."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((int(t) + 1) * (all_corpus + n) / ((int(s) + 1) * (all_target + n))))
        for s, t in zip(corpus, target)
    ], np.int64)


FIELDS = [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]


def weighted(df: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, n_words, n_features and weight, the floored mean of the gains of its features (none: 0)."""

    def start():
        def work(texts: list[bytes | None]) -> list[list[int]]:
            words, counts, weights = [], [], []
            for group in groups(texts):
                n_words, crcs, owners = features(group)
                total = np.zeros(len(group), np.int64)
                np.add.at(total, owners, gain[crcs % len(gain)])
                n = np.bincount(owners, minlength=len(group))
                words += n_words.tolist()
                counts += n.tolist()
                weights += (total // np.maximum(n, 1)).tolist()
            return [words, counts, weights]

        return work

    return with_columns(df, start, FIELDS, text, [key], as_bytes=True)


def resampled(df: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the texts of ``df`` with at least ``LEAST_WORDS`` words, by their likeness to ``target``.

    Returns per row ``key``, n_words, n_features, weight, score (weight plus
    noise) and rank: 1 for the highest score, ties to the smaller key, null if
    not drawn. Words are runs of letters, digits and all characters outside
    ASCII. A null or empty text has no features, weight 0 and is never drawn.
    Rows without a key share one noise value and come last among ties; repeated
    rows count and are drawn as often as they occur. Other columns are dropped.
    An empty target or corpus is allowed.
    """
    scored = weighted(df, gains(bucket_counts(df, text), bucket_counts(target, text)), key, text)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    eligible = F.col("n_words") >= LEAST_WORDS
    ordered = numbered(scored, eligible.desc(), F.col("score").desc(), F.col(key).asc_nulls_last(), name="rank")
    drawn = percent * ordered.where(eligible).count() // 100
    return ordered.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
