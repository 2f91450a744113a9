"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Words are hashed once; hashes of longer runs of words roll over them in
numpy. Equal 64-bit hashes are taken for equal runs.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cyclewise.llm.batches import with_columns

#: Largest accepted share of a text's word characters inside repeated runs of so many words.
MOST_IN_RUNS = {5: 0.20, 7: 0.18, 10: 0.15}
#: The same for lines that occurred before.
MOST_IN_LINES = 0.30
BASE_WINDOW = 5
LEAST_WORDS = 10
#: Odd, so that no bit of a hash is lost when it rolls.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SYMBOLS = re.compile(rb"[^#*$%&|<>]+")
CONTINUATION = bytes(range(0x80, 0xC0))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words, from the hashes of the words."""
    out = words[: max(0, len(words) - n + 1)].copy()
    for i in range(1, n):
        out = out * FACTOR + words[i : i + len(out)]
    return out


def in_repeated_runs(words: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a run of ``n`` words that the text holds twice or more."""
    hashes = run_hashes(words, n)
    inside = np.zeros(len(words), bool)
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        starts = np.flatnonzero(np.isin(hashes, twice))
        edges = np.zeros(len(words) + 1, np.int64)
        edges[starts] += 1
        edges[starts + n] -= 1
        inside = np.cumsum(edges[:-1]) > 0
    return inside


def measure(text: bytes) -> tuple:
    """The values of ``FIELDS`` for one UTF-8 text."""
    words = text.split()
    n = len(words)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    if text.isascii():
        sizes = np.fromiter(map(len, words), np.int64, n)
    else:
        sizes = np.fromiter((len(w.translate(None, CONTINUATION)) for w in words), np.int64, n)
    chars = int(sizes.sum())
    seen, dup_lines, dup_line_chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += sum(len(w.translate(None, CONTINUATION)) for w in line.split())
        elif not line.isspace() and line:
            seen.add(line)
    repeated = in_repeated_runs(hashes, BASE_WINDOW)
    shares = [
        float(sizes[repeated if size == BASE_WINDOW else in_repeated_runs(hashes, size)].sum()) / max(chars, 1)
        for size in MOST_IN_RUNS
    ]
    line_share = dup_line_chars / max(chars, 1)
    n_repeat = int(repeated.sum())
    failed = n < LEAST_WORDS or 100 * n_repeat > 20 * n
    kept = not failed and line_share <= MOST_IN_LINES and all(s <= m for s, m in zip(shares, MOST_IN_RUNS.values()))
    symbols = len(SYMBOLS.sub(b"", text))
    return n, chars, symbols, dup_lines, n_repeat, failed, kept, line_share, *shares


FIELDS = [
    *(T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("dup_line_share", T.DoubleType()),
    *(T.StructField(f"repeat_{n}_share", T.DoubleType()) for n in MOST_IN_RUNS),
]


def repetition(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key`` and the columns of ``FIELDS``.

    Words are separated by ASCII white space. n_repeat_words counts the words
    in five-word runs that occur twice or more, n_dup_lines the lines with a
    word that equal an earlier one. base_failed: fewer than ten words, or
    more than a fifth of them repeated. kept: not failed, and no share of
    characters in repeated runs or lines above its limit. A null text has no
    words; repeated rows and null keys stay; other columns are dropped.
    """
    return with_columns(df, lambda: lambda texts: list(zip(*(measure(t or b"") for t in texts))), FIELDS, text, [key], as_bytes=True)
