"""A linear softmax over averaged embeddings of hashed byte n-grams, in numpy.

A text's vector is the mean embedding of its n-grams, so its class scores are
the mean of per-n-gram scores. After training, embeddings and output layer
are folded into one small table of these, and scoring a text is a lookup.
"""

from __future__ import annotations

import numpy as np

SIZES = (1, 2, 3)
BITS = 12
#: Bytes hashed at a time; bounds the memory that a long text needs.
PART = 1 << 16
BATCH = 32
RATE = 3.0


def _buckets(text: bytes):
    """Bucket numbers of all n-grams, in parts; a text shorter than an n-gram is padded with spaces."""
    codes = np.frombuffer(text.ljust(max(SIZES)), np.uint8).astype(np.uint32)
    for n in SIZES:
        count = len(codes) - n + 1
        for first in range(0, count, PART):
            size = min(PART, count - first)
            mixed = np.full(size, n, np.uint32)
            for i in range(n):
                mixed = mixed * np.uint32(0x01000193) ^ codes[first + i : first + i + size]
            yield (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


def middle_line(text: bytes) -> bytes:
    """One line of a text, to train on short texts as well."""
    lines = [line for line in text.split(b"\n") if len(line) > 20] or [text]
    return lines[len(lines) // 2]


def histogram(text: bytes) -> np.ndarray:
    """The share of each bucket among a text's n-grams."""
    counts = sum(np.bincount(b, minlength=1 << BITS) for b in _buckets(text))
    return (counts / counts.sum()).astype(np.float32)


class HashedSoftmax:
    """Class probabilities of texts; ``heat`` divides the scores and makes them match held-out frequencies."""

    def __init__(self, table: np.ndarray, heat: float = 1.0):
        self.table, self.heat = table, heat

    def scores(self, text: bytes) -> np.ndarray:
        total, n = np.zeros(self.table.shape[1]), 0
        for buckets in _buckets(text):
            total += self.table.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            n += len(buckets)
        return total / n

    def probabilities(self, text: bytes) -> np.ndarray:
        return softmax(self.scores(text) / self.heat)


def softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def fit(texts: list[bytes], targets: np.ndarray, size: int = 8, steps: int = 2200, rate: float = RATE, seed: int = 7) -> HashedSoftmax:
    """Train by stochastic gradient descent; ``targets`` holds class probabilities per text.

    Every fifth text is held out, and sets ``heat`` to the value under which
    its targets are most likely.
    """
    random = np.random.default_rng(seed)
    shares = np.array([histogram(t) for t in texts]).reshape(len(texts), 1 << BITS)
    unit = np.float32(1 / np.linalg.norm(shares, axis=1).mean())
    shares *= unit  # inputs of about unit length, so that the rate suits any texts
    held = np.arange(len(texts)) % 5 == 4
    rows = np.flatnonzero(~held)
    inner = random.normal(0, 1 / np.sqrt(size), (1 << BITS, size)).astype(np.float32)
    outer = np.zeros((size, targets.shape[1]), np.float32)
    batches = max(1, -(-len(rows) // BATCH))
    for step in range(steps):
        at = step % batches
        if at == 0:
            random.shuffle(rows)
        batch = rows[at * BATCH : (at + 1) * BATCH]
        now = np.float32(rate * (1 - step / steps))
        x = shares[batch]
        hidden = x @ inner
        wrong = (softmax(hidden @ outer) - targets[batch]).astype(np.float32) / len(batch)
        back = wrong @ outer.T
        outer -= now * (hidden.T @ wrong)
        inner -= now * (x.T @ back)
    model = HashedSoftmax((inner @ outer) * unit)
    if held.any():
        scores = shares[held] @ (inner @ outer)
        heats = np.geomspace(0.05, 5, 40)
        loss = [-(targets[held] * np.log(softmax(scores / h) + 1e-9)).sum() for h in heats]
        model.heat = float(heats[int(np.argmin(loss))])
    return model
