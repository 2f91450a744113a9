"""Text quality without labelled data: heuristics vote, a weak-label model weighs them.

Every labeller votes good, bad or nothing from one simple measure. Expectation
maximisation estimates how often each votes what on good and on bad texts,
from how often all combinations of votes occur in the corpus. The resulting
chances of being good are the labels from which a hashed linear scorer
learns; it reads the text itself and decides.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.llm import hashed
from cyclewise.llm.batches import bounded, with_columns

GOOD, ABSTAIN, BAD = 1, 0, -1
LABELLERS = ("letter_case", "symbols", "odd_words", "doubled_marks", "repeats", "echoes", "variety", "word_length")
#: About so many documents are drawn for the scorer.
SAMPLE = 3000
#: Longer ones, in characters, are not drawn; with SAMPLE this bounds what the driver holds.
LONGEST = 50_000
#: A document is kept if it is at least this likely to be good.
LEAST = 0.5
UPPER, LOWER, HIGH = slice(65, 91), slice(97, 123), slice(128, 256)
#: Bytes that continue a character in UTF-8.
INNER = slice(128, 192)
SYMBOLS = np.frombuffer(b"#$%&*+<=>@[]^_`{|}~\\", np.uint8)
WORD_BYTES = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
PLAIN_MARKS = frozenset([b".", b",", b";", b":", b"!", b"?", b"'", b'"', b"-", b"(", b")", b").", b"),", b'."', b'",', b'""'])
DOUBLED = re.compile(rb"([!-/:-@\[-`{-~])\1")
#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = re.compile(rb"\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|\xe2[\xba-\xbf]|[\xe3-\xe9]|\xf0[\xa0-\xb3]")
#: Words among which different ones are counted.
STRETCH = 50


def _vote(value: float, good: float, bad: float) -> int:
    return GOOD if value <= good else BAD if value >= bad else ABSTAIN


def votes(text: bytes | None) -> tuple[int, ...]:
    """One vote per labeller; none votes on a text without words."""
    words = (text or b"").split()
    if not words:
        return (ABSTAIN,) * len(LABELLERS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower = int(counts[UPPER].sum()), int(counts[LOWER].sum() + counts[HIGH].sum() // 2)
    n, chars = len(words), sum(map(len, words)) - int(counts[INNER].sum())
    unspaced = len(UNSPACED.findall(text)) if counts[0xE0:0xF1].any() else 0
    marks = text.translate(None, WORD_BYTES).split()
    odd = sum(m not in PLAIN_MARKS for m in marks)
    doubled = len(DOUBLED.findall(b" ".join(marks)))
    again = sum(map(bytes.__eq__, words[1:], words))
    echoes = sum(map(bytes.__eq__, words[2:], words))
    different = sum(len(set(words[i : i + STRETCH])) for i in range(0, n, STRETCH))
    return (
        _vote(upper / max(1, upper + lower), 0.3, 0.6),
        _vote(int(counts[SYMBOLS].sum()) / chars, 0.02, 0.04),
        _vote(odd / n, 0.1, 0.25),
        _vote(doubled / n, 0.05, 0.2),
        _vote(again / n, 0.05, 0.15),
        _vote(echoes / n, 0.06, 0.15),
        _vote(1 - different / n, 0.4, 0.5) if n >= STRETCH else ABSTAIN,
        ABSTAIN if 2 * unspaced > chars else GOOD if 3 <= chars / n <= 12 else BAD if not 2 <= chars / n <= 25 else ABSTAIN,
    )


class VoteModel:
    """Chances of being good by combination of votes.

    ``rates[class, labeller, vote]`` is how often a labeller that votes gives
    a vote on bad (0) and good (1) texts; ``accuracies`` sums that up per
    labeller. Abstaining tells nothing, or else texts of a script that some
    labellers can't measure would pass for a class of their own.
    """

    def __init__(self, combinations: list[tuple[int, ...]], counts: list[int], rounds: int = 50):
        seen = np.array(combinations, int).reshape(-1, len(LABELLERS))
        weight = np.array(counts, float)
        votes_of = np.eye(3)[seen + 1]
        balance = seen.sum(axis=1)
        good = np.where(seen.min(axis=1, initial=GOOD) == BAD, 0.2, 0.8) + 0.03 * np.clip(balance, -5, 5)
        for _ in range(rounds):
            share = np.stack([1 - good, good]) * weight
            prior = (share.sum(axis=1) + 1) / (weight.sum() + 2)
            rates = np.einsum("kp,pjv->kjv", share, votes_of) + 0.1
            rates /= rates[:, :, [0, 2]].sum(axis=2, keepdims=True)
            rates[:, :, 1] = 1
            fit = np.log(prior)[:, None] + np.einsum("pjv,kjv->kp", votes_of, np.log(rates))
            good = np.exp(fit[1] - np.logaddexp(fit[0], fit[1]))
        self.prior, self.rates = prior, rates
        right = prior[1] * rates[1, :, 2] + prior[0] * rates[0, :, 0]
        self.accuracies = dict(zip(LABELLERS, (right / (right + prior[1] * rates[1, :, 0] + prior[0] * rates[0, :, 2])).tolist()))

    def good(self, combination: tuple[int, ...]) -> float:
        """The chance that a text with these votes is good."""
        fit = np.log(self.prior) + np.log(self.rates[:, range(len(LABELLERS)), np.array(combination) + 1]).sum(axis=1)
        return float(1 / (1 + np.exp(fit[0] - fit[1])))


def marked(text: bytes) -> bytes:
    """The text with a mark in place of every word that equals the one before it, for the scorer to see."""
    words = text.split()
    return b" ".join([b"\1\1" if word == before else word for word, before in zip(words, [b"", *words])])


class QualityModel:
    def __init__(self, voters: VoteModel, scorer: hashed.HashedSoftmax | None):
        self.voters, self.scorer = voters, scorer

    def score(self, text: bytes | None) -> float:
        """The chance that a text is good; 0 without a word, as it has no content."""
        if self.scorer is None or not text or text.isspace():
            return 0.0
        return float(self.scorer.probabilities(marked(text))[1])


def train(df: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit the vote model to the votes on all rows and the scorer to a sample drawn by a hash of key and text."""
    field = [T.StructField("votes", T.ArrayType(T.ByteType()))]
    voted = with_columns(df, lambda: lambda texts: [[list(votes(t)) for t in texts]], field, text, [], as_bytes=True)
    seen = voted.groupBy("votes").count().collect()  # at most 3 to the power of the labellers
    voters = VoteModel([tuple(r["votes"]) for r in seen], [r["count"] for r in seen])
    chance = F.pmod("draw", F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = SAMPLE / max(1, sum(r["count"] for r in seen))
    usable = df.where(F.length(text).between(1, LONGEST)).select(F.xxhash64(key, text).alias("draw"), F.col(text).alias("text"))
    drawn = bounded(usable.where(chance < share), 2 * SAMPLE)
    rows = sorted((r["draw"], r["text"].encode()) for r in drawn.toLocalIterator())
    texts = [t for _, t in rows if not t.isspace()]
    if not texts:
        return QualityModel(voters, None)
    texts += [hashed.middle_line(t) for t in texts]
    good = np.array([voters.good(votes(t)) for t in texts], np.float32)
    return QualityModel(voters, hashed.fit(list(map(marked, texts)), np.stack([1 - good, good], axis=1)))


def with_quality(df: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add label_chance (from the votes), quality_score (from the scorer) and kept.

    A null, empty or blank text scores 0 and is not kept.
    """
    fields = [T.StructField("label_chance", T.DoubleType()), T.StructField("quality_score", T.DoubleType()), T.StructField("kept", T.BooleanType())]

    def start():
        known: dict[tuple[int, ...], float] = {}

        def row(t):
            own = votes(t)
            if own not in known:
                known[own] = model.voters.good(own)
            score = model.score(t)
            return known[own], score, score >= LEAST

        return lambda texts: list(zip(*map(row, texts)))

    return with_columns(df, start, fields, text, keep, as_bytes=True)


def quality(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, label_chance, quality_score and kept; repeated rows and null keys stay, other columns go."""
    return with_quality(df, train(df, key, text), text, [key])
