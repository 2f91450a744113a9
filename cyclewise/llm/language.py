"""Language identification from averaged hashed subword embeddings.

The classifier is trained from labelled documents and calibrated on some that
it did not see, so a score is the chance of being right. Texts below
``LEAST`` are rejected as of no known language.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.llm import hashed
from cyclewise.llm.batches import bounded, with_columns

UNKNOWN = "und"
#: A text is accepted if its language is more likely right than wrong.
LEAST = 0.5
#: About so many documents per language are drawn for training, and fewer if there are many languages:
PER_LANGUAGE = 400
#: about so many in all, which every language gets an equal part of.
SAMPLE = 8000
#: Characters read of each while training; of a longer one, those in its middle. With the above, this bounds what the driver holds.
EXCERPT = 20_000
#: Most languages whose numbers of documents are sent to all tasks.
BROADCAST = 100_000
ASCII_LETTER = re.compile(rb"[A-Za-z]")
FIELDS = [
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("accepted", T.BooleanType()),
]


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


class LanguageModel:
    def __init__(self, languages: list[str], scorer: hashed.HashedSoftmax | None):
        self.languages, self.scorer = languages, scorer

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """Language, score and whether it is accepted; und and 0 for a null text or one without a letter."""
        if text is None or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        chances = self.scorer.probabilities(text.lower())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= LEAST)


def train(df: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit the model to a sample of the rows that have a text and a language.

    Rows are drawn by a hash of key and text, with a chance that gives every
    language about ``PER_LANGUAGE`` of them, or its part of ``SAMPLE`` if that
    is less. Without such rows the model knows no language and rejects every
    text.
    """
    usable = df.where(F.col(language).isNotNull() & (F.length(text) > 0))
    middle = F.substring(F.col(text), F.greatest(F.lit(1), F.floor((F.length(text) - EXCERPT) / 2)).cast("int"), F.lit(EXCERPT))
    labelled = usable.select(F.col(language).alias("lang"), middle.alias("text"), F.xxhash64(key, text).alias("draw"))
    counts = labelled.groupBy("lang").count()
    known = counts.count()
    each = max(1, min(PER_LANGUAGE, SAMPLE // max(1, known)))
    chance = F.pmod("draw", F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = labelled.join(F.broadcast(counts) if known <= BROADCAST else counts, "lang").where(chance < F.lit(each) / F.col("count"))
    drawn = bounded(drawn.select("draw", "lang", "text"), 2 * SAMPLE)
    rows = sorted((r["draw"], r["lang"], r["text"]) for r in drawn.toLocalIterator())
    rows = [(lang, t.encode().lower()) for _, lang, t in rows if has_letter(t.encode())]
    rows += [(lang, hashed.middle_line(t)) for lang, t in rows]
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return LanguageModel([], None)
    targets = np.array([[lang == x for x in languages] for lang, _ in rows], np.float32)
    size = min(64, max(8, len(languages) // 4))
    return LanguageModel(languages, hashed.fit([t for _, t in rows], targets, size))


def with_language(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred, score and accepted, read from ``text`` alone; see ``LanguageModel.predict``."""
    return with_columns(df, lambda: lambda texts: list(zip(*map(model.predict, texts))), FIELDS, text, keep, as_bytes=True)


def held_out(key: str = "doc_id") -> Column:
    """Every fourth document by a checksum of its key, for measuring what was learned from the others."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def languages(df: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Per row: ``key``, held_out, lang_pred, score and accepted.

    The model learns only from rows that are not held out. Repeated rows and
    null keys stay; the known languages are not read for predictions.
    """
    model = train(df.where(~held_out(key)), key, text, language)
    return with_language(df, model, text, [key]).select(key, held_out(key).alias("held_out"), *(f.name for f in FIELDS))
