"""Personal data in texts: fixed patterns, and a sequence model for what they miss.

The patterns find well-formed addresses and numbers. A linear-chain
conditional random field over word shapes, trained from a small table of
labelled sentences, finds those written otherwise, such as phone numbers
without a country code or addresses with spaces. It reads the words around
every word with a digit or an @; its kinds of data have no others.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.llm.batches import with_columns
from cyclewise.llm.crf import LinearChain
from cyclewise.llm.pii_examples import LABELLED
from cyclewise.llm.spans import Span, apart, digest, joined

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
ANCHOR = re.compile(r"[0-9@]")
#: Words read on either side of one with a digit or an @.
CONTEXT = 3
MARKED = re.compile(r"\[(\w+):([^\]]*)\]")
#: Words whose presence nearby says what a number is.
CUES = frozenset("call phone tel tel. number mobile fax mail email e-mail write contact card karte ip host address server version".split())
LONGEST_SHAPE = 24


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def is_card(text: str) -> bool:
    """Whether the digits of ``text`` can be a card number."""
    digits = NOT_DIGIT.sub("", text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def emails(text: str) -> list[Span]:
    """From each @ back over the characters before it, so that no long word is read twice."""
    out, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            floor = domain.end()
            out.append(("email", start, floor))
        at = text.find("@", max(at + 1, floor))
    return out


def patterns(text: str) -> list[Span]:
    """The well-formed spans, leftmost and non-overlapping within each kind."""
    out = emails(text)
    for m in IP.finditer(text):
        if all(len(d := p.lstrip("0")) <= 3 and int(d or 0) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if len(m[0]) >= 14 and is_card(m[0]):
            out.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                out.append(("phone", *m.span()))
    return out


def shape(word: str) -> str:
    """Letters as A or a, digits as 9; other characters stay."""
    return "".join("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:LONGEST_SHAPE])


def features(words: list[str]) -> list[list[str]]:
    """What the model sees of each word: shapes, digit counts, and cues near it."""
    shapes = ["^", *map(shape, words), "$"]
    short = [re.sub(r"(.)\1+", r"\1", s) for s in shapes]
    out = []
    for i, word in enumerate(words, 1):
        digits = sum(c.isdigit() for c in word)
        near = [w.lower().strip(":.,") for w in words[max(0, i - 3) : i - 1]]
        out.append([
            "bias", f"is {shapes[i]}", f"like {short[i]}", f"digits {min(digits, 16)}", f"long {len(word) > LONGEST_SHAPE}",
            f"after {short[i - 1]}", f"before {short[i + 1]}", f"{short[i - 1]} {short[i]}", f"{short[i]} {short[i + 1]}",
            *(f"cue {w}" for w in near if w in CUES),
        ])
    return out


def train(labelled: list[str] = LABELLED) -> LinearChain:
    """The model of the labelled sentences, with labels for the first and the further words of each kind."""
    sentences, tags = [], []
    for line in labelled:
        words, own, at = [], [], 0
        for m in [*MARKED.finditer(line), None]:
            plain = line[at : m.start() if m else len(line)].split()
            words += plain
            own += ["O"] * len(plain)
            if m:
                inner = m[2].split()
                words += inner
                own += [f"B-{m[1]}"] + [f"I-{m[1]}"] * (len(inner) - 1)
                at = m.end()
        sentences.append(features(words))
        tags.append(own)
    return LinearChain(["O", *(f"{p}-{k}" for k in KINDS for p in "BI")]).fit(sentences, tags)


def _near_anchors(text: str) -> list[list[tuple[int, int]]]:
    """Word spans around words with a digit or an @, as runs that do not overlap."""
    if not ANCHOR.search(text):
        return []
    words = [m.span() for m in re.finditer(r"\S+", text)]
    runs: list[list[int]] = []
    for i, (a, b) in enumerate(words):
        if ANCHOR.search(text, a, b):
            first, last = max(0, i - CONTEXT), min(len(words), i + CONTEXT + 1)
            if runs and first <= runs[-1][1]:
                runs[-1][1] = last
            else:
                runs.append([first, last])
    return [words[a:b] for a, b in runs]


def learned(texts: list[str], model: LinearChain) -> list[list[Span]]:
    """The spans that the model finds in each text."""
    found = [(i, run) for i, text in enumerate(texts) for run in _near_anchors(text)]
    paths = model.decode([features([texts[i][a:b] for a, b in run]) for i, run in found])
    out: list[list[Span]] = [[] for _ in texts]
    for (i, run), path in zip(found, paths):
        spans, before = [], "O"
        for (a, b), label in zip(run, path):
            if label != "O":
                if label[0] == "I" and before[2:] == label[2:]:
                    spans[-1] = (label[2:], spans[-1][1], b)
                else:
                    spans.append((label[2:], a, b))
            before = label
        for kind, a, b in spans:
            b -= len(texts[i][a:b]) - len(texts[i][a:b].rstrip(".,;:!?\"'"))
            # shapes can't tell a card from another long number, its check digit can
            if ANCHOR.search(texts[i], a, b) and (kind != "card" or is_card(texts[i][a:b])):
                out[i].append((kind, a, b))
    return out


def find(texts: list[str], model: LinearChain) -> list[tuple[list[Span], list[Span]]]:
    """Per text, the spans of the patterns and those that only the model finds."""
    base = [patterns(t) if ANCHOR.search(t) else [] for t in texts]
    return [(b, apart(m, b)) for b, m in zip(base, learned(texts, model))]


def personal_data(df: DataFrame, key: str = "doc_id", text: str = "text", model: LinearChain | None = None) -> DataFrame:
    """Per row: ``key``, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_learned.

    The four counts and the digest cover the patterns; spans lists these and
    what the model adds. A null text counts as empty, repeated rows and null
    keys stay, other columns are dropped.
    """
    model = model or train()
    fields = [
        *(T.StructField(f"n_{k}", T.LongType()) for k in KINDS),
        T.StructField("base_sha256", T.StringType()),
        T.StructField("spans", T.StringType()),
        T.StructField("n_learned", T.LongType()),
    ]

    def work(texts):
        rows = []
        for base, more in find([t or "" for t in texts], model):
            counts = [sum(s[0] == k for s in base) for k in KINDS]
            rows.append((*counts, digest(base, KINDS), joined(base + more, KINDS), len(more)))
        return list(zip(*rows))

    return with_columns(df, lambda: work, fields, text, [key])


def masked(df: DataFrame, text: str = "text", model: LinearChain | None = None) -> DataFrame:
    """All columns, with every span of personal data in ``text`` replaced by its kind, as in <EMAIL>; null stays null."""
    model = model or train()
    columns = df.columns

    def mask(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
            if b > at:
                parts += [text[at : max(a, at)], f"<{kind.upper()}>" if a >= at else ""]
                at = b
        return "".join([*parts, text[at:]])

    def work(texts):
        found = find([t or "" for t in texts], model)
        return [[None if t is None else mask(t, base + more) for t, (base, more) in zip(texts, found)]]

    return with_columns(df, lambda: work, [T.StructField("masked_text", T.StringType())], text).select(
        *(F.col("masked_text").alias(c) if c == text else F.col(c) for c in columns)
    )
