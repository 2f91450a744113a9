"""Secrets in texts: key patterns, and random-looking strings by windowed entropy.

A candidate is a long unbroken string. A window slides over its runs of each
character class; the counts of its characters, and with them its Shannon
entropy, change by one character in and one out per step. Windows above the
class's threshold make a span, unless the allow-list covers them: patterns for
whole candidates, and for single windows the letter pairs of ordinary words, so
that a key within a path or an address is found.
"""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cyclewise.llm.batches import with_columns
from cyclewise.llm.spans import Span, apart, digest, joined

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Shortest candidate; AKIA keys and hexadecimal strings of the base patterns are longer.
LEAST = 20
#: Up to the next candidate, in one pass without stepping back; the candidate is group 1.
CANDIDATE = re.compile(r"(?:[A-Za-z0-9+/_=-]{0,19}[^A-Za-z0-9+/_=-]+)*+([A-Za-z0-9+/_=-]{20,}+)")
WINDOW = 20
#: Per class: its runs, and the least entropy in bits of a window that counts as random.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]{20,}"), 2.9),
    (re.compile(r"[A-Za-z0-9+/]{20,}"), 3.7),
    (re.compile(r"[A-Za-z0-9_-]{20,}"), 3.7),
)
#: Long strings that are public by nature.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUIDs
    re.compile(r"[0-9_/=+-]+"),  # numbers, dates, rulers
    re.compile(r".*EXAMPLE.*"),  # keys of documentation
)
#: Which letters often follow each letter in words of European languages.
FOLLOWERS = {
    "a": "bcdefghijlmnopqrstuvy", "b": "aeilorsu", "c": "acehiklortu", "d": "abdehilnorstuw", "e": "abcdefghijklmnopqrstuvwxz",
    "f": "aefilortu", "g": "aeilnorstu", "h": "abceghiklnoprstuvwz", "i": "abcdefgijlmnopqrstuvz", "j": "aeou", "k": "aeilorstu",
    "l": "acdeilmorstuy", "m": "abeimopsu", "n": "abcdefghijklmnopqrstuvwz", "o": "abcdefgijlmnopqrstuvw", "p": "aefhiloprstu", "q": "u",
    "r": "abcdeghiklmnopqrstuvwyz", "s": "abceghijlmopqrstuy", "t": "abceghiklnoprstuvwyz", "u": "abceilmnopqrstvx", "v": "aeio",
    "w": "aehio", "x": "aceilmopqrtv", "y": "eopst", "z": "aceimu",
}
#: A window with fewer other pairs than this is made of words, names or numbers.
LEAST_ODD = 4
PLOGP = [0.0] + [n * log2(n) for n in range(1, WINDOW + 2)]


def _odd(a: str, b: str) -> bool:
    """Whether words and numbers seldom have ``b`` after ``a``; neighbours in the alphabet and marks are never odd."""
    if not (a.isalnum() and b.isalnum()) or ord(b) - ord(a) == 1 or (a.isdigit() and b.isdigit()):
        return False
    return b.lower() not in FOLLOWERS.get(a.lower(), "")


CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
ODD = frozenset(a + b for a in CHARS for b in CHARS if _odd(a, b))


def random_parts(run: str, threshold: float) -> list[tuple[int, int]]:
    """Start and end of the stretches of ``run`` covered by windows of high entropy that are not made of words."""
    counts: dict[str, int] = {}
    total, odd, out = 0.0, 0, []  # total: sum of n log n over the counts
    for end, char in enumerate(run, 1):
        n = counts[char] = counts.get(char, 0) + 1
        total += PLOGP[n] - PLOGP[n - 1]
        odd += run[end - 2 : end] in ODD
        if end > WINDOW:
            old = run[end - WINDOW - 1]
            n = counts[old] = counts[old] - 1
            total -= PLOGP[n + 1] - PLOGP[n]
            odd -= run[end - WINDOW - 1 : end - WINDOW + 1] in ODD
        if end >= WINDOW and odd >= LEAST_ODD and PLOGP[WINDOW] - total >= threshold * WINDOW - 1e-9:
            if out and out[-1][1] >= end - WINDOW:
                out[-1] = (out[-1][0], end)
            else:
                out.append((end - WINDOW, end))
    return out


def find(text: str) -> tuple[list[Span], list[Span]]:
    """The spans of the key patterns, and the further spans of high entropy."""
    base, more = [], []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        base += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    at = 0
    while found := CANDIDATE.match(text, at):
        start, at = found.span(1)
        base += [("access", m.start(), m.end()) for m in ACCESS.finditer(text, start, at) if len(m[0]) >= 20]
        base += [("hex", m.start(), m.end()) for m in HEX.finditer(text, start, at)]
        if not any(p.fullmatch(text, start, at) for p in ALLOWED):
            parts = [
                (m.start() + a, m.start() + b)
                for runs, threshold in CLASSES
                for m in runs.finditer(text, start, at)
                for a, b in random_parts(m[0], threshold)
            ]
            if parts:
                more.append(("entropy", min(a for a, _ in parts), max(b for _, b in parts)))
    return base, apart(more, base)


def secrets(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, n_assign, n_access, n_hex, base_sha256, spans, n_entropy.

    The counts and the digest cover the key patterns; spans lists these and
    the strings found by entropy that touch none of them. A null text counts
    as empty, repeated rows and null keys stay, other columns are dropped.
    """
    fields = [
        *(T.StructField(f"n_{k}", T.LongType()) for k in KINDS[:3]),
        T.StructField("base_sha256", T.StringType()),
        T.StructField("spans", T.StringType()),
        T.StructField("n_entropy", T.LongType()),
    ]

    def row(text: str) -> tuple:
        base, more = find(text)
        counts = [sum(s[0] == k for s in base) for k in KINDS[:3]]
        return *counts, digest(base, KINDS), joined(base + more, KINDS), len(more)

    return with_columns(df, lambda: lambda texts: list(zip(*(row(t or "") for t in texts))), fields, text, [key])
