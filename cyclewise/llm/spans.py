"""Spans of a text as (kind, start, end), in code points with the end exclusive."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def joined(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """kind:start:end of each span, by start, then by the order of ``kinds``."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def digest(spans: list[Span], kinds: tuple[str, ...]) -> str:
    return hashlib.sha256(joined(spans, kinds).encode()).hexdigest()


def apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that share no character with any of ``others``."""
    taken = sorted((a, b) for _, a, b in others)
    out, i = [], 0
    for span in sorted(spans, key=lambda s: s[1]):
        while i < len(taken) and taken[i][1] <= span[1]:
            i += 1
        if i == len(taken) or taken[i][0] >= span[2]:
            out.append(span)
    return out
