"""URL filter: rules on hosts and paths, and glob patterns, tested all at once.

A rule such as ``example.com/news/`` names a host, which stands for its
subdomains too, and the beginning of a path. Rules may hold ``*`` (any
characters of the host, or of the path) and ``?`` (one character). All rules
together form one automaton: each has a bit per character, packed into 64-bit
words, and one shift and two masks per character of a URL advance them all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.llm.batches import with_columns

BLOCK, ALLOW = "block", "allow"
#: Hosts of gambling, pill, adult and advertising sites: their words, with hyphens where whole words are meant.
UNWANTED = [
    "*casino*", "*poker*", "*free-bets*", "*betting*", "*jackpot*",
    "*cheap-pills*", "*viagra*", "*cialis*", "*online-pharmacy*",
    "*porn*", "xxx-*", "*-xxx*",
    "ads-*", "*-ads.*", "ad-track*", "adserver*", "doubleclick*", "click-track*",
]
#: Stands between host and path while matching; neither can hold it.
BOUNDARY = "#"
#: So few remaining URLs are finished one by one, as they are the long ones.
FEW = 8
TOP = np.uint64(63)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


@dataclass
class Automaton:
    """Masks over the packed bits of all rules, one row per byte value.

    Bit i of a rule means that its first i characters have been read.
    ``step`` admits the move to a bit from the one below, ``stay`` keeps a bit.
    """

    step: np.ndarray
    stay: np.ndarray
    begin: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of(rules: list[str]) -> Automaton:
        """The automaton of rules, each a host, or a host and the beginning of a path."""
        anything = np.ones(256, bool)
        within = anything.copy()
        within[ord(BOUNDARY)] = False
        later = np.zeros(256, bool)
        later[0x80:0xC0] = True  # bytes of a character after its first
        steps, stays, begins, ends = [], [], [], []
        for rule in rules:
            host, slash, path = rule.partition("/")
            begins.append(len(steps))
            steps.append(~anything)
            stays.append(within.copy())  # subdomains
            for byte in f".{host}{BOUNDARY}{slash}{path}".encode():
                if byte == ord("*"):
                    stays[-1] = stays[-1] | within
                    continue
                one = within & ~later if byte == ord("?") else np.arange(256) == byte
                steps.append(one)
                stays.append(later.copy() if byte == ord("?") else ~anything)
            stays[-1] = anything
            ends.append(len(steps) - 1)
        size = -(-len(steps) // 64) * 64

        def packed(bits: np.ndarray) -> np.ndarray:
            padded = np.zeros((bits.shape[1], size), bool)
            padded[:, : len(bits)] = bits.T
            return np.packbits(padded, axis=1, bitorder="little").view("<u8")

        begin = np.isin(np.arange(len(steps)), begins)[:, None]
        steps, stays = (np.reshape(rows, (-1, 256)) for rows in (steps, stays))
        return Automaton(packed(steps), packed(stays), packed(begin)[0], np.array(ends, np.int64))

    def finish(self, state: np.ndarray, rest: bytes) -> np.ndarray:
        """The state after ``rest``, with all words of a mask as one integer."""
        def whole(row):
            return int.from_bytes(row.tobytes(), "little")
        masks = {b: (whole(self.step[b]), whole(self.stay[b])) for b in set(rest)}
        bits = whole(state)
        for byte in rest:
            step, stay = masks[byte]
            bits = bits << 1 & step | bits & stay
        return np.frombuffer(bits.to_bytes(state.nbytes, "little"), "<u8")

    def matches(self, urls: list[bytes]) -> np.ndarray:
        """Which rules (columns) fit which URLs (rows), given as host, boundary and path."""
        order = np.array(sorted(range(len(urls)), key=lambda i: -len(urls[i])), np.int64)
        sizes = [len(urls[i]) for i in order]
        starts = np.cumsum([0, *sizes])
        text = np.frombuffer(b"".join([urls[i] for i in order]), np.uint8)
        state = np.tile(self.begin, (len(urls), 1))
        at, n = 0, len(urls)
        while n > FEW:
            now, byte = state[:n], text[starts[:n] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> TOP
            state[:n] = moved & self.step[byte] | now & self.stay[byte]
            at += 1
            while n and sizes[n - 1] <= at:
                n -= 1
        for i in range(n):
            state[i] = self.finish(state[i], urls[order[i]][at:])
        found = np.empty((len(urls), len(self.ends)), bool)
        found[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
        return found


def first_match(rules: list[str]) -> Callable[[], Callable[[list], list[list]]]:
    """A task's function from URLs to the index of the first rule that fits (if none: the number of rules)."""

    def start():
        automaton = Automaton.of(rules)

        def work(urls: list[bytes]) -> list[list[int]]:
            found = np.pad(automaton.matches(urls), ((0, 0), (0, 1)), constant_values=True)
            return [found.argmax(axis=1).tolist()]

        return work

    return start


def judged(df: DataFrame, rules: list[tuple[str, str]], unwanted: list[str] = UNWANTED, key: str = "page_id",
           url: str = "url") -> DataFrame:
    """Whether to keep each URL, by ``rules`` of (verdict, rule) and the patterns ``unwanted``.

    Returns per row ``key``, host, path, rule, verdict (allow or block) and
    pattern. The longest rule that fits decides, the first of equally long
    ones; where none fits, rule is null and a URL is blocked if a pattern of
    ``unwanted`` fits. A rule fits its host and all subdomains if the path
    starts with the rule's path, case and all. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Repeated rows and null
    keys stay; other columns are dropped.
    """
    ordered = sorted(rules, key=lambda r: -len(r[1])) + [(BLOCK, p) for p in unwanted]
    host, path = host_and_path(F.coalesce(F.col(url).cast("string"), F.lit("")))
    parts = df.select(F.col(key), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("_parts", F.concat(F.lit("."), "host", F.lit(BOUNDARY), "path"))
    found = with_columns(parts, first_match([r for _, r in ordered]), [T.StructField("_first", T.IntegerType())],
                         "_parts", [key, "host", "path"], as_bytes=True)
    names = F.array(*[F.lit(r) for _, r in ordered]).cast("array<string>")
    verdicts = F.array(*[F.lit(v) for v, _ in ordered]).cast("array<string>")
    by_rule = F.col("_first") < len(rules)
    return found.select(
        key, "host", "path",
        F.when(by_rule, F.get(names, F.col("_first"))).alias("rule"),
        F.coalesce(F.get(verdicts, F.col("_first")), F.lit(ALLOW)).alias("verdict"),
        F.when(~by_rule, F.get(names, F.col("_first"))).alias("pattern"),
    )
