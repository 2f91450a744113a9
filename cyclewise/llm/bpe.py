"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a piece of text there is exactly one token with which the
encoding of that prefix ends. A token can end the prefix if it matches the
bytes before the end and may follow the last token of the shorter prefix it
leaves. Storing these last tokens gives the encoding by walking back from the
end, and the table stays valid for every prefix: bytes can be appended, or
changed in the middle, and only the table entries near the change are made
again.

Ids equal those of the usual rank-ordered merging, piece by piece of the
tokenizer's split pattern.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cyclewise.llm.batches import with_columns
from cyclewise.llm.chunks import LONGEST, ChunkedTexts

#: The split pattern that belongs to the 50k vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_TOKEN = -1
#: Above every rank.
UNKNOWN = 1 << 62
#: Prefixes whose last tokens are remembered for later pieces, and the longest piece remembered.
MOST_PREFIXES = 1 << 19
LONGEST_REMEMBERED = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 bytes and id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


class Prefixes:
    """Some bytes with the last token of each of their prefixes."""

    def __init__(self, data: bytes, last: list[int]):
        self.data, self.last = data, last


class PrefixEncoder:
    """Encodes bytes with a ranked vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.reach: dict[bytes, int] = {}  # the longest token by its last two bytes
        for token in ranks:
            self.reach[token[-2:]] = max(len(token), self.reach.get(token[-2:], 1))
        self.known: dict[bytes, list[int]] = {}  # the last tokens of a piece that begins with these bytes
        self.split = lru_cache(None)(self.halves)  # these three hold at most the vocabulary
        self.left_edge = lru_cache(None)(lambda token: self._edge(token, 0))
        self.right_edge = lru_cache(None)(lambda token: self._edge(token, 1))
        self.follows = lru_cache(1 << 19)(self._follows)

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into ``token``; None for a single byte or one that merging never makes."""
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, UNKNOWN), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == UNKNOWN:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts of ``token`` that end at its right (1) or begin at its left (0) edge.

        Each comes with the rank of the merge that makes it part of a longer one.
        """
        out, until = [], UNKNOWN
        while True:
            out.append((self.tokens[token], until))
            halves = self.split(token)
            if halves is None:
                return out
            until, token = token, halves[side]

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before``.

        It may not if merging would first join a part at the end of one with
        a part at the start of the other; of equal ranks the left one merges first.
        """
        if len(self.tokens[token]) > 1 and self.split(token) is None:
            return False
        if before == NO_TOKEN:
            return True
        ranks = self.ranks
        for left, left_until in self.right_edge(before):
            for right, right_until in self.left_edge(token):
                rank = ranks.get(left + right, UNKNOWN)
                if rank < left_until and rank <= right_until and rank != UNKNOWN:
                    return False
        return True

    def _extend(self, data: bytes, last: list[int], stop: int) -> None:
        """Add to ``last`` the last tokens of the next prefixes of ``data``, up to length ``stop``."""
        token_of, follows, reach = self.ranks.get, self.follows, self.reach.get
        for end in range(len(last) + 1, stop + 1):
            longest = reach(data[end - 2 : end], 1) if end > 1 else 1
            for begin in range(end - longest if end > longest else 0, end):
                token = token_of(data[begin:end])
                if token is not None and follows(last[begin - 1] if begin else NO_TOKEN, token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary lacks the byte {data[end - 1]}")

    def prefixes(self, data: bytes) -> Prefixes:
        return self.append(Prefixes(b"", []), data)

    def append(self, known: Prefixes, more: bytes) -> Prefixes:
        """The table of ``known`` followed by ``more``; only new prefixes are computed."""
        data, last = known.data + more, list(known.last)
        self._extend(data, last, len(data))
        return Prefixes(data, last)

    def replace(self, known: Prefixes, start: int, stop: int, new: bytes) -> Prefixes:
        """The table after ``data[start:stop]`` became ``new``.

        Entries before the change stay. After it they are computed until as
        many in a row as the longest token has bytes equal the old ones; all
        further ones depend on these and on unchanged bytes alone.
        """
        data = known.data[:start] + new + known.data[stop:]
        last, shift, same = known.last[:start], stop - start - len(new), 0
        for end in range(start + 1, len(data) + 1):
            self._extend(data, last, end)
            old = end - 1 + shift
            same = same + 1 if end > start + len(new) and known.last[old] == last[-1] else 0
            if same >= self.longest:
                last += known.last[old + 1 :]
                break
        return Prefixes(data, last)

    def ids(self, known: Prefixes) -> list[int]:
        """The encoding, read off the table from the end."""
        out, end = [], len(known.data)
        while end:
            out.append(known.last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece of the split pattern; a piece that is a token stays whole.

        Words share their beginnings, so a piece is appended to the longest
        prefix that an earlier one had in common with it.
        """
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        if len(data) > LONGEST_REMEMBERED:
            return self.ids(self.prefixes(data))
        known, shared = self.known, len(data)
        while shared and data[:shared] not in known:
            shared -= 1
        last = known[data[:shared]][:shared] if shared else []
        self._extend(data, last, len(data))
        if len(known) >= MOST_PREFIXES:
            known.clear()
        for end in range(shared + 1, len(data) + 1):
            known[data[:end]] = last
        return self.ids(Prefixes(data, last))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def text_encoder(encoder: PrefixEncoder, pattern: str = PATTERN) -> ChunkedTexts:
    """Whole texts to ids: each match of ``pattern`` is encoded on its own."""
    pieces = regex.compile(pattern).findall

    def pack(piece: str) -> bytes:
        return array("I", encoder.encode_piece(piece.encode())).tobytes()

    packed = lru_cache(1 << 19)(pack)

    def encode(text: str) -> bytes:
        return b"".join([packed(p) if len(p) <= LONGEST else pack(p) for p in pieces(text)])

    return ChunkedTexts(encode)


@lru_cache(1)
def _encoder_at(path: str) -> tuple[PrefixEncoder, ChunkedTexts]:
    """The encoder of a rank file; a worker process keeps it, and what it remembers, for its next tasks."""
    encoder = PrefixEncoder(read_ranks(os.path.expandvars(path)))
    return encoder, text_encoder(encoder)


def encode_and_decode(df: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, n_tokens, ids_sha256 and decoded_sha256.

    ids_sha256 is the digest of the ids as little-endian unsigned 32-bit
    integers, decoded_sha256 that of the bytes they decode to. A null text
    counts as empty. Repeated rows and null keys are kept as they are, and
    other columns are dropped. ``ranks_path`` must be readable on every
    executor.
    """
    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]

    def start():
        encoder, texts_to_ids = _encoder_at(ranks_path)
        ids_of = texts_to_ids.ids

        def work(texts):
            counts, digests, decoded = [], [], []
            for text in texts:
                ids = ids_of(text or "")
                counts.append(len(ids) // 4)
                digests.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(np.frombuffer(ids, "<u4").tolist())).hexdigest())
            return counts, digests, decoded

        return work

    return with_columns(df, start, fields, text, keep=[key])
