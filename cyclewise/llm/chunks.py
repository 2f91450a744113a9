"""Token ids of whole texts from the ids of their space-separated chunks.

Byte-level BPE tokenizers of the GPT-2 family split a text before every
single space that stands between two other visible characters, and never
merge across a split. The ids of such a text are therefore the joined ids of
its chunks, and since words repeat, most chunks have been encoded before.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

#: A space that is always a split: no white space on either side of it.
SPLIT = re.compile(r"(?<=\S) (?=\S)")
#: Longer chunks are encoded but not remembered.
LONGEST = 64
MARKS = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"


class _Irregular(Exception):
    """A chunk at whose edges the text may not be split."""


class ChunkedTexts(dict):
    """Remembers the ids of chunks; ``encode`` maps a piece of text to its ids as bytes.

    At most ``most`` chunks are remembered; then all are forgotten and the
    frequent ones return within a few texts. Keys are chunks without the
    space before them; the value belongs to the chunk with it.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int = 800_000):
        super().__init__()
        self.encode, self.most = encode, most
        self.line_end = encode("\n")
        self.unspaced = lru_cache(1 << 18)(encode)  # marks after a word, and words that begin a line
        self.marks = {mark: encode(mark) for mark in MARKS}

    def __missing__(self, chunk: str) -> bytes:
        mark = self.marks.get(chunk[-1:])
        if mark and chunk[-2:-1].isalpha() and (word := self.get(chunk[:-1])):  # most are a known word and one mark
            return word + mark
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _Irregular
        lines = chunk.split("\n")
        if len(lines) > 1:
            # a line end between two visible characters is always a token of its own
            if not all(line and not line[0].isspace() and not line[-1].isspace() for line in lines):
                return self.encode(" " + chunk)
            return self.line_end.join([self[lines[0]], *map(self.line_start, lines[1:])])
        word = chunk.rstrip(MARKS)
        if word != chunk and word[-1:].isalpha() and len(chunk) <= LONGEST:  # a letter and a mark are always split
            return self[word] + self.unspaced(chunk[len(word) :])
        ids = self.encode(" " + chunk)
        if len(chunk) <= LONGEST:
            if len(self) >= self.most:
                self.clear()
            self[chunk] = ids
        return ids

    def line_start(self, chunk: str) -> bytes:
        """The ids of a chunk with no space before it."""
        if len(chunk) > LONGEST:
            return self.encode(chunk)
        word = chunk.rstrip(MARKS)
        if word != chunk and word[-1:].isalpha():
            return self.unspaced(word) + self.unspaced(chunk[len(word) :])
        return self.unspaced(chunk)

    def ids(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self.encode(first) + b"".join(map(self.__getitem__, rest))
            except _Irregular:
                pass
        first, *rest = SPLIT.split(text)
        known = self.get
        return self.encode(first) + b"".join([known(c) or self._odd(c) for c in rest])

    def _odd(self, chunk: str) -> bytes:
        try:
            return self[chunk]
        except _Irregular:
            return self.encode(" " + chunk)
