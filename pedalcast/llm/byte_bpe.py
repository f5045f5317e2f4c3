"""Byte-level BPE by prefix dynamic programming.

For every prefix of a byte string exactly one token can end its encoding. The encoder stores
that token for each prefix: the token t ending at byte j is the one whose start i has a last
token that stays apart from t when the merge rules run over both. Following the last tokens
back from the end gives the encoding. Appending bytes only adds entries, and after an edit the
entries before it still hold, so both are exact without starting again.

Null texts encode as empty texts; an empty text has no ids and decodes to no bytes.
"""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distinct text chunks whose ids a task remembers before it starts afresh.
CACHED_CHUNKS = 300_000
_SPACES = re.compile(r"\s\s")
_NEVER = 1 << 62


class PrefixEncoder:
    """Encodes byte strings with a vocabulary of ranks (lower ranks merge first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.token = {rank: token for token, rank in ranks.items()}
        halves = {token: self._halves(token) for token in ranks}
        #: Tokens that the merge rules reach, and the two parts of their last merge.
        self.halves = {ranks[t]: h for t, h in halves.items() if h is not None}
        self.length = {rank: len(self.token[rank]) for rank in self.halves}
        automaton = ahocorasick.Automaton()
        for rank in self.halves:
            automaton.add_word(self.token[rank].decode("latin-1"), rank)
        automaton.make_automaton()
        self.matches = automaton.iter
        self._apart: dict[tuple[int, int], bool] = {}

    def _halves(self, token: bytes) -> tuple[int, int] | None:
        """The last two parts that merge into ``token``; () for a byte, None if it is never made."""
        if len(token) == 1:
            return ()
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            made = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            at = made.index(best := min(made))
            if best == _NEVER:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens, side by side, encode as these two tokens.

        The merges that built the tokens are undone from the latest back. At each state the
        parts that touch must not merge before either is taken up by its own token.
        """
        a, b, a_taken, b_taken, apart = left, right, _NEVER, _NEVER, True
        while True:
            joined = self.ranks.get(self.token[a] + self.token[b], _NEVER)
            if joined < a_taken and joined <= b_taken:  # of equal merges the left one comes first
                apart = False
                break
            a_halves, b_halves = self.halves[a], self.halves[b]
            if b_halves and (not a_halves or b >= a):
                b_taken, b = b, b_halves[0]
            elif a_halves:
                a_taken, a = a, a_halves[1]
            else:
                break
        if len(self._apart) >= 500_000:
            self._apart.clear()
        self._apart[left, right] = apart
        return apart

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """Last tokens of all prefixes of ``data``, where ``last`` holds those of its first bytes.

        ``extend([], data)`` starts anew; pass an earlier result after appending bytes, or its
        entries before the first changed byte after an edit.
        """
        last = list(last)
        apart, length, done = self._apart, self.length, len(last)
        # Each byte as one character, since the automaton searches strings.
        for end, token in self.matches(data.decode("latin-1"), max(0, done - self.longest)):
            if end < done:
                continue
            if start := end + 1 - length[token]:
                pair = last[start - 1], token
                valid = apart.get(pair)
                if not (self.stay_apart(*pair) if valid is None else valid):
                    continue
            last.append(token)
            done += 1
        return last

    def encode(self, data: bytes) -> list[int]:
        """The ids of one piece; a piece that is itself a token is that token."""
        if data in self.ranks:
            return [self.ranks[data]]
        last, end, ids = self.extend([], data), len(data), []
        while end:
            ids.append(last[end - 1])
            end -= len(self.token[ids[-1]])
        return ids[::-1]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """The vocabulary in a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@functools.lru_cache(maxsize=2)
def _tokens(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(content).items()}


@functools.lru_cache(maxsize=2)
def _encoder(content: bytes) -> PrefixEncoder:
    return PrefixEncoder(parse_ranks(content))


class _Chunks(dict):
    """Ids of stretches of whole pieces, as little-endian unsigned 32-bit integers, worked out when first met."""

    def __init__(self, encoder: PrefixEncoder, pattern: str, most: int = CACHED_CHUNKS):
        self.encoder, self.split, self.most = encoder, regex.compile(pattern).findall, most

    def __missing__(self, chunk: str) -> bytes:
        pieces = self.split(chunk)
        if len(pieces) > 1:
            ids = b"".join(map(self.__getitem__, pieces))
        else:
            ids = array("I", self.encoder.encode(chunk.encode())).tobytes()
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.most:
            self.clear()
        if _SPACES.search(text):
            # Runs of white space depend on what follows them: split by the pattern itself.
            return b"".join(map(self.__getitem__, self.split(text)))
        # A single space always opens the piece after it, so a text can be cut before each.
        first, *others = text.split(" ")
        return b"".join([self[first], *map(self.__getitem__, [" " + x for x in others])])


def _decode(token: dict[int, bytes], ids: bytes | None) -> bytes:
    return b"".join(map(token.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encoder(rank_file: bytes, pattern: str, decode: bool = False, cached_chunks: int = CACHED_CHUNKS) -> Callable[[str | Column], Column]:
    """A column function from texts to a struct with their ``ids``, little-endian unsigned 32-bit integers.

    ``rank_file`` is the content of the vocabulary file and ``pattern`` the regular expression
    whose matches are encoded separately. It must let a space open the piece that follows it.
    With ``decode`` the struct also has ``decoded``, the bytes that the ids stand for. A task
    remembers the ids of about ``cached_chunks`` words; fewer take less memory and more time.
    """

    @F.pandas_udf("ids binary, decoded binary" if decode else "ids binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tool = _encoder(rank_file)
        chunks = _Chunks(tool, pattern, cached_chunks)
        for texts in batches:
            for start in range(0, len(texts), 1000):
                found = pd.DataFrame({"ids": [chunks.encode(text) if text else b"" for text in texts.iloc[start : start + 1000]]})
                if decode:
                    found["decoded"] = [_decode(tool.token, ids) for ids in found["ids"]]
                yield found

    return encode


def decoder(rank_file: bytes) -> Callable[[str | Column], Column]:
    """A column function from ids (as :func:`encoder` writes them) to the text's bytes."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = _tokens(rank_file)
        for rows in batches:
            yield pd.Series([_decode(token, ids) for ids in rows], dtype=object)

    return decode
