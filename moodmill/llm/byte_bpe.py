"""Byte-level BPE: exact encoding in linear time, and decoding.

Longest vocabulary matches at every byte come from one pass of an Aho-Corasick
automaton (bytes stand as Latin-1 characters).  The encoder takes the longest
match and steps back to shorter ones until each token fits its predecessor.
Two adjacent tokens fit if no merge across their border would have come before
the merges inside them; a sequence of fitting tokens is the one that merging
gives."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.texts import Cache, spaced_pieces

# The published split pattern of these vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_PAIRS = 400_000
ROWS = 500  # ids sent back at a time, to bound memory


class BytePairs:
    """A vocabulary of byte strings, each with its rank (its id)."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.rank = {base64.b64decode(word): int(rank) for word, rank in lines}
        self.word = {rank: word for word, rank in self.rank.items()}
        self.sizes = {rank: len(word) for rank, word in self.word.items()}
        self.matches = ahocorasick.Automaton()
        for word, rank in self.rank.items():
            self.matches.add_word(word.decode("latin-1"), rank)
        self.matches.make_automaton()
        self.shorter = lru_cache(maxsize=None)(self.shorter)
        self.halves = lru_cache(maxsize=None)(self.halves)
        self.fits = lru_cache(maxsize=MAX_PAIRS)(self.fits)

    def shorter(self, token: int) -> int | None:
        """The longest other token that this one starts with."""
        word = self.word[token]
        return next((self.rank[word[:n]] for n in range(len(word) - 1, 0, -1) if word[:n] in self.rank), None)

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        word = self.word[token]
        for n in range(1, len(word)):
            left, right = self.rank.get(word[:n], token), self.rank.get(word[n:], token)
            if left < token and right < token and self.fits(left, right, token):
                return left, right
        return None

    def fits(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether merging keeps the two tokens apart, merges of rank
        ``before`` and later left out.  Undoes the latest merge of the two,
        again and again, and looks for an earlier one across the border."""
        while True:
            if self.rank.get(self.word[left] + self.word[right], before) < before:
                return False
            inner, outer = self.halves(left), self.halves(right)
            if inner and (left > right or not outer):
                before, left = left, inner[1]
            elif outer:
                before, right = right + 1, outer[0]
            else:
                return True

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if piece in self.rank:
            return [self.rank[piece]]
        sizes, fits, shorter, longest = self.sizes, self.fits, self.shorter, {}
        for end, token in self.matches.iter(piece.decode("latin-1")):
            longest[end + 1 - sizes[token]] = token
        usable, tokens, at, whole = bytearray(b"\1" * (len(piece) + 1)), [], 0, len(piece)
        token = longest.get(0)
        while at < whole:
            while token is not None:
                end = at + sizes[token]
                if usable[end] and (not tokens or fits(tokens[-1], token)):
                    tokens.append(token)
                    at, token = end, longest.get(end)
                    break
                token = shorter(token)
            else:
                usable[at] = 0
                token = tokens.pop()
                at -= sizes[token]
        return tokens


@lru_cache(maxsize=1)
def _process_encoder(rank_file: bytes, pattern: str) -> Callable[[str], np.ndarray]:
    pairs, pieces = BytePairs(rank_file), regex.compile(pattern).findall

    def packed(text: str) -> bytes:
        found = chain.from_iterable(pairs.encode(piece.encode()) for piece in pieces(text))
        return np.fromiter(found, np.int32).tobytes()

    known = Cache(lambda word: packed(" " + word))

    def encode(text: str) -> np.ndarray:
        first, rest = spaced_pieces(text)
        return np.frombuffer(packed(first) + b"".join(map(known.__getitem__, rest)), np.int32)

    return encode


def encoder(spark: SparkSession, rank_file: str) -> Callable[[Column], Column]:
    """Column function: token ids (``array<int>``) of a whole text.

    Special tokens' strings count as text.  A null or empty text has no ids."""
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = _process_encoder(ranks.value, PATTERN)
        for texts in batches:
            for at in range(0, len(texts), ROWS):
                yield pd.Series([ids(text or "") for text in texts[at : at + ROWS]], dtype=object)

    return F.pandas_udf(encode, "array<int>")


def decoder(rank_file: str) -> Callable[[Column], Column]:
    """Column function: the bytes that an array of token ids stands for, by
    SQL functions alone.  Null ids give no bytes, like ids that the vocabulary
    does not have."""
    with open(rank_file, "rb") as file:
        word = {int(rank): base64.b64decode(word) for word, rank in map(bytes.split, file)}
    # One literal that the planner splits once; a list of columns would take seconds.
    table = F.split(F.lit(" ".join(word.get(rank, b"").hex() for rank in range(max(word) + 1))), " ")
    return lambda ids: F.coalesce(
        F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")), F.lit(b"")
    )
