"""Shared pieces: reading a collection and running Python over whole texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CACHED = 250_000
_space_run = re.compile(r"\s ").search


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the data set folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_function(spark: SparkSession, returns: str, start: Callable, *shared) -> Callable[[Column], Column]:
    """A column function that works on one whole text at a time.

    ``start(*shared)`` runs on the executors and gives the function from a
    text (null: empty) to the values of the struct ``returns``.  ``shared`` is
    broadcast, so its size must be bounded."""
    schema = T.StructType.fromDDL(returns)
    sent = spark.sparkContext.broadcast(shared)

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = start(*sent.value)
        for texts in batches:
            yield pd.DataFrame([of(text or "") for text in texts], columns=schema.names)

    return F.pandas_udf(apply, schema)


def slices(batches: Iterator[pd.Series], rows: int = 2_000) -> Iterator[pd.Series]:
    """The same texts, ``rows`` at a time at most, to bound memory."""
    for texts in batches:
        for at in range(0, len(texts), rows):
            yield texts[at : at + rows]


class Cache(dict):
    """Results of ``compute`` by key, so that each distinct word is worked out
    once per process.  Holds two generations of ``size`` entries at most: the
    keys in use move to the new one, and the rest go with the old one."""

    def __init__(self, compute: Callable, size: int = CACHED):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def spaced_pieces(text: str) -> tuple[str, list[str]]:
    """Cut a text before every space that ends no run of blanks.

    Gives the first piece, and the others without their leading space.  A
    tokenizer whose split pattern takes a space only together with what
    follows it gives the same tokens for the pieces as for the whole text."""
    words = text.split(" ")
    if _space_run(text):
        pieces, piece = [], words[0]
        for word in words[1:]:
            if not piece or piece[-1].isspace():
                piece += " " + word
            else:
                pieces.append(piece)
                piece = word
        words = [*pieces, piece]
    return words[0], words[1:]


class WordRows:
    """Numbers worked out once for each distinct word of a task, as an array
    with a row per word.  ``compute`` gets new words in bulk.  Starts afresh
    once it holds more than ``size`` words."""

    def __init__(self, compute: Callable[[list], np.ndarray], size: int = CACHED):
        self.compute, self.size = compute, size
        self.rows, self.row_of = compute([]), {}

    def add(self, texts: Iterable[list]) -> None:
        """Make sure that every word of ``texts`` has its row."""
        if len(self.row_of) > self.size:
            self.rows, self.row_of = self.rows[:0], {}
        if new := list({word for words in texts for word in words} - self.row_of.keys()):
            self.row_of.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.rows = np.concatenate([self.rows, self.compute(new)])

    def of(self, words: list) -> np.ndarray:
        return self.rows[np.fromiter(map(self.row_of.__getitem__, words), np.int64, len(words))]


def in_fold(key: Column, folds: int) -> Column:
    """Whether a row is held out: the CRC-32 of its id's text divides by
    ``folds``.  A null id is never held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))
