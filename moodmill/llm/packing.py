"""Packing documents into training sequences of a fixed length.

Best-fit decreasing over the whole collection: the longest pieces go first,
each into the open sequence with the least room that still takes it.  Pieces
of one length are alike, so the plan needs only how many there are of each
length (at most one number per token of a sequence).  It handles a whole batch
of equal pieces and equal sequences at a time, and its size depends on the
sequence length, not on the number of documents."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodmill.llm.texts import Cache

CAPACITY = 4096
PIECES = 400_000  # distinct matches of the pattern that a process remembers


class WordEncoder:
    """Packed token ids of a text, for a lower-casing tokenizer that drops
    white space: each match of its pattern goes to the BPE model alone, once
    per process.  A text with a special token's string goes to the tokenizer."""

    def __init__(self, definition: str):
        tokenizer, parts = Tokenizer.from_str(definition), json.loads(definition)
        self.tokenize, self.merge = tokenizer.encode, tokenizer.model.tokenize
        self.specials = regex.compile("|".join(regex.escape(t["content"]) for t in parts["added_tokens"]) or "$^")
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # Byte-level alphabet: visible Latin-1 characters stand for themselves, the other bytes follow from 256.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in visible]
        self.letters = {byte: 256 + i for i, byte in enumerate(others)}
        self.pieces, self.words = Cache(self.piece, PIECES), Cache(self.word)

    def piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.letters)
        return b"".join([token.id.to_bytes(4, "little") for token in self.merge(letters)])

    def word(self, word: str) -> bytes:
        word = unicodedata.normalize("NFC", word)
        # One character at a time where the lower case depends on the neighbours.
        lower = "".join(map(str.lower, word)) if "\u03a3" in word else word.lower()
        return b"".join(map(self.pieces.__getitem__, self.split.findall(lower)))

    def encode(self, text: str) -> bytes:
        if self.specials.search(text):
            return np.array(self.tokenize(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _process_encoder(definition: str, end: int) -> Callable[[str], bytes]:
    encode, last = WordEncoder(definition).encode, end.to_bytes(4, "little")
    return lambda text: encode(text) + last


def cut_pieces(spark: SparkSession, tokenizer_file: str, end: int, capacity: int = CAPACITY) -> Callable[[Column], Column]:
    """Column function: the pieces of a whole text as an array of structs
    ``piece, start, length, ids``; ``ids`` holds little-endian 32-bit ids.

    The tokenizer must compose characters, lower-case, and drop white space.
    ``end`` follows the text's own ids.  Only a longer document is cut, into
    pieces of ``capacity`` ids and a rest.  A null or empty text is ``end``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode, step = _process_encoder(shared.value, end), 4 * capacity
        for texts in batches:
            packed = (encode(text or "") for text in texts)
            yield pd.Series([[ids[i : i + step] for i in range(0, len(ids), step)] for ids in packed], dtype=object)

    cut_ids = F.pandas_udf(cut, "array<binary>")
    return lambda text: F.transform(
        cut_ids(text),
        lambda ids, i: F.struct(
            i.alias("piece"),
            (i * F.lit(capacity).cast("long")).alias("start"),
            (F.octet_length(ids) / 4).cast("long").alias("length"),
            ids.alias("ids"),
        ),
    )


class Room:
    """Segment tree over remaining capacities: which ones have open sequences."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        at = room + self.leaves
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] | self.open[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of ``length`` or more."""
        at = length + self.leaves
        while not self.open[at]:
            while at % 2:  # a right child: go on from the parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.open[2 * at])
        return at - self.leaves


class Placement(NamedTuple):
    """Pieces ``first_rank`` and on of ``length`` fill sequences
    ``sequence`` and on from ``offset``, ``each`` of them per sequence."""

    length: int
    first_rank: int
    sequence: int
    offset: int
    each: int


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """The best-fit decreasing plan for ``counts`` pieces by length.

    Sequences with the same room are kept as runs of numbers.  A length ends
    inside one run at most, so it adds a few runs, and a run is used again
    only once its room has at least halved: the plan has at most about
    ``4 * capacity * log2(capacity)`` placements."""
    room, runs, used, plan = Room(capacity), {}, 0, []

    def put(left: int, first: int, n: int) -> None:
        if left and n:
            runs.setdefault(left, []).append((first, n))
            room.set(left, True)

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            left = room.tightest(length)
            if left is None:
                left = capacity
                first, n = used, -(-(total - rank) // (capacity // length))
                used += n
            else:
                first, n = runs[left].pop()
                room.set(left, bool(runs[left]))
            each = left // length
            full, rest = divmod(min(total - rank, n * each), each)
            plan.append(Placement(length, rank, first, capacity - left, each))
            put(left - each * length, first, full)
            if rest:
                put(left - rest * length, first + full, 1)
            put(left, first + full + bool(rest), n - full - bool(rest))
            rank += full * each + rest
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to
    ``capacity``; sequences have no gaps.  Ties go either way; columns of the
    two names are replaced.  An empty table stays empty."""
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kept = pieces.select(F.struct(*own).alias("row"), F.col("length").cast("long").alias("length")).checkpoint()
    # Number the pieces of each length: within parts first, so that a length that many share is no one task's work.
    kept = kept.select("row", "length", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    parts = kept.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("at")) - 1
    ranked = kept.withColumn("rank", within).join(before, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))

    plan = best_fit(dict(parts.groupBy("length").agg(F.sum("n")).collect()), capacity)
    table = np.array(sorted(plan), np.int64).reshape(-1, len(Placement._fields))
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        lengths, ranks, sequences, offsets, each = shared.value.T
        starts = np.searchsorted(lengths, np.arange(capacity + 2))
        for length, rank in batches:
            length, rank = length.to_numpy(), rank.to_numpy()
            low, high = starts[length], starts[length + 1]
            while (open_ := high - low > 1).any():  # binary search for the last placement that starts at the rank or before
                middle = (low + high) // 2
                right = open_ & (ranks[np.minimum(middle, len(ranks) - 1)] <= rank)
                low, high = np.where(right, middle, low), np.where(open_ & ~right, middle, high)
            row, slot = np.divmod(rank - ranks[low], each[low])
            yield pd.DataFrame({"sequence_id": sequences[low] + row, "offset": offsets[low] + slot * length})

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    return ranked.select("row", placed("length", "rank").alias("place")).select("row.*", "place.*")
