"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which one
forward pass over the whole word gives; a text is its words.  Probabilities are learned by
expectation-maximisation from a bounded sample of each language's documents."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.texts import WordRows, slices

TRAINING_ROWS = 2_000  # of each language
LEARNED_BYTES = 64  # longer words are learned from in runs of this length
SCALED = 16  # bytes after which small numbers are scaled up again
CELLS = 4_000_000  # of the lattice at a time
ROUNDS = 4
UNSEEN = 1e-3
UNKNOWN = "und"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_letter = regex.compile(r"\p{L}").search


class Pieces:
    """The vocabulary's pieces and every single byte, found by their hashes."""

    def __init__(self, words: list[bytes]):
        by_size: dict[int, list] = {}
        for word in {*words, *(bytes([b]) for b in range(256))} - {b""}:
            by_size.setdefault(len(word), []).append(word)
        self.longest = max(by_size)
        self.keys, self.first, n = [], [], 0
        for size in range(1, self.longest + 1):
            rows = np.frombuffer(b"".join(by_size.get(size, [])), np.uint8).reshape(-1, size)
            key = np.zeros(len(rows), np.uint64)
            for column in rows.T:
                key = key * _BASE + column + np.uint64(1)
            self.keys.append(np.sort(key))
            self.first.append(n)
            n += len(key)
        self.n = n  # this number stands for "no piece"; its probability is 0

    def lattice(self, words: np.ndarray) -> list[np.ndarray]:
        """For equally long words (rows of bytes): by size, the piece at each start."""
        width, found = words.shape[1], []
        key = np.zeros(words.shape, np.uint64)
        for size in range(1, min(self.longest, width) + 1):
            starts = width - size + 1
            key = key[:, :starts] * _BASE + words[:, size - 1 :] + np.uint64(1)
            keys = self.keys[size - 1]
            at = np.searchsorted(keys, key)
            known = keys[np.minimum(at, len(keys) - 1)] == key if len(keys) else np.zeros(key.shape, bool)
            found.append(np.where(known, at + self.first[size - 1], self.n))
        return found


def log_chances(lattice: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """Log probability of each whole word, with a column per language."""
    n, width = lattice[0].shape
    ahead, logs = np.ones((width + 1, n, chances.shape[1])), np.zeros((n, chances.shape[1]))
    for end in range(1, width + 1):
        ahead[end] = 0
        for size, pieces in enumerate(lattice[:end], 1):
            own = pieces[:, end - size]
            if size == 1 or (own < len(chances) - 1).any():
                ahead[end] += ahead[end - size] * chances[own]
        if end % SCALED == 0:
            scale = ahead[end].copy()
            ahead[max(0, end - len(lattice)) : end + 1] /= scale
            logs += np.log(scale)
    return logs + np.log(ahead[width])


def expected_counts(lattice: list[np.ndarray], chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each piece is used in short words, every segmentation counted
    by its probability in one language."""
    n, width = lattice[0].shape
    ahead, behind, counts = np.zeros((width + 1, n)), np.zeros((width + 1, n)), np.zeros(len(chances))
    ahead[0] = behind[width] = 1
    for end in range(1, width + 1):
        for size, pieces in enumerate(lattice[:end], 1):
            ahead[end] += ahead[end - size] * chances[pieces[:, end - size]]
    for start in reversed(range(width)):
        for size, pieces in enumerate(lattice[: width - start], 1):
            rest = chances[pieces[:, start]] * behind[start + size]
            behind[start] += rest
            counts += np.bincount(pieces[:, start], ahead[start] * rest / ahead[width] * weights, len(chances))
    return counts


def by_length(words: list[str], most: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and bytes (after a space), for each length, some at a time.
    With ``most``, longer words come as several runs."""
    runs = []
    for i, word in enumerate(words):
        text = b" " + word.encode()
        step = most or len(text)
        runs += [(i, text[at : at + step]) for at in range(0, len(text), step)]
    sizes = np.array([len(run) for _, run in runs])
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        for picked in np.array_split(same, len(same) * int(size) ** 2 // CELLS + 1):
            if len(picked):
                rows = np.frombuffer(b"".join(runs[k][1] for k in picked), np.uint8).reshape(-1, size)
                yield np.array([runs[k][0] for k in picked]), rows


def learn_chances(pieces: Pieces, words: list[str], counts: np.ndarray) -> np.ndarray:
    """One language's piece probabilities from its words and their counts."""
    lattices = [(pieces.lattice(rows), counts[numbers]) for numbers, rows in by_length(words, LEARNED_BYTES)]
    even = np.full(pieces.n + 1, 1 / pieces.n)
    even[-1] = 0
    chances = even
    for _ in range(ROUNDS):
        used = sum(expected_counts(lattice, chances, weights) for lattice, weights in lattices)
        chances = (1 - UNSEEN) * used / used.sum() + UNSEEN * even
    return chances


def train(docs: DataFrame, rank_file: str, rows: int = TRAINING_ROWS) -> tuple[list[str], list[bytes], np.ndarray]:
    """Languages, vocabulary and probabilities (a column for each language),
    learned from the ``text`` and ``lang`` of ``docs``.

    Uses all documents of a language that has ``rows`` at most, and about
    ``rows`` of any other, picked by a hash of their id.  So a rare language is
    learned beside a frequent one.  Documents without an id, a language or a
    word are left out."""
    with open(rank_file, "rb") as file:
        vocabulary = [base64.b64decode(line.split()[0]) for line in file.read().splitlines() if line]
    usable = docs.where("doc_id is not null and lang is not null and text is not null")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("size"))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53 * F.col("size") < rows
    sample = usable.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang")
    sample = sample.where(drawn | (F.col("size") <= rows))
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word <> ''")
    counts = words.groupBy("lang", "word").count().checkpoint()
    pieces, learned = Pieces(vocabulary), {}
    for (lang,) in counts.select("lang").distinct().orderBy("lang").collect():  # one at a time, to bound memory
        own = counts.where(F.col("lang") == lang).select("word", "count").orderBy("word").toPandas()
        learned[lang] = learn_chances(pieces, list(own.word), own["count"].to_numpy())
    return list(learned), vocabulary, np.array([*learned.values()]).reshape(len(learned), pieces.n + 1).T


def identifier(
    spark: SparkSession, model: tuple[list[str], list[bytes], np.ndarray]
) -> Callable[[Column], Column]:
    """Column function: struct ``lang, score`` of a whole text; the score is
    the language's probability given the text, all languages alike before.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.  Ties go to the first name."""
    shared = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, vocabulary, chances = shared.value
        pieces = Pieces(vocabulary)

        def rate(words: list[str]) -> np.ndarray:
            found = np.zeros((len(words), len(languages)))
            for numbers, rows in by_length(words):
                found[numbers] = log_chances(pieces.lattice(rows), chances)
            return found

        known = WordRows(rate)
        for texts in slices(batches):
            usable = [text.lower().split() if languages and text and _letter(text) else [] for text in texts]
            known.add(usable)
            answers = []
            for words in usable:
                total = known.of(words).sum(axis=0)
                best = int(total.argmax()) if words else 0
                answers.append((languages[best], float(1 / np.exp(total - total[best]).sum())) if words else (UNKNOWN, 0.0))
            yield pd.DataFrame(answers, columns=["lang", "score"])

    return F.pandas_udf(identify, "lang string, score double")
