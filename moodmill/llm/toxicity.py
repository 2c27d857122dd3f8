"""Toxicity: logistic regression on hashed word n-grams and skip-grams,
trained by follow-the-regularised-leader with a rate for each weight."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.texts import Cache, text_function

BITS = 20
TRAINING_ROWS = 10_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 3.0, 1.0, 4.0, 1.0
_words = re.compile(r"\w+").findall
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hash(word: str) -> int:
    value = 0xCBF29CE484222325
    for byte in word.encode():
        value = (value ^ byte) * 0x100000001B3 & 0xFFFFFFFFFFFFFFFF
    return value


_hashes = Cache(_word_hash)


def features(text: str) -> np.ndarray:
    """Slots of a whole text's words, neighbouring pairs, and pairs with one
    word between them."""
    words = np.fromiter(map(_hashes.__getitem__, _words(text.lower())), np.uint64)
    pairs = (words[:-1] * np.uint64(3) + words[1:], words[:-2] * np.uint64(5) + words[2:] + np.uint64(1))
    return (np.concatenate([words, *pairs]) * _MIX >> np.uint64(64 - BITS)).astype(np.int64)


def learn(examples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots with a weight, their weights and the bias, from pairs of a text's
    distinct slots and its label.

    L1 keeps a weight at zero until its evidence is strong, so the model stays
    small.  Without examples every text scores close to 0."""
    if not examples:
        return np.array([], np.int64), np.array([]), -35.0
    size = (1 << BITS) + 1  # the last slot is the bias
    z, squares = np.zeros(size), np.zeros(size)

    def weights(slots: np.ndarray) -> np.ndarray:
        penalty = np.where(slots < size - 1, L1, 0)
        shrunk = np.sign(z[slots]) * np.maximum(np.abs(z[slots]) - penalty, 0)
        return -shrunk / ((BETA + np.sqrt(squares[slots])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            slots, label = np.append(examples[i][0], size - 1), examples[i][1]
            w = weights(slots)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate_change = (np.sqrt(squares[slots] + gradient**2) - np.sqrt(squares[slots])) / ALPHA
            z[slots] += gradient - rate_change * w
            squares[slots] += gradient**2
    w = weights(np.arange(size))
    slots = np.flatnonzero(w[:-1])
    return slots, w[slots], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """The model learned from ``labels`` (``doc_id, toxic``) and their texts.

    Uses ``rows`` labelled documents at most, picked by a hash of their id.
    Null labels and ids are left out."""
    spark = docs.sparkSession
    picked = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    slots = text_function(spark, "slots binary", lambda: lambda text: (np.unique(features(text)).tobytes(),))
    examples = texts.select("doc_id", "toxic", slots(F.col("text"))["slots"].alias("slots"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat([pd.DataFrame({"doc_id": [], "toxic": [], "slots": []}), *batches])
        found = found.sort_values(["doc_id", "toxic", "slots"])
        pairs = [(np.frombuffer(s, np.int64), int(y)) for s, y in zip(found.slots, found.toxic, strict=True)]
        where, values, bias = learn(pairs)
        yield pd.DataFrame({"slots": [where], "weights": [values], "bias": [bias]})

    model = examples.repartition(1).mapInPandas(fit, "slots array<long>, weights array<double>, bias double").first()
    return (np.array(model.slots, np.int64), np.array(model.weights), model.bias) if model else learn([])


def _scorer(slots: np.ndarray, values: np.ndarray, bias: float) -> Callable[[str], tuple[float]]:
    weights = np.zeros(1 << BITS)
    weights[slots] = values

    def score(text: str) -> tuple[float]:
        found = features(text)
        found = np.unique(found[weights[found] != 0])
        return (float(1 / (1 + np.exp(-np.clip(weights[found].sum() + bias, -35, 35)))),)

    return score


def scorer(spark: SparkSession, model: tuple[np.ndarray, np.ndarray, float]) -> Callable[[Column], Column]:
    """Column function: probability from 0 to 1 that a whole text is toxic.

    A null or empty text gets the score that the bias alone gives."""
    score = text_function(spark, "score double", _scorer, *model)
    return lambda text: score(text)["score"]
