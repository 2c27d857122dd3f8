"""Ranked lexical search: the documents that match each item's words best.

No index of the documents is built.  An automaton of all the items' terms goes
over each text once and finds every occurrence; a blank on both sides of each
term keeps it from matching inside a word.  One scan counts the documents that
hold each term, a second one scores them.  Each task keeps its best documents
for every item, so little moves between machines."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20  # of items' texts, searched at a time
MATCHES = 2_000_000  # scores added up at a time
NO_ID = (1 << 63) - 1
MERGED = 64
# Letters A-Z become small; digits, letters and all bytes from 0x80 on make up terms.
_NORMAL = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)).lower()


def normal(text: str | None) -> str:
    """The terms between blanks, each byte of theirs as one character."""
    return f" {text or ''} ".encode().translate(_NORMAL).decode("latin-1")


class Items:
    """The terms of some items, and which items hold each one how often."""

    def __init__(self, texts: list[str | None]):
        held = [Counter(normal(text).split(" ")) for text in texts]
        self.terms = sorted({term for terms in held for term in terms} - {""})
        number = {term: i for i, term in enumerate(self.terms)}
        rows = sorted((number[term], item, n) for item, terms in enumerate(held) for term, n in terms.items() if term)
        term, self.item, self.times = np.array(rows, np.int64).reshape(-1, 3).T
        self.n_items, self.first = len(texts), np.searchsorted(term, np.arange(len(self.terms) + 1))

    def counter(self) -> Callable[[str | None], tuple[int, np.ndarray, np.ndarray]]:
        """Function from a text to the number of its terms, and the numbers of
        the items' terms in it with their occurrences."""
        automaton = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            automaton.add_word(f" {term} ", i)
        automaton.make_automaton()

        def count(text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
            text = normal(text)
            letters = np.frombuffer(text.encode("latin-1"), np.uint8) != 32
            found = map(itemgetter(1), automaton.iter(text)) if self.terms else ()
            return int(np.count_nonzero(letters[1:] > letters[:-1])), *np.unique(np.fromiter(found, np.int32), return_counts=True)

        return count


class Best:
    """The ``k`` best documents of each item so far."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items, np.int64)
        self.rows = [np.empty(0, np.int64)] * 3  # item, score, id

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents with their scores for every item."""
        row, item = np.nonzero(scores >= self.least)
        item, score, ids = map(np.concatenate, zip(self.rows, (item, scores[row, item], ids[row]), strict=True))
        order = np.lexsort((ids, -score, item))
        first = np.searchsorted(item[order], np.arange(len(self.least)))
        place = np.arange(len(order)) - first[item[order]]
        self.rows = [values[order[place < self.k]] for values in (item, score, ids)]
        last = order[place == self.k - 1]
        self.least[item[last]] = score[last]


def _search(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """``item`` (its number), ``rank, doc_id, score`` for some items."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of, holding, n_docs, n_terms = shared.value.counter(), np.zeros(len(shared.value.terms), np.int64), 0, 0
        for batch in batches:
            for n, terms, _ in map(of, batch.text):
                holding[terms] += 1
                n_docs, n_terms = n_docs + (n > 0), n_terms + n
        terms = np.flatnonzero(holding)
        yield pd.DataFrame({"term": [-1, -2, *terms], "n": [n_docs, n_terms, *holding[terms]]})

    # As many numbers as the items have terms, whatever the documents.
    counts = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    holding = {-1: 0, -2: 0} | dict(map(tuple, counts))
    n_docs, n_terms = holding[-1], holding[-2]
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(items.terms))], np.int64)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = shared.value
        of, best, waiting, size = items.counter(), Best(items.n_items, k), [], 0
        fan = np.diff(items.first)

        def add_up() -> None:
            ids, spread, terms, times = zip(*waiting, strict=True)
            row = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
            term, tf = np.concatenate(terms), np.concatenate(times).astype(np.int64)
            value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * np.array(spread)[row]))
            held = fan[term]
            at = np.arange(held.sum()) + np.repeat(items.first[term] - (held.cumsum() - held), held)
            scores = np.zeros(len(ids) * items.n_items, np.int64)
            np.add.at(scores, np.repeat(row, held) * items.n_items + items.item[at], np.repeat(value, held) * items.times[at])
            best.add(np.array(ids, np.int64), scores.reshape(len(ids), -1))

        for batch in batches:
            for doc_id, (n, terms, times) in zip(batch.doc_id, map(of, batch.text), strict=True):
                if len(terms):
                    waiting.append((doc_id, 75 + 25 * n * n_docs // n_terms, terms, times))
                    size += int(fan[terms].sum()) + items.n_items
                    if size > MATCHES:
                        add_up()
                        waiting, size = [], 0
        if waiting:
            add_up()
        yield pd.DataFrame(dict(zip(("item", "score", "doc_id"), best.rows, strict=True)))

    found = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInPandas(rate, "item long, score long, doc_id long")
    found = found.withColumn("part", F.spark_partition_id() % MERGED)
    for keys in (["item", "part"], ["item"]):  # in two steps, as every task gives k rows for an item
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` documents with the highest
    score above 0 for each row of ``items`` (``item_id, text``).

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z lose their case.  Rare terms weigh more, and repeats
    in a document count less and less, the sooner the shorter it is.  Equal
    scores go by ascending ``doc_id``, null last.  Null and empty texts match
    nothing.  Rows with the same ``doc_id`` are ranked each; so are items with
    the same ``item_id`` and different texts, while equal items count once."""
    spark, items = docs.sparkSession, items.select("item_id", "text").distinct().checkpoint()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    kind, found = items.schema["item_id"].dataType.simpleString(), None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item long, item_id {kind}")
        ranked = _search(docs, Items([row.text for row in rows]), k).join(F.broadcast(names), "item")
        ranked = ranked.select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found
