"""Near copies by SimHash: 64-bit fingerprints of word shingles, linked where
they differ in few bits.

Multi-index hashing finds the links.  Fingerprints are cut into two halves.  If
two differ in at most two bits, their first halves differ in one bit at most or
their second halves are equal.  So each fingerprint looks up the small Hamming
ball around its first half, and its second half as it is, and whole distances
are checked for what the tables return."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.texts import text_function
from moodmill.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HALF = 32
_BLOCK = 1 << 16


def simhash(text: str, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint (as a signed number) of lower-cased words between blanks."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles: Iterable[bytes] = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    if len(words) < size:
        shingles = iter([b" ".join(words)])
    hashes, ones, n = map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, _BLOCK), ">u8")):
        ones += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        n += len(block)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint(spark: SparkSession, size: int = SHINGLE_WORDS) -> Callable[[Column], Column]:
    """Column function: the fingerprint of a whole text; 0 without a word."""
    of = text_function(spark, "f long", lambda: lambda text: (simhash(text, size),))
    return lambda text: of(text)["f"]


def near_pairs(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``src < dst`` of the distinct values of ``f`` that differ in one
    or two bits."""
    first = F.shiftrightunsigned("f", HALF)
    second = F.col("f").bitwiseAND((1 << HALF) - 1)
    ball = [first, *(first.bitwiseXOR(F.lit(1 << bit)) for bit in range(HALF))]
    # The second half's keys are negative, to keep both tables in one.
    table = fingerprints.select(F.col("f").alias("dst"), F.explode(F.array(first, -second - 1)).alias("key"))
    probes = fingerprints.select(F.col("f").alias("src"), F.explode(F.array(*ball, -second - 1)).alias("key"))
    close = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MAX_BITS
    same = probes["key"] == table["key"]
    return probes.join(table, same & (F.col("src") < F.col("dst")) & close).select("src", "dst").distinct()


def grouped(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, f, component_id`` of every row: its fingerprint and the
    smallest id among the documents it is linked to, directly or through
    others.  Texts without a word have fingerprint 0 and are linked like any
    other.  A group whose ids are all null has a null component."""
    marked = docs.select("doc_id", fingerprint(docs.sparkSession, size)(F.col("text")).alias("f")).checkpoint()
    nodes = marked.groupBy("f").agg(F.min("doc_id").alias("label")).checkpoint()
    components = connected_components(nodes.withColumnRenamed("f", "id"), near_pairs(nodes.select("f")))
    named = components.select(F.col("id").alias("f"), F.col("label").alias("component_id"))
    return marked.join(named, "f").select("doc_id", "f", "component_id")


def keep_one(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` (any columns, ``doc_id`` and ``text`` among them)
    with one left of each group of near copies: that with the smallest id, and
    of rows with the same id the one with the least text hash."""
    key = F.xxhash64("text")
    marked = docs.select("doc_id", key.alias("key"), fingerprint(docs.sparkSession, size)(F.col("text")).alias("f"))
    marked = marked.checkpoint()
    # A null id comes last, so that its row stays only if the group has no other.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")).alias("first")
    nodes = marked.groupBy("f").agg(first).checkpoint()
    chosen = connected_components(nodes.select(F.col("f").alias("id"), F.col("first").alias("label")), near_pairs(nodes.select("f")))
    chosen = chosen.select("label.doc_id", "label.key").distinct()
    same = docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (key == chosen["key"])
    own = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    rows = docs.join(chosen, same, "left_semi").withColumn(own, key)
    return rows.dropDuplicates(["doc_id", own]).drop(own)
