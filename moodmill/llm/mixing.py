"""Mixing sources to target weights, in whole passes and by hash threshold.

A source's target is a number of words.  What it holds once or twice over goes
in whole; for the rest, documents are taken in order of a hash of their id and
text, without sorting them.  A histogram of words by the first bits of the hash
shows the bucket in which the budget runs out.  Only that bucket is looked at
again, by the next bits, until a single hash value is left: the border.

Everything is SQL functions; documents are never moved between machines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
SHARE = 1.5  # of all words
MOST = 2  # times a source's words
BITS, LEVELS = 10, 6
BROADCAST_BYTES = 32 << 20


def word_count(text: Column) -> Column:
    """Words between blanks (space, tab to carriage return); null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")).cast("long")


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    ``share`` of all words is dealt out by weight.  The weights repeat over the
    sources in order of code points, null last.  A source stops at ``most``
    times its size, and the others share the excess by weight."""
    inside = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sorted_ = sizes.orderBy(F.asc_nulls_last("source"))
    placed = sorted_.select("source", "source_size", F.spark_partition_id().alias("part"), inside.alias("place")).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    parts = placed.groupBy("part").agg(F.count("*").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("first") + F.col("place"), F.lit(len(weights))).cast("int"))
    weighed = placed.join(F.broadcast(parts), "part").select("source", "source_size", weight.alias("weight"))
    full, level = F.col("source_size") * most, -1.0
    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    following = 0.0
    while following > level:  # each time, those that are full by now leave the rest to the others
        level = following
        is_full = full <= F.col("weight") * level
        spent, open_ = weighed.agg(F.sum(F.when(is_full, full)), F.sum(F.when(~is_full, F.col("weight")))).first()
        following = (budget - (spent or 0)) / open_ if open_ else level
    return weighed.select("source", "source_size", F.least(full.cast("double"), F.col("weight") * level).alias("target"))


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, part, taken`` of every row.

    The mix takes ``copies`` whole copies of a document and, of one at the
    border, its first ``part`` words more, so that each source meets its target
    to the word; ``taken`` counts the words of both.  Rows with the same id and
    text are taken alike: at the border, each gives an equal part.  The choice
    depends on the rows alone, not on their order.  A null text is empty; null
    is a source like any other; no rows give no rows."""
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS * LEVELS)
    marked = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")).checkpoint()

    def histogram(rows: DataFrame, level: int) -> DataFrame:
        bucket = F.shiftright("key", BITS * (LEVELS - level)).alias("bucket")
        return rows.groupBy("source", bucket).agg(
            F.sum("size").alias("words"), F.min("key").alias("border"), F.max("key").alias("last")
        )

    buckets = histogram(marked, 1).checkpoint()
    wanted = targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    words, size = F.floor("target"), F.greatest("source_size", F.lit(1))
    wanted = wanted.withColumns({"copies": F.floor(words / size), "rest": words % size}).checkpoint()
    name_bytes = wanted.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 100)).first()[0] or 0

    def beside(rows: DataFrame, table: DataFrame, also: Column | None = None, how: str = "inner") -> DataFrame:
        """The rows with those of ``table`` for their source, which stay where
        they are unless there are very many sources."""
        table = F.broadcast(table) if name_bytes <= BROADCAST_BYTES else table
        same = F.col("r.source").eqNullSafe(F.col("t.source"))
        return rows.alias("r").join(table.alias("t"), same if also is None else same & also, how)

    border, rows = wanted.select("source", "rest"), marked
    for level in range(1, LEVELS + 1):
        up_to = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        summed = beside(buckets, border).select("r.*", "t.rest").withColumn("end", F.sum("words").over(up_to))
        start = F.col("end") - F.col("words")
        found = summed.where((start <= F.col("rest")) & (F.col("rest") < F.col("end")))
        found = found.withColumn("rest", F.col("rest") - start).drop("end").checkpoint()
        if found.where("border < last").isEmpty():
            break
        border = found.select("source", "rest")
        inside = F.shiftright("r.key", BITS * (LEVELS - level)) == F.col("t.bucket")
        rows = beside(rows, found.select("source", "bucket"), inside).select("r.*").checkpoint()
        buckets = histogram(rows, level + 1)

    border = found.select("source", "border", "words", F.col("rest").alias("left"))
    wanted = beside(wanted, border, how="left").select("r.*", "t.border", "t.words", "t.left")
    more = F.when(F.col("key") == F.col("border"), F.expr("size * left div words")).otherwise(0)
    copies = F.col("copies") + F.when(F.col("key") < F.col("border"), 1).otherwise(0)
    mixed = beside(marked, wanted).select("r.*", *(f"t.{c}" for c in wanted.columns if c != "source"))
    mixed = mixed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), more.alias("part"))
    return mixed.withColumn("taken", F.col("size") * F.col("copies") + F.col("part"))
