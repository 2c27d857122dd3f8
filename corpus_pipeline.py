"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before kept, and gives a DataFrame.  All but the last give the columns of
``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import quality, queries, repeats, simhash, toxicity
from moodmill.llm.texts import read
from moodmill.session import new_work_dir


PASSAGE_WORDS = 50
PASSAGE_BYTES = 240  # fifty words take more in nearly any text


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, null and empty texts among them."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not.  A null text is
    rated like an empty one."""
    score = toxicity.scorer(spark, queries.toxicity_model(spark, docs, sf_dir))
    return docs.where(score(F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies.  Texts without a word
    are copies of each other."""
    return simhash.keep_one(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of fifty words or more that occur elsewhere, in this text or
    another, out of the texts.  No copy of them stays.  Documents stay, even if
    nothing is left of their text; null texts stay null."""
    return repeats.without_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences.  A null or empty
    text is its end token alone."""
    return queries.packed_pieces(spark, docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; each one's rows are written to the
    shared work folder and read again by the next."""
    docs, folder = read(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
