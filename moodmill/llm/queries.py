"""Jobs over the ``documents`` and ``embeddings`` tables of a data set folder.

Each takes ``(spark, root)`` and gives one row per document (or as its
docstring says), with digests in place of long results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import (
    byte_bpe,
    languages,
    lexical,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    simhash,
    suffix_tree,
    toxicity,
    whitening,
)
from moodmill.llm.texts import in_fold, read
from moodmill.llm.token_counts import token_counter

CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    count = token_counter(spark, tokenizer_file("byte_bpe_50k.json"))
    counted = read(spark, root, "documents").select("doc_id", count(F.col("text")).alias("n"))
    return counted.select("doc_id", "n.*", (F.col("n.n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encode, decode = byte_bpe.encoder(spark, ranks), byte_bpe.decoder(ranks)
    encoded = read(spark, root, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    cut = packing.cut_pieces(spark, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    pieces = docs.select("doc_id", F.explode(cut(F.col("text"))).alias("p"))
    return packing.pack(
        pieces.select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"))
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per piece of a document with its sequence and offset there."""
    return packed_pieces(spark, read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and the verdict of the quality rules."""
    judged = quality.judged(read(spark, root, "documents"))
    return judged.select(
        *("doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split())
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five rows with the highest inner product for every 50th vector."""
    return neighbours.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes left of every document without passages that occur elsewhere."""
    spans = repeats.repeated_spans(read(spark, root, "documents").select("doc_id", "text"))
    cut = spans.select("doc_id", F.octet_length("text").alias("n"), repeats.remover()("text", "spans").alias("r"))
    return cut.select(
        "doc_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_bytes"),
        "r.n_removed",
        "r.n_spans",
        F.sha2("r.kept", 256).alias("kept_sha256"),
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> tuple:
    """Trained on the labelled documents outside the held-out fifth."""
    labels = read(spark, root, "labels")
    return toxicity.train(docs, labels.where(~in_fold(F.col("doc_id"), 5)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, by a model that has not seen
    the held-out fifth."""
    docs = read(spark, root, "documents")
    score = toxicity.scorer(spark, toxicity_model(spark, docs, root))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), 5).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash.grouped(read(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, by a model of nine tenths of them."""
    held_out = in_fold(F.col("doc_id"), 10)
    scores = suffix_tree.score(read(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model of four fifths of them."""
    docs, held_out = read(spark, root, "documents"), in_fold(F.col("doc_id"), 5)
    model = languages.train(docs.where(~held_out), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    named = docs.select("doc_id", held_out.alias("held_out"), languages.identifier(spark, model)("text").alias("r"))
    return named.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on its eight main components, each with variance 1."""
    rows, model = whitening.whiten(read(spark, root, "embeddings"))
    n, error, explained = (0, 0.0, []) if model is None else (
        model.n, model.identity_error, (model.variances / (model.trace or 1)).tolist()
    )
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    entries = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return entries.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return lexical.search(read(spark, root, "documents"), read(spark, root, "benchmark"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of all sources."""
    mixed = mixing.mix(read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
