"""Token counts of whole texts, without moving a word between machines.

Two lookups answer nearly every word: a table of the words that are frequent
in the tokenizer's own training data (its vocabulary), broadcast with their
lengths, and a cache in each Python process for all others.  Only words new to
a process are encoded."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from moodmill.llm.texts import Cache, spaced_pieces, text_function


def frequent_lengths(tokenizer: Tokenizer) -> tuple[str, bytes]:
    """Vocabulary entries that start with a space, without it, joined by the
    zero character, and a byte with the length in tokens for each."""
    vocabulary = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())])
    words = sorted({w[1:] for w in vocabulary if w[:1] == " " and not w[1:2].isspace() and w.isprintable()} - {""})
    found = tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
    return "\0".join(words), bytes(len(e) for e in found)


@lru_cache(maxsize=1)
def counter(definition: str, words: str, lengths: bytes) -> Callable[[str], tuple[int, int]]:
    """Function from a text to its bytes and tokens; its cache lives as long
    as the process."""
    encode = Tokenizer.from_str(definition).encode
    frequent = dict(zip(words.split("\0"), lengths, strict=True))

    def length(word: str) -> int:
        return frequent.get(word) or len(encode(" " + word, add_special_tokens=False))

    known = Cache(length)

    def count(text: str) -> tuple[int, int]:
        first, rest = spaced_pieces(text)
        n = len(encode(first, add_special_tokens=False)) + sum(map(known.__getitem__, rest))
        return len(text.encode()), n

    return count


def token_counter(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """Column function: struct ``n_bytes, n_tokens`` of a whole text.

    ``tokenizer_file`` is a byte-level BPE definition whose pattern joins a
    space to the word after it.  Counts are those of the tokenizer itself on
    the whole text, without added special tokens; a special token's own string
    in the text counts as that token.  A null or empty text has 0 of both."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return text_function(
        spark, "n_bytes long, n_tokens long", counter, tokenizer.to_str(), *frequent_lengths(tokenizer)
    )
