"""Language model: a probabilistic suffix tree over words and their spelling.

A text is a sequence of lower-case words and one end token, each spelled out in
bytes.  The tree keeps the contexts (the last bytes before a symbol, back to
the word's start) whose next symbol differs enough from what the shorter
contexts say.  A symbol's probability comes from the longest context that the
tree has, smoothed by the shorter ones.

A whole token's probability is its share of the training tokens, smoothed by
the tree's probability of its spelling, which counts as much as there are
distinct tokens.  So known words keep their weight, and new ones still get a
fair probability.  After the token before it, a token's probability is its
share of the tokens seen there, smoothed by the probability just described; a
text's first token comes after an end token.  The plain unigram score, which
knows no order, is given to compare with.

Counts and tree are spread over the tasks, whatever their size.  Texts and
words are dealt into groups; each group asks once for every distinct key that it
holds, so no count is left out and a frequent key is no burden.  Keys travel as
sorted arrays, and answers come back in the same order."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPTH = 5
DIVERGENCE = 10.0
SMOOTHING = 2.0
ADDED = 0.1  # to each word's count in the unigram score
VARIETY = 0.75  # n tokens after a word count as n ** VARIETY different ones
GROUP_TEXTS = 2_500
GROUP_WORDS = 100_000
END = b"\n"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def numbered(texts: Iterable[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct tokens, the number of each token in turn, and tokens by text."""
    number_of: defaultdict = defaultdict()
    number_of.default_factory = number_of.__len__
    rows = []
    for text in texts:
        words = tokens(text)
        rows.append(np.fromiter(map(number_of.__getitem__, words), np.int64, len(words)))
    return [*number_of], np.concatenate(rows), np.array([len(row) for row in rows])


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word, 42) for word in words], np.uint64)


def pair_keys(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A key of every token with the one before it.  Each text ends in an end
    token, so the first of the next one comes after that."""
    own = keys[numbers]
    return np.roll(own, 1) * _MIX + own


def pair_counts(keys: np.ndarray, training: pd.Series, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs, their number in training, and each token's place there."""
    pairs, at = np.unique(keys, return_inverse=True)
    n = np.bincount(at, np.repeat(training.to_numpy(float), lengths), len(pairs))
    return pairs, n.astype(np.int64), at


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` of all texts, with ``n`` from the ``training`` ones only; each
    task counts before anything moves."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                words, numbers, lengths = numbered(batch.text)
                n = np.bincount(numbers, np.repeat(batch.training.to_numpy(float), lengths), len(words))
                yield pd.DataFrame({"word": words, "n": n.astype(np.int64)})

    counts = docs.select("text", "training").mapInPandas(count, "word binary, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def packed(values: np.ndarray) -> bytes:
    """Eight-byte numbers, all their first bytes first: sorted ones compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(parts: Iterable[bytes], kind: type) -> np.ndarray:
    rows = [np.frombuffer(part, np.uint8).reshape(8, -1).T for part in parts]
    return np.ascontiguousarray(np.concatenate(rows)).view(kind).ravel()


def in_ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where sorted keys are cut into ``ranges`` equal stretches of all keys."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(1, ranges, dtype=np.uint64))


def windows(words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol of the words with the ``DEPTH`` bytes before it, packed into
    a number, and how many each word has.

    A word starts behind a blank, with zeros before it, and ends in a blank."""
    text = [bytes(DEPTH - 1) + b" " + word + (b"" if word == END else b" ") for word in words]
    lengths = np.fromiter(map(len, text), np.int64, len(text))
    symbols = np.frombuffer(b"".join(text), np.uint8).astype(np.int64)
    keys = symbols.copy()
    for back in range(1, DEPTH + 1):
        keys[back:] += symbols[:-back] << 8 * back
    place = np.arange(len(symbols)) - np.repeat(lengths.cumsum() - lengths, lengths)
    return keys[place >= DEPTH], lengths - DEPTH


def symbol_chances(symbols: np.ndarray, n: np.ndarray, sizes: Iterable[int], before: np.ndarray | float) -> np.ndarray:
    """The tree's probability of each of the ``windows``, seen ``n`` times in
    training, by contexts of these ``sizes``; ``before`` is that by shorter ones.

    A context that does not pass the test leaves the shorter one's chances.
    All windows that share the shortest context must be there."""
    chance = np.broadcast_to(before, len(symbols))
    for size in sizes:
        keys, first, at = np.unique(last(size, symbols), return_index=True, return_inverse=True)
        seen, shorter = np.bincount(at, n, len(keys)), chance[first]
        _, context = np.unique(keys >> 8, return_inverse=True)
        total = np.bincount(context, seen)
        share = np.maximum(seen, 1) / np.maximum(total, 1)[context]
        differs = np.bincount(context, seen * np.log(share / shorter)) > (DIVERGENCE if size else -1)
        smoothed = (seen + SMOOTHING * shorter) / (total[context] + SMOOTHING)
        chance = np.where(differs[context], smoothed, shorter)[at]
    return chance


def last(size: int, symbols: np.ndarray) -> np.ndarray:
    """The symbols with only the last ``size`` bytes of their contexts."""
    return symbols & ((1 << 8 * (size + 1)) - 1)


def spell(words: DataFrame, distinct: int) -> DataFrame:
    """``word, n, spelled`` of distinct words: the log10 of the tree's
    probability of their spelling."""
    parts = distinct // GROUP_WORDS + 1
    parted = words.select(F.pmod(F.xxhash64("word"), F.lit(parts)).alias("part"), "word", "n")

    def count(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct windows in order of their owner, that is the task of the last
        two bytes of context; their numbers, owners, and each window's place."""
        keys, lengths = windows(group.word)
        found, at = np.unique(keys, return_inverse=True)
        n = np.bincount(at, np.repeat(group.n.to_numpy(), lengths), len(found)).astype(np.int64)
        owner = (found >> 8 & 0xFFFF) * 40_503 % 65_536 % parts
        order = np.argsort(owner, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return found[order], n[order], owner[order], place[at]

    def shortest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, lengths = windows(batch.word)
            n = np.bincount(last(1, keys), np.repeat(batch.n.to_numpy(), lengths), 1 << 16).astype(np.int64)
            yield pd.DataFrame({"symbol": np.flatnonzero(n), "n": n[n > 0]})

    # Contexts of one byte at most: 65,536 numbers, whatever the words.
    counts = words.select("word", "n").mapInPandas(shortest, "symbol long, n long")
    counts = counts.groupBy("symbol").agg(F.sum("n").alias("n")).toPandas()
    numbers = np.zeros(1 << 16)
    numbers[counts.symbol.to_numpy(np.int64)] = counts.n
    start = symbol_chances(np.arange(1 << 16), numbers, (0, 1), 1 / 256)

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        keys, n, owner, _ = count(group)
        owners, first = np.unique(owner, return_index=True)
        pieces = [[packed(piece) for piece in np.split(values, first[1:])] for values in (keys, n)]
        return pd.DataFrame({"part": group.part.iloc[0], "owner": owners, "symbols": pieces[0], "n": pieces[1]})

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        symbols, at = np.unique(unpacked(asked.symbols, np.int64), return_inverse=True)
        n = np.bincount(at, unpacked(asked.n, np.int64))
        chances = symbol_chances(symbols, n, range(2, DEPTH + 1), start[last(1, symbols)])[at]
        ends = asked.symbols.str.len().cumsum().to_numpy() // 8
        chances = [packed(piece) for piece in np.split(chances, ends[:-1])]
        return pd.DataFrame({"part": asked.part, "owner": asked.owner, "chances": chances})

    def add_up(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        *_, place = count(group)
        _, lengths = windows(group.word)
        logs = np.log10(unpacked(answers.sort_values("owner").chances, float))[place]
        spelled = np.add.reduceat(logs, lengths.cumsum() - lengths)
        return pd.DataFrame({"word": group.word, "n": group.n, "spelled": spelled})

    asked = parted.groupBy("part").applyInPandas(ask, "part long, owner long, symbols binary, n binary")
    answers = asked.groupBy("owner").applyInPandas(answer, "part long, owner long, chances binary")
    both = parted.groupBy("part").cogroup(answers.groupBy("part"))
    return both.applyInPandas(add_up, "word binary, n long, spelled double")


def after_word(together: np.ndarray, before: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Log10 probability of tokens seen ``together`` times after a token that
    has ``before`` tokens after it, from the log10 ``alone`` of their own."""
    weight = np.maximum(before, 1) ** VARIETY
    seen = np.log10(together + weight * 10**alone, where=together > 0, out=np.log10(weight) + alone)
    return np.where(before > 0, seen - np.log10(before + weight), alone)


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Scores every text with a model of the texts where ``training`` holds.

    Gives ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for
    each row; ``n_known`` tokens occur in training.  ``base_score`` sums the
    log10 of each token's smoothed share of all training tokens, ``score`` is
    the model's log10 probability of the text.  A null text counts as empty:
    its end token alone.  Without training texts every symbol is as likely."""
    groups = docs.count() // GROUP_TEXTS + 1
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group")
    # Ids travel as strings: pandas would round large ones beside a null.
    id_type = docs.schema["doc_id"].dataType
    training = F.coalesce(training, F.lit(False)).alias("training")
    texts = docs.select(group, F.col("doc_id").cast("string").alias("doc_id"), "text", training)

    words = word_counts(texts).checkpoint()
    n, known, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count("*")).first()
    total, prior = n + ADDED * (known + 1), max(known, 1)
    key = F.xxhash64("word")
    place = F.shiftright(F.shiftrightunsigned(key, 32) * groups, 32).alias("range")
    table = spell(words, distinct).select(place, key.alias("key"), "n", "spelled")

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        words, numbers, lengths = numbered(group.text)
        keys = word_keys(words)
        pairs, own, _ = pair_counts(pair_keys(keys, numbers), group.training, lengths)
        keys, cuts = np.sort(keys), in_ranges(pairs, groups)
        columns = {"words": (keys, in_ranges(keys, groups)), "pairs": (pairs, cuts), "own": (own, cuts)}
        pieces = {name: [packed(piece) for piece in np.split(values, at)] for name, (values, at) in columns.items()}
        return pd.DataFrame({"group": group.group.iloc[0], "range": np.arange(groups)} | pieces)

    def answer(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        table = table.assign(key=table.key.to_numpy(np.int64).view(np.uint64)).sort_values("key")
        rows = np.searchsorted(table.key.to_numpy(), unpacked(asked.words, np.uint64))
        _, at = np.unique(unpacked(asked.pairs, np.uint64), return_inverse=True)
        together = np.bincount(at, unpacked(asked.own, np.int64)).astype(np.int64)[at]
        words, pairs = (asked[name].str.len().cumsum().to_numpy()[:-1] // 8 for name in ("words", "pairs"))
        columns = {"n": (table.n.to_numpy(np.int64)[rows], words), "spelled": (table.spelled.to_numpy(float)[rows], words)}
        columns["together"] = together, pairs
        pieces = {name: [packed(piece) for piece in np.split(values, ends)] for name, (values, ends) in columns.items()}
        return pd.DataFrame({"group": asked.group, "range": asked.range} | pieces)

    def rate(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        words, numbers, lengths = numbered(group.text)
        keys, answers = word_keys(words), answers.sort_values("range")
        row = np.empty(len(keys), np.int64)
        row[np.argsort(keys)] = np.arange(len(keys))
        count, spelled = unpacked(answers.n, np.int64)[row], unpacked(answers.spelled, float)[row]
        base = np.log10((count + ADDED) / total)
        # In logarithms, as a long word's own chance can be too small for a number.
        own = np.logaddexp2(np.log2(np.maximum(count, 1e-300)), (np.log10(prior) + spelled) / np.log10(2)) * np.log10(2)
        own -= np.log10(n + prior)
        *_, at = pair_counts(pair_keys(keys, numbers), group.training, lengths)
        together, before = unpacked(answers.together, np.int64)[at], np.roll(count[numbers], 1)
        columns = {"n_known": (count > 0).astype(np.int64)[numbers], "base_score": base[numbers]}
        columns["score"] = after_word(together, before, own[numbers])
        starts = lengths.cumsum() - lengths
        sums = {name: np.add.reduceat(values, starts) for name, values in columns.items()}
        return pd.DataFrame({"doc_id": group.doc_id, "n_tokens": lengths, "train_tokens": n} | sums)

    asked = texts.groupBy("group").applyInPandas(ask, "group long, range long, words binary, pairs binary, own binary")
    # Every word of the table is in some text, so every range of the table is asked for.
    answers = asked.groupBy("range").cogroup(table.groupBy("range"))
    answers = answers.applyInPandas(answer, "group long, range long, n binary, spelled binary, together binary")
    columns = "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    rated = texts.groupBy("group").cogroup(answers.groupBy("group")).applyInPandas(rate, columns)
    return rated.select(F.col("doc_id").cast(id_type).alias("doc_id"), *rated.columns[1:])
