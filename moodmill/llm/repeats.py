"""Repeated passages: every byte of a string of ``length`` bytes that starts
anywhere else as well.

Works on suffixes that start at chosen places.  In the first three quarters (the
reach) of every string, the place with the least hash of the bytes after it is
chosen; equal strings choose the same place.  So a string's repeats are found
among the suffixes that share their first quarter, and only the stretch around
those that any two places share needs to be compared.

Each task sorts its suffixes and sends them as front-coded runs (the length
shared with the suffix before, and the rest).  The runs are merged by a loser
tree that keeps the shared lengths and never compares those bytes again.

A prefix at very many places (a footer after different texts, say) would be too
much for one task.  Its strings are counted by their hashes instead, which Spark
adds up before it exchanges them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 400
GRAM = 32
RUN_SUFFIXES = 20_000
PART_SUFFIXES = 20_000
CROWD = 20_000  # most places of one prefix whose suffixes are merged; strings of others are counted
COUNTED_STRETCHES = 4_000
BLOCK_BYTES = 1 << 16  # short texts are hashed together up to this size
_PLACE_BITS = 31  # for texts of any size
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_BACK = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(0).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


class Hashes:
    """Hashes of any stretch of a text, from one running sum."""

    def __init__(self, text: bytes):
        codes, bits = _CODES[np.frombuffer(text, np.uint8)], max(12, len(text).bit_length())
        self.back = _powers(_BACK, bits)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes * _powers(_BASE, bits)[: len(text)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        return (found ^ found >> np.uint64(32)) * _MIX

    def grams(self, n: int) -> np.ndarray:
        """Hashes of the ``GRAM`` bytes from each of the first ``n`` places."""
        found = self.sums[GRAM : GRAM + n] - self.sums[:n]
        found *= self.back[:n]
        found ^= found >> np.uint64(32)
        found *= _MIX
        return found


def reach(length: int) -> int:
    """In how many of a string's first bytes its place is chosen."""
    return length * 3 // 4


def places(texts: Iterable[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Chosen places of each text, the first and last start of the strings that
    chose each, the hash of the suffix's shared part, and that of the whole
    stretch that these strings cover.  Short texts are worked on together."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_BYTES:
            yield from _places(block, length)
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield from _places(block, length)


def _places(texts: list[bytes], length: int) -> list[tuple[np.ndarray, ...]]:
    sizes = np.array([len(text) for text in texts])
    strings, ends = np.maximum(sizes - length + 1, 0), sizes.cumsum()
    if not strings.any():
        return [(np.array([], np.int64),) * 3 + (np.array([], np.uint64),) * 2] * len(texts)
    ahead, hashes = reach(length), Hashes(b"".join(texts))
    least = hashes.grams(ends[-1] - length + ahead)
    least >>= np.uint64(_PLACE_BITS)
    least <<= np.uint64(_PLACE_BITS)
    least |= np.arange(len(least), dtype=np.uint64)
    width = 1
    while width < ahead:  # least of each stretch, its width doubled until it is ahead
        step = min(width, ahead - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # No string reaches from one text into the next.
    starts = np.arange(strings.sum()) + np.repeat(ends - sizes - strings.cumsum() + strings, strings)
    chosen = (least[starts] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    turns = np.append(0, np.flatnonzero(chosen[1:] != chosen[:-1]) + 1)
    at, first, last = chosen[turns], starts[turns], starts[np.append(turns[1:], len(starts)) - 1]
    stretch = hashes.of(first, last + length) + (at - first).astype(np.uint64) * _MIX + (last - first).astype(np.uint64)
    prefix, cuts = hashes.of(at, at + length - ahead), [0, *np.searchsorted(first, ends).tolist()]
    found = []
    for begin, low, high in zip((ends - sizes).tolist(), cuts, cuts[1:], strict=False):
        own = slice(low, high)
        found.append((at[own] - begin, first[own] - begin, last[own] - begin, prefix[own], stretch[own]))
    return found


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common start, of which ``known`` bytes need no look."""
    end = min(len(a), len(b))
    while known < end and a[known : known + 32] == b[known : known + 32]:
        known += 32
    while known < end and a[known] == b[known]:
        known += 1
    return min(known, end)


def merge(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of ``(length shared with the one before, string)``.

    Gives run, place in it and the length shared with the string given before.
    Each waiting string knows what it shares with the last winner.  Of two, the
    one that shares more comes first; only equal ones are compared, from there."""
    n = max(len(runs), 1)
    at, shared, losers = [0] * n, [0] * n, [-1] * n

    def wins(a: int, b: int) -> bool:
        if at[b] >= len(runs[b]):
            return True
        if at[a] >= len(runs[a]):
            return False
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        x, y = runs[a][at[a]][1], runs[b][at[b]][1]
        common = shared_length(x, y, shared[a])
        first = x[common : common + 1] <= y[common : common + 1]
        shared[b if first else a] = common
        return first

    def play(player: int) -> int:
        """From a leaf up; waits at a node that nobody has come to yet."""
        node = (player + n) // 2
        while node and player >= 0:
            if losers[node] < 0 or not wins(player, losers[node]):
                player, losers[node] = losers[node], player
            node //= 2
        return player

    winner = -1
    for player in range(len(runs)):
        winner = play(player)
    while winner >= 0 and at[winner] < len(runs[winner]):
        yield winner, at[winner], shared[winner]
        at[winner] += 1
        if at[winner] < len(runs[winner]):
            shared[winner] = runs[winner][at[winner]][0]
        winner = play(winner)


def repeated_starts(rows: pd.DataFrame, shared: np.ndarray, length: int) -> np.ndarray:
    """For suffixes in sorted order, which strings that start at it or before,
    within the reach, occur more than once (by the distance in bytes).

    ``rows`` has ``before`` (bytes ahead of the place), ``suffix`` and ``n``
    (times that the stretch occurs); ``shared`` is the length in common with
    the suffix before."""
    most = reach(length)
    longest, shortest = rows.before.str.len().to_numpy(), length - rows.suffix.str.len().to_numpy()
    ahead = np.frombuffer(b"".join(b[::-1].ljust(most, b"\0") for b in rows.before), np.uint8).reshape(-1, most)
    left, repeated = np.zeros(len(rows), np.uint64), np.zeros((len(rows), most), bool)
    powers, many = _powers(_BASE, 12), rows.n.to_numpy() > 1
    for back in range(most):
        if back:
            left = left + _CODES[ahead[:, back - 1]] * powers[back]
        own = np.flatnonzero((shortest <= back) & (back <= longest))
        same_right = np.cumsum(shared < length - back).astype(np.uint64)
        _, which, times = np.unique(left[own] + same_right[own] * _MIX, return_inverse=True, return_counts=True)
        repeated[own, back] = many[own] | (times[which] > 1)
    return repeated


def _merged(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated strings of each stretch of one part, as pairs of first and last
    start relative to the place."""
    rows = rows.sort_values(["run", "turn"], ignore_index=True)
    runs, numbers = [], []
    for _, run in rows.groupby("run", sort=False):
        suffix, strings = b"", []
        for kept, rest in zip(run.shared, run.suffix, strict=True):
            suffix = suffix[:kept] + rest
            strings.append((kept, suffix))
        runs.append(strings)
        numbers.append(run.index.to_numpy())
    order = [(numbers[run][turn], runs[run][turn][1], shared) for run, turn, shared in merge(runs)]
    merged = rows.iloc[[i for i, _, _ in order]].assign(suffix=[s for _, s, _ in order])
    repeated = repeated_starts(merged, np.array([shared for _, _, shared in order]), length)
    edges = np.diff(np.pad(repeated[:, ::-1], ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    spans = (np.stack([first + 1, end], axis=1) - reach(length)).astype(np.int32)
    cuts = np.searchsorted(row, np.arange(1, len(merged)))
    return pd.DataFrame({"stretch": merged.stretch.to_numpy(), "spans": [s.ravel() for s in np.split(spans, cuts)]})


def _wanted(batches: Iterator[pd.DataFrame], length: int) -> Iterator[tuple]:
    """The wanted stretches of each text: the text, place, first and last start,
    hashes of prefix and stretch, and how often it occurs."""
    for batch in batches:
        texts = [text.encode() for text in batch.text]
        for text, found, stretches, times in zip(texts, places(texts, length), batch.stretches, batch.times, strict=True):
            wanted = dict(zip(stretches, times, strict=True))
            for at, first, last, prefix, stretch in zip(*(x.tolist() for x in _signed(found)), strict=True):
                if n := wanted.pop(stretch, 0):
                    yield text, at, first, last, prefix, stretch, n


def _strings(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Hashes of all strings of the wanted stretches, in order, and the first one's
    start relative to the place."""
    names, found, hashed = ["stretch", "n", "first", "strings"], [], None
    for text, at, first, last, _, stretch, n in _wanted(batches, length):
        if text is not hashed:
            hashed, hashes = text, Hashes(text)
        starts = np.arange(first, last + 1)
        found.append((stretch, n, first - at, hashes.of(starts, starts + length).view(np.int64)))
        if len(found) >= COUNTED_STRETCHES:
            yield pd.DataFrame(found, columns=names)
            found = []
    if found:
        yield pd.DataFrame(found, columns=names)


def _counted(texts: DataFrame, length: int) -> DataFrame:
    """``stretch, spans`` as :func:`_merged` gives them, from counts of hashes."""
    rows = texts.mapInPandas(partial(_strings, length=length), "stretch long, n long, first int, strings array<long>")
    strings = rows.select("stretch", "n", "first", F.posexplode("strings").alias("turn", "string"))
    repeated = strings.groupBy("string").agg(F.sum("n").alias("all")).where("all > 1").select("string")
    starts = strings.join(repeated, "string").select("stretch", (F.col("first") + F.col("turn")).alias("start"))
    each = F.transform(F.collect_list("start"), lambda start: F.array(start, start))
    return starts.groupBy("stretch").agg(F.flatten(each).alias("spans"))


def _runs(batches: Iterator[pd.DataFrame], length: int, parts: int) -> Iterator[pd.DataFrame]:
    """Sorted, front-coded runs of the wanted suffixes of each text.

    Prefixes are dealt into ``parts``.  Each part is read on its own, so a suffix
    is coded after the one before it in the same part."""
    names = ["part", "stretch", "n", "before", "suffix"]
    found, run = [], TaskContext.get().partitionId() << 32

    def coded() -> pd.DataFrame:
        rows = pd.DataFrame(found, columns=names).sort_values("suffix")
        rows = rows.sort_values("part", kind="stable", ignore_index=True)
        shared = [shared_length(a, b, 0) for a, b in zip([b"", *rows.suffix[:-1]], rows.suffix, strict=True)]
        shared = np.where(rows.part.diff() == 0, shared, 0)
        rest = [s[k:] for s, k in zip(rows.suffix, shared, strict=True)]
        return rows.assign(suffix=rest, shared=shared, run=run, turn=np.arange(len(rows)))

    for text, at, first, last, prefix, stretch, n in _wanted(batches, length):
        found.append((prefix % parts, stretch, n, text[first:at], text[at : last + length]))
        if len(found) >= RUN_SUFFIXES:
            yield coded()
            found, run = [], run + 1
    if found:
        yield coded()


def _signed(found: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return tuple(x.view(np.int64) for x in found)


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``doc_id, text, spans`` of every row: the starts of repeated strings of
    ``length`` bytes as pairs of first and last (null or empty: none).  Other columns are in the
    struct ``rest``.  Prefixes at more than ``crowd`` places are counted, not merged.

    Matches never cross texts; the same row twice repeats itself.  Rows are
    told apart by id and text; null ids and texts are fine."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = [F.struct(*others).alias("rest")] if others else []
    keyed = docs.select("doc_id", "text", *rest, F.xxhash64("doc_id", "text").alias("key"))

    def choose(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = map(_signed, places(((text or "").encode() for text in texts), length))
            yield pd.DataFrame([(at, prefix, stretch) for at, _, _, prefix, stretch in rows], columns=["at", "prefix", "stretch"])

    chosen = F.pandas_udf(choose, "at array<int>, prefix array<long>, stretch array<long>")
    marks = keyed.select("doc_id", "key", chosen("text").alias("p")).select("doc_id", "key", "p.*").checkpoint()
    marks = marks.select("doc_id", "key", F.explode(F.arrays_zip("at", "prefix", "stretch")).alias("p"))
    marks = marks.select("doc_id", "key", "p.*")

    # One row for equal stretches, however many copies there are; then those that share a suffix's start with any.
    stretches = marks.groupBy("prefix", "stretch").agg(F.count("*").alias("n"), F.min("key").alias("key"))
    prefixes = marks.groupBy("prefix").agg(F.count("*").alias("all")).where("all > 1")
    stretches = stretches.join(prefixes, "prefix").withColumn("crowded", F.col("all") > crowd).checkpoint()
    merge_n, count_n = stretches.agg(F.count_if(~F.col("crowded")), F.count_if("crowded")).first()
    parts = merge_n // PART_SUFFIXES + 1

    def holders(chosen: DataFrame) -> DataFrame:
        """One text for each stretch.  All columns go along, so that the last join
        can use the same shuffle of the texts."""
        lists = F.collect_list("stretch").alias("stretches"), F.collect_list("n").alias("times")
        return keyed.join(chosen.groupBy("key").agg(*lists), "key").drop("rest", "key")

    texts = holders(stretches.where(~F.col("crowded")))
    columns = "part long, stretch long, n long, before binary, suffix binary, shared int, run long, turn int"
    runs = texts.mapInPandas(partial(_runs, length=length, parts=parts), columns)

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        return _merged(rows, length)

    spans = runs.groupBy("part").applyInPandas(merged, "stretch long, spans array<int>").where("size(spans) > 0")
    if count_n:
        spans = spans.unionByName(_counted(holders(stretches.where("crowded")), length))

    found = marks.join(spans, "stretch").select("doc_id", "key", F.transform("spans", lambda s: s + F.col("at")).alias("spans"))
    found = found.groupBy("key").agg(F.collect_list(F.struct("doc_id", "spans")).alias("found"))
    own = F.filter("found", lambda f: f["doc_id"].eqNullSafe(F.col("doc_id")))
    spans = F.flatten(F.transform(own, lambda f: f["spans"])).alias("spans")
    return keyed.join(found, "key", "left").select("doc_id", "text", *(["rest"] if others else []), spans)


def cut(text: str | None, spans: np.ndarray | None, length: int = LENGTH, words: int = 0) -> tuple[bytes, int, int]:
    """The bytes outside repeated strings, and how many bytes and stretches
    are removed.  Stretches of fewer ``words`` stay."""
    whole = (text or "").encode()
    if spans is None:
        return whole, 0, 0
    edges = np.zeros(len(whole) + 1, np.int64)
    np.add.at(edges, spans[::2], 1)
    np.add.at(edges, spans[1::2] + length, -1)
    turns = np.flatnonzero(np.diff(edges.cumsum() > 0, prepend=False)).reshape(-1, 2).tolist()
    turns = [(start, end) for start, end in turns if not words or len(whole[start:end].split()) >= words]
    kept, at = [], 0
    for start, end in turns:
        kept.append(whole[at:start])
        at = end
    return b"".join([*kept, whole[at:]]), sum(end - start for start, end in turns), len(turns)


def remover() -> Callable[[Column, Column], Column]:
    """Column function of ``text, spans``: struct ``kept`` (bytes),
    ``n_removed, n_spans``."""

    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            rows = [cut(text, pairs) for text, pairs in zip(texts, spans, strict=True)]
            yield pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return F.pandas_udf(remove, "kept binary, n_removed long, n_spans long")


def without_repeats(docs: DataFrame, length: int = LENGTH, words: int = 0) -> DataFrame:
    """``docs`` with stretches of repeated strings cut out of ``text``, if they
    hold ``words`` words at least.

    Every copy goes, the first one too: a passage that many documents share is
    seldom theirs.  A character that is cut in two goes as well, and ``n_chars``
    (if there) is counted anew.  Null texts stay null."""

    def shorten(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in batches:
            rows = zip(texts, spans, strict=True)
            shorter = [t if s is None else cut(t, s, length, words)[0].decode(errors="ignore") for t, s in rows]
            yield pd.Series(shorter, dtype=object)

    text = F.pandas_udf(shorten, "string")("text", "spans")
    rows = repeated_spans(docs, length).withColumn("text", text)
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*((new[c] if c in new else F.col("rest")[c]).alias(c) for c in docs.columns))
