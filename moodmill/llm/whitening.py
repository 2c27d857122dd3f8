"""Whitening of embeddings: their main directions, each scaled to variance 1.

Tasks reduce their centred rows block by block to a triangle R (by QR, so the
covariance is never formed and no accuracy is lost in squares), and triangles
are joined the same way.  Householder reflections make the last one bidiagonal.
Its singular values come from the differential quotient-difference algorithm
with shifts, their vectors from twisted factorisations.  Only triangles of the
vectors' length, whatever the number of rows, come to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
JOINED = 32  # triangles joined at a time
EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """``n`` rows and their sums; variances and unit directions (columns) of
    the main components; all variance; and the largest difference between the
    whitened rows' covariance and the identity."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    trace: float
    identity_error: float = 0.0


def reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection leaves only the first entry of ``x``."""
    v = x.astype(float)
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / (np.linalg.norm(v) or 1)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, the entries above it, and V, where ``r = U B V'``."""
    b, size = r.copy(), len(r)
    v = np.eye(size)
    for k in range(size - 1):
        h = reflector(b[k:, k])
        b[k:] -= 2 * np.outer(h, h @ b[k:])
        h = reflector(b[k, k + 1 :])
        b[:, k + 1 :] -= 2 * np.outer(b[:, k + 1 :] @ h, h)
        v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
    return b.diagonal().copy(), b.diagonal(1).copy(), v


def _step(q: list, e: list, shift: float) -> tuple[list, list, list]:
    """One transform of the squares on and above the diagonal, which lowers all
    squared singular values by ``shift``."""
    d = q[0] - shift
    new_q, new_e, seen = [], [], [d]
    for above, below in zip(e, q[1:], strict=True):
        new_q.append(d + above)
        ratio = below / new_q[-1]
        new_e.append(above * ratio)
        d = d * ratio - shift
        seen.append(d)
    return [*new_q, d], new_e, seen


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All of them, ascending, each found at the lower end and split off."""
    tiny = (EPS * max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0), 1e-150)) ** 2
    waiting, found = [((diagonal**2 + tiny).tolist(), (above**2).tolist(), 0.0)], []
    while waiting:
        q, e, lowered = waiting.pop()
        while q:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (q[i + 1] + lowered)), None)
            if not e:
                found.append(q.pop() + lowered)
            elif cut is not None:
                waiting.append((q[: cut + 1], e[:cut], lowered))
                q, e = q[cut + 1 :], e[cut + 1 :]
            else:
                q, e, seen = _step(q, e, 0.0)
                shift = 1 / sum(1 / d for d in seen)  # never above the least value
                while min((lower := _step(q, e, shift))[2]) <= 0:
                    shift *= 0.999 if shift > tiny else 0
                q, e, _ = lower
                lowered += shift
    return np.sort(found)


def vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors (columns) for squared singular values.

    B'B less a value is factorised from both ends.  Where the two meet with the
    least remainder, the vector is started.  For values that are as good as
    equal, other meeting places give the other vectors."""
    alpha, beta, size = diagonal**2, diagonal[:-1] * above, len(diagonal)
    alpha[1:] += above**2
    least = EPS**2 * (alpha.max() or 1)

    def pivots(alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
        found = alpha.copy()
        for i in range(size):
            found[i] -= beta[i - 1] ** 2 / found[i - 1] if i else 0
            found[i] = found[i] if abs(found[i]) > least else least
        return found

    columns = np.zeros((size, 0))
    for square in squares:
        down, up = pivots(alpha - square, beta), pivots((alpha - square)[::-1], beta[::-1])[::-1]
        for start in np.argsort(np.abs(down + up - (alpha - square))):
            z = np.zeros(size)
            z[start] = 1
            for i in range(start - 1, -1, -1):
                z[i] = -beta[i] * z[i + 1] / down[i]
            for i in range(start, size - 1):
                z[i + 1] = -beta[i] * z[i] / up[i + 1]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= columns @ (columns.T @ z)
            if (length := np.linalg.norm(z)) > 0.1:
                columns = np.column_stack([columns, z / length])
                break
    return columns


def components(r: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Variances and directions of the ``k`` main components, and all variance."""
    diagonal, above, v = bidiagonal(r)
    squares = squared_singular_values(diagonal, above)[::-1]
    main = squares[:k][squares[:k] > len(r) * EPS * squares[:1]]
    return main / n, v @ vectors(diagonal, above, main), float((r**2).sum() / n)


def scaled(embedding: str = "embedding") -> Column:
    """The vector in whole numbers; null if null or if an entry is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("long") + OFFSET))


def _total(parts: DataFrame, *keys: str) -> DataFrame:
    """Arrays ``v`` added up entry by entry."""
    entries = parts.select(*keys, F.posexplode("v").alias("at", "x"))
    return entries.groupBy(*keys, "at").agg(F.sum("x").alias("x"))


def fit(vectors_: DataFrame, k: int) -> Whitening | None:
    """Learn from every row of ``x`` (:func:`scaled`, of equal lengths); None without rows."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"v": [np.append(np.stack(batch.x).sum(axis=0), len(batch))]})

    sums = np.array([x for _, x in _total(vectors_.mapInPandas(add, "v array<long>")).orderBy("at").collect()], np.int64)
    if len(sums) < 2:
        return None
    n, sums, size = int(sums[-1]), sums[:-1], len(sums) - 1

    def triangle(rows: np.ndarray) -> np.ndarray:
        r = np.linalg.qr(rows, mode="r")
        return np.pad(r, ((0, size - len(r)), (0, 0)))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                r = triangle(np.concatenate([r, (n * np.stack(batch.x) - sums) / n]))
        yield pd.DataFrame({"r": [r.ravel()]})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"r": [triangle(np.concatenate([r.reshape(size, size) for r in group.r])).ravel()]})

    triangles = vectors_.mapInPandas(reduce, "r array<double>").checkpoint()
    while (left := triangles.count()) > 1:
        group = F.pmod(F.xxhash64("r"), F.lit(left // JOINED + 1))
        triangles = triangles.groupBy(group.alias("group")).applyInPandas(join, "r array<double>").checkpoint()
    found = Whitening(n, sums, *components(np.array(triangles.first().r).reshape(size, size), n, k))

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                y = whitened(found, np.stack(batch.x))
                yield pd.DataFrame({"v": [np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])]})

    count = len(found.variances)
    if count:
        added = np.array([x for _, x in _total(vectors_.mapInPandas(products, "v array<double>")).orderBy("at").collect()]) / n
        mean, squares = added[:count], added[count:].reshape(count, count)
        found = found._replace(identity_error=float(np.abs(squares - np.outer(mean, mean) - np.eye(count)).max()))
    return found


def whitened(model: Whitening, x: np.ndarray) -> np.ndarray:
    """Rows of whole numbers on the main directions, with variance 1."""
    return (model.n * x - model.sums) / model.n @ model.directions / np.sqrt(model.variances)


def whiten(vectors_: DataFrame, k: int = 8) -> tuple[DataFrame, Whitening | None]:
    """``vec_id, deviation, whitened`` of every usable row, and the model.

    Entries c count as ``floor(1024 * c) + 100000``.  ``whitened`` holds the row
    on up to ``k`` components, by falling variance; those without variance are
    left out, so equal rows alone give empty arrays.  ``deviation`` is the exact
    squared distance from the mean, times n squared; null if it exceeds 64 bits.
    Rows without a vector, or with a null or non-finite entry, take no part;
    entries that a vector lacks beside the longest one count as null.  Rows are
    taken as they come: repeated ones count each, and so do those without id."""
    usable = vectors_.select("vec_id", scaled().alias("x")).where("x is not null")
    longest = usable.agg(F.max(F.size("x"))).first()[0]
    usable = usable.where(F.size("x") == (longest or 0))
    model = fit(usable.select("x"), k) if longest else None

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch) if len(batch) else np.zeros((0, len(model.sums)), np.int64)
            away = model.n * x - model.sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pd.array((away**2).sum(axis=1), "Int64")
            deviation[~fits] = pd.NA
            yield pd.DataFrame({"deviation": deviation, "whitened": [*whitened(model, x)]})

    if model is None:
        empty = (F.lit(None).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
        return usable.where("false").select("vec_id", *empty), None
    found = F.pandas_udf(apply, "deviation long, whitened array<double>")
    return usable.select("vec_id", found("x").alias("r")).select("vec_id", "r.*"), model
