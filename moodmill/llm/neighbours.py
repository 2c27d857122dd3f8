"""Exact search for the vectors with the highest inner product.

Rows are dealt into blocks.  For each pair of a query block and a data block,
one cover tree holds both sides, and two walks go down it together.  A pair of
nodes is left out if even the best inner product that their centres and
covering radii allow is below the worst score that the queries in the node
still need to beat."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
DATA_BLOCK = 8192
QUERY_BLOCK = 2048
LEAF = 256
_PAIR = ["query_block", "data_block"]


class Node:
    """Points (row numbers) within ``radius`` of ``centre``; the children's
    radii are at most half as large.  A leaf's points are few, or too far
    apart for a layer of fewer centres."""

    def __init__(self, vectors: np.ndarray, points: np.ndarray, n_queries: int):
        self.centre = vectors[points[0]]
        distance = np.linalg.norm(vectors[points] - self.centre, axis=1)
        self.radius, self.length = float(distance.max()), float(np.linalg.norm(self.centre))
        self.queries, self.data, self.children = points[points < n_queries], points[points >= n_queries], []
        children = []
        if len(points) > LEAF and self.radius:
            left = points
            while len(left) and len(children) * LEAF < 4 * len(points):
                near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= self.radius / 2
                children.append(left[near])
                left = left[~near]
            if not len(left):
                self.children = [Node(vectors, child, n_queries) for child in children]

    def bound(self, other: Node) -> float:
        """The highest inner product of any two points of the nodes, or more."""
        most = self.centre @ other.centre + self.radius * (other.length + other.radius) + other.radius * self.length
        return float(most) * (1 + 1e-9) + 1e-6


def search(queries: np.ndarray, data: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and data row numbers of each query's ``k`` best, best first;
    ties go to the smaller id, empty places have score minus infinity.
    ``own[q]`` is the data row that query ``q`` itself is, or -1."""
    n = len(queries)
    scores, rows = np.full((n, k), -np.inf), np.full((n, k), -1)
    if not n or not len(data):
        return scores, rows

    def compare(some: np.ndarray, others: np.ndarray) -> None:
        found = queries[some] @ data[others].T
        found[own[some][:, None] == others] = -np.inf
        both = np.concatenate([scores[some], found], axis=1)
        which = np.concatenate([rows[some], np.broadcast_to(others, found.shape)], axis=1)
        best = np.lexsort((ids[which], -both), axis=1)[:, :k]
        scores[some], rows[some] = np.take_along_axis(both, best, 1), np.take_along_axis(which, best, 1)

    def walk(a: Node, b: Node) -> None:
        if not len(a.queries) or not len(b.data) or a.bound(b) < scores[a.queries, -1].min():
            return
        if not a.children and not b.children:
            compare(a.queries, b.data - n)
        elif b.children and (b.radius >= a.radius or not a.children):
            for child in sorted(b.children, key=a.bound, reverse=True):
                walk(a, child)
        else:
            for child in a.children:
                walk(child, b)

    tree = Node(np.concatenate([queries, data]), np.arange(n + len(data)), n)
    walk(tree, tree)
    return scores, rows


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best rows.

    ``vectors`` has ``vec_id, embedding``.  Components become
    ``floor(256 * x)``; scores are integer inner products.  All rows but the
    query's own are candidates, other rows with its id included.  Vectors that
    are null or hold a null or non-finite component take no part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null and embedding is not null").where(finite)
    usable = usable.select("vec_id", whole.alias("v"), is_query.alias("is_query")).checkpoint()
    usable = usable.withColumn("row", F.monotonically_increasing_id())
    n, n_queries = usable.agg(F.count("*"), F.count_if("is_query")).first()
    deal = F.xxhash64("row")
    data_blocks, query_blocks = n // DATA_BLOCK + 1, n_queries // QUERY_BLOCK + 1

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    data = usable.select("row", "vec_id", "v", F.pmod(deal, F.lit(data_blocks)).cast("int").alias("data_block"), every(query_blocks).alias("query_block"))
    queries = usable.where("is_query").select("row", "vec_id", "v", F.pmod(deal, F.lit(query_blocks)).cast("int").alias("query_block"), every(data_blocks).alias("data_block"))

    def best(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or data.empty:
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []})
        at = pd.Series(np.arange(len(data)), data.row)
        own, ids = at.reindex(queries.row, fill_value=-1).to_numpy(), data.vec_id.to_numpy()
        scores, rows = search(np.stack(queries.v), np.stack(data.v), own, ids, k)
        query, place = np.nonzero(np.isfinite(scores))
        found = {"row": queries.row.to_numpy()[query], "query_id": queries.vec_id.to_numpy()[query]}
        return pd.DataFrame(found | {"vec_id": ids[rows[query, place]], "score": scores[query, place].astype(np.int64)})

    found = queries.groupBy(*_PAIR).cogroup(data.groupBy(*_PAIR)).applyInPandas(
        best, "row long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
