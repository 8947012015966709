"""Exact search for the vectors with the highest inner products, by pairs of cover trees.

A tree's node has a centre, the largest distance of its vectors from it, and
children whose centres cover its vectors within a fraction of that distance.
Queries and candidates each get a tree.  For a query node and a candidate
node the centres and radii bound every score between them; the pair is left out if
that can't reach the worst of the k-th best scores of the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.text import written


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, shrink: float = 0.7, leaf: int = 64, most: int = 32) -> Node:
    """A tree over the given rows.

    Centres are picked among vectors not yet covered, so they keep their distance.
    A node stays a leaf if ``most`` centres can't cover it: its vectors then
    are all about equally far apart and no grouping would help the search.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(axis=0)
    far = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(far.max()), float(np.sqrt((centre**2).sum())))
    if len(rows) <= leaf or node.radius == 0:
        return node
    open_, parts = np.arange(len(rows)), []
    while len(open_) and len(parts) < most:
        near = np.sqrt(((own[open_] - own[open_[0]]) ** 2).sum(axis=1)) <= shrink * node.radius
        parts.append(rows[open_[near]])
        open_ = open_[~near]
    if not len(open_) and len(parts) > 1:
        node.children = [cover_tree(vectors, part, shrink, leaf, most) for part in parts]
    return node


class Search:
    """The ``k`` best candidates of each query; ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        self.query_ids, self.queries, self.ids, self.vectors, self.k = query_ids, queries, ids[order], vectors[order], k
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries]
        self.worst = np.full(len(queries), -np.inf)
        self._visit(cover_tree(self.queries), cover_tree(self.vectors))

    def _bound(self, q: Node, c: Node) -> float:
        bound = q.centre @ c.centre + q.radius * c.norm + c.radius * q.norm + q.radius * c.radius
        return bound + 1e-9 * (q.norm + q.radius) * (c.norm + c.radius) + 1e-6

    def _visit(self, q: Node, c: Node) -> None:
        if self._bound(q, c) < self.worst[q.rows].min():
            return
        if c.children and (len(c.rows) >= len(q.rows) or not q.children):
            for child in sorted(c.children, key=lambda x: -self._bound(q, x)):
                self._visit(q, child)
        elif q.children:
            for child in q.children:
                self._visit(child, c)
        else:
            self._compare(q.rows, np.sort(c.rows))

    def _compare(self, some: np.ndarray, rows: np.ndarray) -> None:
        for part in np.array_split(some, -(-len(some) // 256)):
            scores = self.queries[part] @ self.vectors[rows].T
            scores[self.query_ids[part][:, None] == self.ids[rows][None, :]] = -np.inf
            k = min(self.k, len(rows))
            least = np.maximum(np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k], self.worst[part])
            for q, own, limit in zip(part, scores, least):
                at = np.flatnonzero((own >= limit) & (own > -np.inf))
                values = np.concatenate((self.best[q][0], own[at]))
                ids = np.concatenate((self.best[q][1], self.ids[rows[at]]))
                top = np.lexsort((ids, -values))[: self.k]
                self.best[q] = values[top], ids[top]
                if len(top) == self.k:
                    self.worst[q] = values[top[-1]]


def scaled(vectors: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, each component times ``scale`` rounded down; without unusable vectors."""
    x = F.col(vector).cast("array<double>")
    bad = F.exists(x, lambda a: a.isNull() | F.isnan(a) | (F.abs(a) == float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & F.col(vec_id).isNotNull()).where(~bad)
    return rows.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.transform(x, lambda a: F.floor(a * scale).cast("double")).alias("v"))


def top_products(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", every: int = 100, k: int = 10, scale: int = 1024, block_values: int = 4_000_000
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    Queries are the vectors whose id is divisible by ``every``; candidates
    are all others.  Scores are integers, exact up to 2^53.  Both sides are
    dealt into blocks of bounded size and each pair of blocks is searched by
    itself, so no task grows with the table.

    Vectors that are NULL, lack an id or hold a NULL or non-finite component
    take no part; vectors of different lengths aren't compared; equal vectors
    are ranked by id; an empty table gives an empty result.
    """
    rows = written(scaled(vectors, vec_id, vector, scale).withColumn("dim", F.size("v")), "vectors")
    asked = rows.where(F.col("vec_id") % every == 0).select(*[F.col(c).alias(c) for c in rows.columns])

    def dealt(side: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        blocks = side.groupBy("dim").agg(F.ceil(F.count("*") * F.greatest("dim", F.lit(1)) / block_values).cast("int").alias(f"{name}s"))
        joined = side.join(blocks, "dim").withColumn(name, F.pmod(F.xxhash64("vec_id"), F.col(f"{name}s")).cast("int"))
        return joined.drop(f"{name}s"), blocks

    candidates, candidate_blocks = dealt(rows, "c")
    queries, query_blocks = dealt(asked, "q")
    candidates = candidates.join(query_blocks, "dim").withColumn("q", F.explode(F.sequence(F.lit(0), F.col("qs") - 1))).drop("qs")
    queries = queries.join(candidate_blocks, "dim").withColumn("c", F.explode(F.sequence(F.lit(0), F.col("cs") - 1))).drop("cs")

    def search(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(ours) and len(theirs):
            side = lambda x: (x["vec_id"].to_numpy(np.int64), np.stack(x["v"].to_numpy()).astype(np.float64))
            ids, matrix = side(ours)
            best = Search(ids, matrix, *side(theirs), k).best
            found = [(int(q), int(i), int(v)) for q, (values, others) in zip(ids, best) for v, i in zip(values, others)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ["dim", "c", "q"]
    near = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
