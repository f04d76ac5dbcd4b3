"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Appending one coordinate makes all vectors equally long, and then the largest
inner product belongs to the smallest distance. Distances obey the triangle
inequality, on which a vantage-point tree rests: each node keeps one vector, and
parts the others by their distance to it. A query skips a part that lies further
from it than the neighbours it already has.

``relax`` widens what is skipped: at 1 the search is exact; at 1.5 a part is
skipped when it is two thirds as far away as it would have to be. Scores are
always inner products of the vectors as given, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize

SHARD_VECTORS = 8192
LEAF_VECTORS = 1024
QUERY_BLOCK = 1024


class Node(NamedTuple):
    """A vantage point and the radius that parts the vectors below, or a leaf's vectors."""

    rows: np.ndarray
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build_tree(points: np.ndarray, rows: np.ndarray, leaf: int = LEAF_VECTORS) -> Node:
    """Tree over ``points[rows]``; the vantage point is the vector furthest from the rows' first one."""
    if len(rows) <= leaf:
        return Node(rows)
    start = points[rows] - points[rows[0]]
    top = int(np.einsum("ij,ij->i", start, start).argmax())
    vantage = rows[top]
    rest = np.delete(rows, top)
    away = points[rest] - points[vantage]
    distance = np.sqrt(np.einsum("ij,ij->i", away, away))
    half = len(rest) // 2
    order = np.argpartition(distance, half)
    radius = float(distance[order[half]])
    return Node(np.array([vantage]), radius, build_tree(points, rest[order[:half]], leaf), build_tree(points, rest[order[half:]], leaf))


class Search:
    """The best ``k`` of one shard for a block of queries."""

    def __init__(self, points: np.ndarray, vectors: np.ndarray, ids: np.ndarray, length: float, k: int, relax: float):
        self.points, self.vectors, self.ids = points, vectors, ids
        self.length, self.k, self.relax = length, k, relax

    def run(self, tree: Node, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the best of each query; missing ones have score minus infinity."""
        self.queries = queries
        self.norms = np.einsum("ij,ij->i", queries, queries)
        self.scores = np.full((len(queries), self.k), -np.inf)
        self.found = np.full((len(queries), self.k), np.iinfo(np.int64).max)
        self._visit(tree, np.arange(len(queries)))
        return self.scores, self.found

    def _reach(self, at: np.ndarray) -> np.ndarray:
        """Distance within which a vector would still enter each query's best ``k``."""
        squared = self.norms[at] + self.length - 2 * self.scores[at].min(axis=1)
        return np.sqrt(np.maximum(squared, 0))

    def _add(self, at: np.ndarray, rows: np.ndarray) -> None:
        """Merge vectors into the best of some queries, ties to the smaller id."""
        rows = rows[np.argsort(self.ids[rows])]
        scores = np.einsum("qd,vd->qv", self.queries[at], self.vectors[rows], optimize=True)
        if len(rows) > self.k:
            least = np.partition(scores, len(rows) - self.k, axis=1)[:, len(rows) - self.k, None]
            least = np.maximum(least, self.scores[at].min(axis=1)[:, None])
            query, column = np.nonzero(scores >= least)
        else:
            query, column = np.divmod(np.arange(scores.size), len(rows))
        old = np.repeat(np.arange(len(at)), self.k)
        owner = np.concatenate([old, query])
        value = np.concatenate([self.scores[at].ravel(), scores[query, column]])
        name = np.concatenate([self.found[at].ravel(), self.ids[rows[column]]])
        order = np.lexsort((name, -value, owner))
        place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        kept = order[place < self.k]
        self.scores[at] = value[kept].reshape(len(at), self.k)
        self.found[at] = name[kept].reshape(len(at), self.k)

    def _visit(self, node: Node, at: np.ndarray) -> None:
        if not len(at):
            return
        self._add(at, node.rows)
        if node.inner is None or node.outer is None:
            return
        vantage = self.points[node.rows[0]]
        squared = self.norms[at] + self.length - 2 * (self.queries[at] @ vantage[:-1])
        distance = np.sqrt(np.maximum(squared, 0))
        inside = distance < node.radius
        self._visit(node.inner, at[inside])
        self._visit(node.outer, at[~inside])
        gap = np.abs(distance - node.radius) * self.relax
        near = gap <= self._reach(at)
        self._visit(node.outer, at[inside & near])
        self._visit(node.inner, at[~inside & near])


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _search(k: int, relax: float, longest: float):
    """Take each shard's vectors, which come first, build its tree, and pass the queries through it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, gathered, search, tree = None, [], None, None
        for batch in batches:
            shards, queries = batch.column("shard").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((shards[1:] != shards[:-1]) | (queries[1:] != queries[:-1])) + 1
            for low, high in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                ids = batch.column("id").slice(low, high - low).to_numpy()
                vectors = _matrix(batch.column("vector").slice(low, high - low))
                if shards[low] != shard:
                    shard, gathered, search = shards[low], [], None
                if not queries[low]:
                    gathered.append((ids, vectors))
                    continue
                if not gathered:
                    continue
                if search is None:
                    known, own = np.concatenate([g[0] for g in gathered]), np.concatenate([g[1] for g in gathered])
                    lift = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", own, own), 0))
                    points = np.column_stack([own, lift])
                    search, tree = Search(points, own, known, longest, k, relax), build_tree(points, np.arange(len(own)))
                for first in range(0, len(ids), QUERY_BLOCK):
                    block = ids[first : first + QUERY_BLOCK]
                    scores, found = search.run(tree, vectors[first : first + QUERY_BLOCK])
                    query, place = np.nonzero(scores > -np.inf)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block[query]), pa.array(found[query, place]), pa.array(scores[query, place])], ["query", "near", "score"]
                    )

    return run


def _usable(vector: str) -> Column:
    """No null or non-finite component, and not all zero."""
    return F.expr(
        f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists({vector}, x -> x != 0)"
    )


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, relax: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of every query row.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries. Nearest
    is the largest inner product, ties to the smaller vec_id. A query with fewer
    than ``k`` others gets all of them. Rows whose vector is null, zero, or holds
    a null or non-finite component take no part, nor do rows without vec_id;
    repeated rows count once. All vectors must have one length.

    Equal vectors are searched once: each stands for its ``k + 1`` smallest ids,
    as no further one can be among the nearest. Each shard holds about 8,192
    vectors and sees every query, in blocks.
    """
    read = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asked"))
    read = materialize(read.where(_usable("vector") & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"]))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest, count = read.agg(F.max(norm), F.count("*")).first()
    shards = max(1, -(-count // SHARD_VECTORS))

    order = Window.partitionBy("vector").orderBy("vec_id")
    distinct = read.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    asked = read.where("asked").groupBy("vector").agg(F.min("vec_id").alias("id"))
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    rows = distinct.select(spread.alias("shard"), F.lit(False).alias("is_query"), F.col("vec_id").alias("id"), "vector").unionByName(
        asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "id", "vector")
    )
    dealt = rows.repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
    found = dealt.mapInArrow(_search(k + 1, relax, longest or 0.0), "query long, near long, score double")

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "near")
    best = found.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k + 1)
    best = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "near", "score"))).alias("best"))
    members = read.where("asked").join(asked.select("vector", F.col("id").alias("query")), "vector").select(F.col("vec_id").alias("query_id"), "query")
    others = F.expr(f"slice(filter(best, x -> x.near != query_id), 1, {int(k)})")
    listed = members.join(best, "query").select("query_id", F.posexplode(others).alias("place", "one"))
    return listed.select("query_id", (F.col("place") + 1).alias("rank"), F.col("one.near").alias("vec_id"), F.col("one.score").alias("score"))
