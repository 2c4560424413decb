"""Nearest vectors by stable projections and kd-trees.

Vectors are projected on a few random normal directions. A squared projected
distance, over the squared true distance, is then chi-square distributed. Each
task indexes its vectors by a kd-tree over the projections and takes the leaves in
the order of projected distance; true distances decide who stays. A query stops
once the chi-square test says that a nearer vector would have shown up by now.
Every vector is indexed; queries are searched in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 8
LEAF = 64
#: Vectors that one kd-tree holds, and queries searched at a time.
TREE_ROWS = 16_384
QUERY_ROWS = 16_384


def chi_square(value: float, freedom: int = DIRECTIONS) -> float:
    """Probability that a chi-square variable of even ``freedom`` is at most ``value``."""
    half = value / 2
    return 1 - exp(-half) * sum(half**k / factorial(k) for k in range(freedom // 2))


def quantile(share: float) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < share else (low, middle)
    return high


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((size, DIRECTIONS))


class Tree:
    """Leaves of a kd-tree: rows in leaf order, and each leaf's bounding box."""

    def __init__(self, points: np.ndarray) -> None:
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            own = points[rows]
            rows = rows[np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)]
            todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        self.rows = np.concatenate(leaves)
        self.bounds = np.cumsum([0, *map(len, leaves)])
        self.low = np.array([points[rows].min(axis=0) for rows in leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in leaves])

    def nearest_leaves(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves by squared distance of their box, and these distances."""
        apart = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        distances = np.einsum("ij,ij->i", apart, apart)
        order = np.argsort(distances)
        return order, distances[order]


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= TREE_ROWS:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if any(x.num_rows for x in held):
        yield pa.Table.from_batches(held).combine_chunks()


def search(ids: np.ndarray, vectors: np.ndarray, tree: Tree, query_id: int, query: np.ndarray, projected: np.ndarray, found: list[tuple[float, int]], k: int, limit: float) -> list[tuple[float, int]]:
    """The ``k`` nearest of ``found`` and the tree's vectors, as (distance, id)."""
    order, apart = tree.nearest_leaves(projected)
    done, step = 0, 4
    while done < len(order):
        if len(found) == k and apart[done] > limit * found[-1][0] ** 2:
            break
        leaves = order[done : done + step]
        rows = np.concatenate([tree.rows[tree.bounds[leaf] : tree.bounds[leaf + 1]] for leaf in leaves])
        distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        near = (distances <= found[-1][0] if len(found) == k else np.ones(len(rows), bool)) & (ids[rows] != query_id)
        found = sorted([*found, *zip(distances[near].tolist(), ids[rows[near]].tolist())])
        if len(least := {vec_id: distance for distance, vec_id in reversed(found)}) < len(found):
            found = sorted(zip(least.values(), least))
        found = found[:k]
        done, step = done + step, step * 2
    return found


def nearest_vectors(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    sure: float = 0.99,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors of every row for which ``queries`` holds.

    Returns ``query_id, rank, vec_id, score``, nearest first; ``score`` is the
    Euclidean distance, ties go to the smaller id, and rows with the query's own
    id are left out. A repeated id is one neighbour, at its nearest vector, and asks once,
    with the smallest of its vectors. ``sure`` is the probability with which each true neighbour is
    found. Rows whose id or vector is null, whose vector is zero or has a component that
    is null or not finite, or whose length is not the commonest one, take no part.
    """
    column = F.col(vector_column)
    whole = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(column, lambda x: x != 0)
    valid = vectors.where(F.col(id_column).isNotNull() & whole)
    lengths = valid.groupBy(F.size(column).alias("size")).agg(F.count("*").alias("n"))
    size = lengths.agg(F.max(F.struct("n", "size"))["size"]).first()[0] or 0
    rows = valid.where(F.size(column) == size)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), column.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    asking = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    parts = asking.count() // QUERY_ROWS + 1
    schema = "query_id long, vec_id long, score double"
    result = None
    for part in range(parts):
        own = asking.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        query_ids, asked = own.column("id").to_numpy(), _vectors(own.column("vector").combine_chunks(), size) if own.num_rows else np.zeros((0, size))
        shared = vectors.sparkSession.sparkContext.broadcast((query_ids, asked))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, asked = shared.value
            limit, projected = quantile(sure), asked @ directions(size)
            found: list[list[tuple[float, int]]] = [[] for _ in query_ids]
            for block in _blocks(batches):
                ids, points = block.column("id").to_numpy(), _vectors(block.column("vector").combine_chunks(), size)
                tree = Tree(points @ directions(size))
                for at, query_id in enumerate(query_ids.tolist()):
                    found[at] = search(ids, points, tree, query_id, asked[at], projected[at], found[at], k, limit)
            flat = [(query_id, vec_id, score) for query_id, near in zip(query_ids.tolist(), found) for score, vec_id in near]
            if flat:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*flat)], names=["query_id", "vec_id", "score"])

        near = rows.select("id", "vector").mapInArrow(find, schema)
        result = near if result is None else result.unionAll(near)
    result = result.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return result.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
