"""Nearest neighbours by inner product with a hash-prefix forest.

Each tree gives every vector a string of ``DEPTH`` bits, the sides of random
hyperplanes it lies on, and keeps the strings sorted. A query descends in all
trees to the strings that share its longest prefix, then ascends in all trees
together, one bit at a time, until the vectors whose strings share the prefix
in any tree are enough: ``reach`` times the number of vectors, each counted
once. All of them are compared exactly. No bucket size or prefix length is fixed beforehand:
queries in dense places stop deep, others ascend, at the worst to the root.

Vectors are searched by inner product, so they get one more component that
makes all equally long; the order of inner products is then that of angles.

The table is dealt into blocks of about ``BLOCK`` vectors with a forest each,
and the queries into blocks of their own; every query visits every forest, and
its best of all forests are merged. ``reach`` sets recall against work. The
default suits vectors without any structure, for which a forest must compare
about half of all vectors or more for a recall above 0.9; for clustered ones,
less is enough.

Defined results: null vectors, zero vectors, those holding null or non-finite
components, and those not of the most common length take no part; ties go to
the smaller id; repeated ids are all candidates, but never of a query with that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.tables import written

TREES = 60
DEPTH = 32
REACH = 0.45
BLOCK = 16_384
SEED = 5


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v`` (doubles) of the vectors that take part."""
    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .where(F.exists("v", lambda x: x != 0)))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    return rows.join(F.broadcast(length.select("n")), F.size("v") == F.col("n")).select("id", "v")


class Forest:
    """Sorted hash strings of ``vectors`` for each tree."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors, self.longest = vectors, longest
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self.planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, TREES * DEPTH))
        codes = self.strings(np.column_stack([vectors, rest]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, 1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), TREES, DEPTH)
        return np.ascontiguousarray(np.packbits(bits, axis=2).view(">u4")[:, :, 0].T.astype(np.int64))

    def reached(self, queries: np.ndarray, enough: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's number and a mask of the vectors reached by its ascent."""
        codes = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        low, high = np.zeros_like(codes), np.zeros_like(codes)
        climbing = np.arange(len(queries))
        for up in range(DEPTH + 1):  # the lowest ``up`` bits no longer count
            begin = codes[:, climbing] >> up << up
            for t in range(TREES):
                low[t, climbing] = np.searchsorted(self.codes[t], begin[t])
                high[t, climbing] = np.searchsorted(self.codes[t], begin[t] + (1 << up))
            left = []
            for q, strings in zip(climbing.tolist(), (high - low)[:, climbing].sum(axis=0).tolist()):
                if strings >= enough or up == DEPTH:  # fewer strings can't be enough vectors
                    seen = np.zeros(len(self.vectors), bool)
                    for t in range(TREES):
                        seen[self.order[t, low[t, q]:high[t, q]]] = True
                    if up == DEPTH or np.count_nonzero(seen) >= enough:
                        yield q, seen
                        continue
                left.append(q)
            climbing = np.array(left, int)
            if not left:
                break

    def nearest(self, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, reach: float):
        """Up to ``k`` (query id, id, inner product) of each query."""
        for q, seen in self.reached(queries, min(len(ids), max(int(reach * len(ids)), k * TREES))):
            own, query = query_ids[q], queries[q]
            found = np.flatnonzero(seen & (ids != own))
            scores = self.vectors[found] @ query
            if len(found) > k:  # keep ties for the exact sum, which is the same for equal vectors
                found = found[scores >= np.partition(scores, -k)[-k] - 1e-9 * self.longest * np.abs(query).max()]
            exact = (self.vectors[found] * query).sum(axis=1)
            best = np.lexsort((ids[found], -exact))[:k]
            yield np.full(len(best), own), ids[found[best]], exact[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            reach: float = REACH) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k``
    nearest found. Both tables have integer keys."""
    index = written(usable(vectors, key, vector), "neighbours")
    asked = written(usable(queries, key, vector), "neighbours")
    total, longest = index.agg(F.count(F.lit(1)), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()
    index_blocks, query_blocks = total // BLOCK + 1, asked.count() // BLOCK + 1
    longest = float(longest or 0) ** 0.5

    def search(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if rows.empty or own.empty or len(rows["v"].iloc[0]) != len(own["v"].iloc[0]):
            return pd.DataFrame(columns=columns)
        forest = Forest(np.stack(rows["v"]), longest)
        parts = list(forest.nearest(rows["id"].to_numpy(), own["id"].to_numpy(), np.stack(own["v"]), k, reach))
        return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))

    def dealt(df: DataFrame, name: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumns({name: F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(blocks)),
                               other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))})

    found = (dealt(index, "i", index_blocks, "q", query_blocks).groupBy("i", "q")
             .cogroup(dealt(asked, "q", query_blocks, "i", index_blocks).groupBy("i", "q"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
