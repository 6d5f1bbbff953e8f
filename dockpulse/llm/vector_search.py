"""Exact top-k search by inner product over an impact-ordered index.

Components are whole numbers, the impacts. A shard of the index has postings for
each dimension and sign, in segments of falling impact. A query works through
segments by what they can add to a score, keeps a running score for every
vector, and stops when no vector outside a short list can reach the best k. The
list is then scored exactly, so the result is that of a full comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.batches import column
from dockpulse.llm.vectors import map_cells, to_matrix, usable

SCALE = 1024
#: Vectors of a shard, queries that meet it at once, and segments of a dimension and sign.
SHARD_ROWS, QUERY_ROWS, SEGMENTS = 32_768, 2048, 12
#: Segments between two looks at whether the search may stop, and the share of a shard that may then be scored exactly.
LOOK_EVERY, SHORT_LIST = 96, 0.02


def impacts(vector: Column, scale: int = SCALE) -> Column:
    """Each component as a whole number: ``floor(scale * x)`` in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


class ImpactIndex:
    """Postings of one shard in segments of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.segments: list[tuple[np.ndarray, np.ndarray]] = []
        dims, signs, tops, nexts = [], [], [], []
        for d in range(vectors.shape[1]):
            own = self.vectors[:, d]
            for sign in (1, -1):
                places = np.flatnonzero(own * sign > 0)
                places = places[np.argsort(-own[places] * sign, kind="stable")]
                parts = [p for p in np.array_split(places, SEGMENTS) if len(p)]
                most = [int(abs(own[p[0]])) for p in parts]
                for part, top, after in zip(parts, most, [*most[1:], 0]):
                    self.segments.append((np.sort(part), own[np.sort(part)]))
                    dims.append(d)
                    signs.append(sign)
                    tops.append(top)
                    nexts.append(after)
        self.dims, self.signs, self.tops, self.nexts = (np.array(x, dtype=np.int64) for x in (dims, signs, tops, nexts))

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` vectors but those with the query's own id; ties go to smaller ids."""
        score = np.zeros(len(self.ids), dtype=np.int64)
        other = self.ids != query_id
        weight = query[self.dims]
        gain = np.abs(weight) * self.tops
        order = np.argsort(-gain, kind="stable")
        order = order[gain[order] > 0]
        # What is still to come can add at most this: in each dimension the largest impact of the helpful sign not seen yet.
        helps = weight * self.signs > 0
        drop = np.where(helps, np.abs(weight) * (self.tops - self.nexts), 0)[order]
        left = drop.sum() - np.cumsum(drop)
        members = np.flatnonzero(other)
        for n, s in enumerate(order.tolist(), 1):
            places, values = self.segments[s]
            score[places] += weight[s] * values
            if n % LOOK_EVERY == 0 and len(members) > k:
                seen = score[other]
                lead = np.flatnonzero(other)[np.argpartition(seen, -k)[-k:]]
                sure = (self.vectors[lead] @ query).min()  # k vectors score at least this
                possible = np.flatnonzero(other & (score + left[n - 1] >= sure))
                if len(possible) <= max(k, SHORT_LIST * len(score)):
                    members = possible
                    break
        exact = self.vectors[members] @ query
        top = np.lexsort((self.ids[members], -exact))[:k]
        return self.ids[members[top]], exact[top]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A candidate with the query's own id is left out; with fewer than ``k``
    others all are returned, and ties go to the smaller id. Vectors that are
    null or hold null or non-finite components take no part; shorter vectors
    count as filled up with zeros. Repeated rows count once.
    """

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(column(key).cast("long").alias("id"), column(vector).alias("v"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("v"))).select("id", impacts(F.col("v"), scale).alias("v"))

    def dealt(df: DataFrame, parts: int, name: str) -> DataFrame:
        return df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    asked, known = prepared(queries), prepared(candidates)
    blocks, shards = (max(1, -(-df.count() // rows)) for df, rows in ((asked, QUERY_ROWS), (known, SHARD_ROWS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = dealt(known, shards, "shard").withColumn("block", every(blocks)).withColumn("asks", F.lit(False)).unionByName(
        dealt(asked, blocks, "block").withColumn("shard", every(shards)).withColumn("asks", F.lit(True)))

    def search(table: pa.Table) -> pa.Table:
        asks, ids, vectors = table["asks"].to_numpy(), table["id"].to_numpy(), to_matrix(table["v"], np.int64)
        index = ImpactIndex(ids[~asks], vectors[~asks])
        out = [(q, *index.best(q, v, k)) for q, v in zip(ids[asks].tolist(), vectors[asks])] if len(index.ids) else []
        sizes = [len(found) for _, found, _ in out]
        join = lambda i: np.concatenate([np.zeros(0, np.int64), *[o[i] for o in out]])
        return pa.table({"query_id": np.repeat(np.array([o[0] for o in out], np.int64), sizes), "vec_id": join(1), "score": join(2)})

    found = map_cells(cells, ["shard", "block"], search, "query_id long, vec_id long, score long").distinct()
    # Each query has at most k rows from each shard.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
