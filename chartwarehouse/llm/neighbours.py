"""Approximate nearest neighbours by collision counting.

Vectors are dealt into blocks of about ``BLOCK_ROWS``, and every query visits
every block: the block's index is in memory, and the queries stream past it. The
index is one sorted array for each of ``PROJECTIONS`` random directions. A query
opens a window around its own projection in every array and widens all windows
step by step (virtual rehashing: a wider window is a coarser hash, and nothing is
hashed again). Vectors that lie in the windows of more than ``COLLISIONS`` of the
arrays are verified with their exact inner product. The search of a block
ends when a vector as near as the worst of the best found would, with high
probability, have been verified already.

For inner products, vectors get one more coordinate that makes them equally
long; the nearest by distance is then the one with the largest inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
PROJECTIONS = 32
COLLISIONS = 0.4
FIRST_WIDTH, WIDER = 0.3, 1.25
#: Standard deviations between the expected collisions of a near vector and the threshold.
CERTAINTY = 1.3


class Block:
    """The index of one block of vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        # Equal vectors are searched once; their ids follow in ascending order.
        self.vectors, group = np.unique(vectors[order].astype(np.float64), axis=0, return_inverse=True)
        by_group = np.argsort(group.reshape(-1), kind="stable")
        self.ids = ids[order][by_group]
        self.ends = np.cumsum(np.bincount(group.reshape(-1), minlength=len(self.vectors)))
        norms = np.linalg.norm(self.vectors, axis=1)
        rest = np.sqrt(np.maximum(1 - (norms / norms.max()) ** 2, 0))
        self.directions = np.random.default_rng(0).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        projected = np.column_stack([self.vectors / norms.max(), rest]) @ self.directions
        # The arrays lie end to end, each shifted behind the one before, so that one lookup serves all.
        self.order = np.argsort(projected, axis=0).T.astype(np.int32).reshape(-1)
        self.shifts = np.arange(PROJECTIONS) * 4 * (np.abs(projected).max() + 1)
        self.sorted = (np.sort(projected, axis=0) + self.shifts).T.reshape(-1)
        self.reach = np.abs(projected).max() + 1
        self.largest = norms.max()
        self.width = FIRST_WIDTH
        self.begins = np.arange(PROJECTIONS) * len(self.vectors)

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The ``k`` best ``(inner product, id)`` found, without the query's own row."""
        length = np.linalg.norm(query)
        centre = (query / length) @ self.directions[:-1]
        centre = np.clip(centre, -self.reach, self.reach) + self.shifts
        count = np.zeros(len(self.vectors), np.int64)
        low = high = np.searchsorted(self.sorted, centre)
        seen = np.zeros(len(self.vectors), bool)
        found, scores = np.empty(0, np.int64), np.empty(0)
        width = self.width
        while True:
            reach = min(width, self.reach)
            begin, end = np.searchsorted(self.sorted, [centre - reach, centre + reach])
            # Windows end where their array does.
            begin = np.maximum(begin, self.begins)
            end = np.minimum(end, self.begins + len(self.vectors))
            new = [self.order[i:j] for i, j in zip([*begin, *high], [*low, *end])]
            count += np.bincount(np.concatenate(new), minlength=len(count))
            low, high = begin, end
            new = np.flatnonzero((count > COLLISIONS * PROJECTIONS) & ~seen)
            seen[new] = True
            found, scores = np.append(found, new), np.append(scores, self.vectors[new] @ query)
            if len(found) == len(self.vectors):
                break
            if len(found) > k:
                worst = np.partition(scores, -k - 1)[-k - 1] / (length * self.largest)
                distance = math.sqrt(max(2 - 2 * worst, 1e-12))
                share = math.erf(width / distance / math.sqrt(2))
                if share - CERTAINTY * math.sqrt(share * (1 - share) / PROJECTIONS) >= COLLISIONS:
                    break
            width *= WIDER
        # The next query begins a little below the width that this one needed.
        self.width = max(width / WIDER**2, FIRST_WIDTH)
        if len(found) > k + 1:
            least = np.partition(scores, -k - 1)[-k - 1]
            found = found[scores >= least - 1e-9 * length * self.largest]
        best = []
        exact = (self.vectors[found] * query).sum(axis=1)  # summed alike for each row, so that ties stay ties
        for i, score in zip(found, exact):
            begin = self.ends[i - 1] if i else 0
            best += [(float(score), int(x)) for x in self.ids[begin : min(self.ends[i], begin + k + 1)] if x != own_id]
        return sorted(best, key=lambda x: (-x[0], x[1]))[:k]


def _usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row the ``k`` nearest other rows found.

    Nearest is the largest inner product, in double precision; ties go to the
    smaller id. Vectors that are null, zero, or hold null or non-finite
    components take no part, and vectors of different lengths never meet. A
    query with fewer than ``k`` other rows gets them all.
    """
    usable = vectors.where(_usable(F.col(vector_col)))
    rows = usable.select(
        F.size(vector_col).alias("length"),
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        is_query.alias("asks"),
    )
    blocks = max(math.ceil(rows.count() / BLOCK_ROWS), 1)
    members = rows.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "asks": F.lit(False)})
    queries = rows.where("asks").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = members.unionByName(queries).repartitionByRange(blocks, "block")
    dealt = dealt.sortWithinPartitions("block", "length", "asks", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, block, ids, parts = None, None, [], []
        for batch in batches:
            out: tuple[list, list, list] = ([], [], [])
            places = np.stack([batch.column("block").to_numpy(), batch.column("length").to_numpy()], 1)
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            change = np.any(places[1:] != places[:-1], axis=1) | (asks[1:] != asks[:-1])
            for begin, end in zip([0, *np.flatnonzero(change) + 1], [*np.flatnonzero(change) + 1, len(asks)]):
                if begin == end:
                    continue
                if place != tuple(places[begin]):
                    place, block, ids, parts = tuple(places[begin]), None, [], []
                part = batch.slice(begin, end - begin)
                own = part.column("id").to_numpy()
                values = part.column("vector").flatten().to_numpy().reshape(len(own), -1)
                if not asks[begin]:
                    ids.append(own)
                    parts.append(values)
                    continue
                if not parts:  # no vector of this length is in the block
                    continue
                block = block or Block(np.concatenate(ids), np.concatenate(parts))
                for query_id, query in zip(own.tolist(), values):
                    for score, found in block.search(query_id, query, k):
                        for column, value in zip(out, (query_id, found, score)):
                            column.append(value)
            columns = [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Neighbours of every twentieth id among all vectors of the tables in ``sf_dir``."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
