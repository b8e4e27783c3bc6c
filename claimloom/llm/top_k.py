"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

Vectors are hash-partitioned into shards of bounded size. Within a shard, each dimension's postings
are grouped into segments by quantised impact, and segments are stored by descending impact. A block
of queries accumulates partial scores in that order. The norm of each vector's unread residual is
known, so the Cauchy-Schwarz inequality bounds the error of each partial score. A query terminates
early once these bounds leave only a few top-k candidates, which are then rescored exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.batches import ranges, chunk_by_size

SHARD_VECTORS = 4096
BLOCK_QUERIES = 8192
IMPACT_LEVELS = 32

INDEX_SCHEMA = (
    "shard int, vec_ids array<long>, vectors array<array<long>>, "
    "dimensions array<long>, impacts array<double>, bounds array<long>, postings array<int>"
)

_HIT_SCHEMA = "query_id long, vec_id long, score long"
_QUERY_BATCH_SIZE = 128
_RESCORE_CANDIDATES_PER_RESULT = 32
_MAX_RESCORE_COMPONENTS = 1 << 20
_MAX_SQUARED_NORM = 9e18
_ROUNDING_MARGIN = 1e-9


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and the integer `vector` floor(scale * x) for each valid `embedding`.

    Rows are dropped if their id or vector is null, if a component is null or not finite, or if
    the vector is so large that a score could overflow 64 bits. Rows are deduplicated by id,
    keeping the greatest vector. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.filter(F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.transform(scaled, lambda x: F.floor(x))).alias("vector"))
    )


def build_index(vectors: DataFrame, shards: int) -> DataFrame:
    """Build one index row per shard, with its vectors and posting segments by descending impact."""
    sharded = vectors.select(
        _hash_partition_id(shards).alias("shard"), "vec_id", "vector"
    )
    return sharded.groupBy("shard").applyInArrow(_build_shard_index, INDEX_SCHEMA)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of each query's top `k` (or fewer) vectors.

    Both inputs must be in the format returned by `quantise_embeddings`, and are scanned twice. A
    query never matches the vector with its own id, and ties go to the smaller id. The shorter of
    two vectors is zero-padded. Each task holds one shard and one block of queries at a time, and
    nothing is broadcast.
    """
    num_shards = max(1, math.ceil(vectors.count() / shard_vectors))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    index = build_index(vectors, num_shards).withColumn(
        "block", _explode_partition_ids(num_blocks)
    )
    replicated_queries = queries.select(
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
        "vec_id",
        "vector",
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        empty = [np.empty((3, 0), np.int64)]
        hits = list(Shard(shard).search(block, k)) if len(shard) and len(block) else []
        return pa.table(list(np.hstack(empty + hits)), ["query_id", "vec_id", "score"])

    cogrouped = index.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(search, _HIT_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class Shard:
    """A searchable in-memory shard, loaded from one index row."""

    def __init__(self, row: pa.Table) -> None:
        self.ids, self.dimensions, self.impacts, self.bounds, self.postings = (
            row[name][0].values.to_numpy()
            for name in ("vec_ids", "dimensions", "impacts", "bounds", "postings")
        )
        self.vectors = _to_matrix(row["vectors"][0].values)
        self.stops = list(self._stops())
        self.segments_read = 0

    def search(self, block: pa.Table, k: int) -> Iterator[np.ndarray]:
        """Yield query ids, vector ids and exact scores of each query's top `k` in this shard."""
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = block[start : start + _QUERY_BATCH_SIZE]
            query_ids = batch["vec_id"].to_numpy()
            queries = _to_matrix(
                batch["vector"].combine_chunks(), self.vectors.shape[1]
            )
            query_idx, vector_idx = np.nonzero(
                self._possible_members(query_ids, queries, k)
            )
            scores = np.empty(len(vector_idx), np.int64)
            for chunk in chunk_by_size(
                np.full(len(vector_idx), queries.shape[1]), _MAX_RESCORE_COMPONENTS
            ):
                scores[chunk] = np.einsum(
                    "ij,ij->i",
                    queries[query_idx[chunk]],
                    self.vectors[vector_idx[chunk]],
                )
            order = np.lexsort((self.ids[vector_idx], -scores, query_idx))
            top_idx = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            yield np.stack(
                [
                    query_ids[query_idx[top_idx]],
                    self.ids[vector_idx[top_idx]],
                    scores[top_idx],
                ]
            )

    def _possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a query-by-vector mask of the candidates for each query's top `k`."""
        is_candidate = query_ids[:, None] != self.ids
        if len(self.ids) <= k:
            return is_candidate
        active_queries = np.arange(len(query_ids))
        weights = np.ascontiguousarray(queries.T, float)
        partial_scores = np.zeros((len(self.ids), len(query_ids)))
        num_read = 0
        for stop, residual_norms in self.stops:
            for segment in range(num_read, stop):
                impacts = self.impacts[segment] * weights[self.dimensions[segment]]
                partial_scores[self._owners(segment)] += impacts
            num_read = stop

            error_bounds = np.outer(np.linalg.norm(weights, axis=0), residual_norms)
            estimates = np.where(
                is_candidate[active_queries], partial_scores.T, -np.inf
            )
            kth_lower_bound = np.partition(estimates - error_bounds, -k, axis=1)[
                :, [-k]
            ]
            is_candidate[active_queries] &= estimates + error_bounds >= kth_lower_bound
            over_limit = (
                is_candidate[active_queries].sum(axis=1)
                > _RESCORE_CANDIDATES_PER_RESULT * k
            )
            if not over_limit.any():
                break
            active_queries = active_queries[over_limit]
            weights = weights.compress(over_limit, axis=1)
            partial_scores = partial_scores.compress(over_limit, axis=1)
        self.segments_read += num_read
        return is_candidate

    def _owners(self, segment: int) -> np.ndarray:
        return self.postings[self.bounds[segment] : self.bounds[segment + 1]]

    def _stops(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the segment offsets at which to prune, with each vector's residual norm there.

        Pruning runs after each impact level that halves the mean residual norm, and after the last.
        """
        full_norms = np.linalg.norm(self.vectors, axis=1)
        residuals = self.vectors.astype(float)
        prev_mean_norm = full_norms.mean()
        num_read = 0
        for stop in np.flatnonzero(np.diff(np.abs(self.impacts), append=0)) + 1:
            for segment in range(num_read, stop):
                residuals[
                    self._owners(segment), self.dimensions[segment]
                ] -= self.impacts[segment]
            num_read = stop
            norms = np.linalg.norm(residuals, axis=1)
            if norms.mean() <= prev_mean_norm / 2 or stop == len(self.impacts):
                prev_mean_norm = norms.mean()
                yield stop, norms + _ROUNDING_MARGIN * full_norms


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _build_shard_index(rows: pa.Table) -> pa.Table:
    vectors = _to_matrix(rows["vector"].combine_chunks())
    step = max(1.0, np.abs(vectors).max(initial=0) / IMPACT_LEVELS)
    levels = np.rint(vectors / step)
    vector_idx, dimensions = np.nonzero(levels)
    impacts = step * levels[vector_idx, dimensions]
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    vector_idx = vector_idx[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    segment_starts = np.flatnonzero(
        (np.diff(dimensions, prepend=-1) != 0) | (np.diff(impacts, prepend=0) != 0)
    )
    arrays = {
        "vec_ids": rows["vec_id"].combine_chunks(),
        "vectors": rows["vector"].combine_chunks(),
        "dimensions": dimensions[segment_starts],
        "impacts": impacts[segment_starts],
        "bounds": np.append(segment_starts, len(vector_idx)),
        "postings": vector_idx.astype(np.int32),
    }
    index_row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], **index_row})


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack integer lists as rows, zero-padded or truncated to `width` (default: the longest)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), np.int64)
    indices = np.repeat(np.arange(len(vectors)), lengths), ranges(
        np.zeros_like(lengths), lengths
    )
    matrix[indices] = vectors.flatten().to_numpy()
    return matrix[:, :width]
