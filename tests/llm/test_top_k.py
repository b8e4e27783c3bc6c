"""Tests that impact-ordered top-k search exactly matches brute-force search."""

import math
from operator import mul

import numpy as np
import pytest

from claimloom.llm.top_k import Shard, build_index, quantise_embeddings, top_k
from claimloom.operators.frames import create_literal_df
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, values

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
VECTOR_SCHEMA = "vec_id long, vector array<long>"
RNG = np.random.default_rng(0)
VECTOR_DATASETS = {
    "dense": RNG.integers(-140, 140, (1500, 24)).tolist(),
    "ties": RNG.integers(-1, 2, (900, 3)).tolist(),
    "huge": (10**9 + RNG.integers(0, 9, (700, 4))).tolist(),
    "ragged": [RNG.integers(-9, 0, number % 5).tolist() for number in range(600)],
    "zero": [[0, 0]] * 60,
    "few": [[1], [-2], [3]],
    "none": [],
}


def brute_force_top_k(vectors: list[list[int]], k: int):
    for query_id in range(0, len(vectors), 50):
        scores = [sum(map(mul, vectors[query_id], vector)) for vector in vectors]
        candidate_ids = (vec_id for vec_id in range(len(vectors)) if vec_id != query_id)
        top_ids = sorted(candidate_ids, key=lambda vec_id: -scores[vec_id])[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize("name", VECTOR_DATASETS)
def test_top_k_matches_brute_force_across_shards_and_query_blocks(spark, name):
    vectors_df = create_literal_df(
        spark, enumerate(VECTOR_DATASETS[name]), VECTOR_SCHEMA
    )
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        5,
        shard_vectors=500,
        block_queries=16,
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(VECTOR_DATASETS[name], 5))


def test_quantisation_drops_invalid_vectors_and_deduplicates_ids(spark):
    invalid = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf], [3e38]]
    rows = [
        *enumerate(invalid, 10),
        (None, [1.0]),
        (1, [0.5, -0.001]),
        (2, []),
        (1, [0.25]),
    ] * 2
    vectors_df = quantise_embeddings(
        with_clashing_columns(create_literal_df(spark, rows, EMBEDDING_SCHEMA)), 256
    )
    assert values(vectors_df) == [(1, [128, -1]), (2, [])]


def test_search_terminates_early_before_low_impact_postings(spark):
    rng = np.random.default_rng(1)
    peaked = (
        rng.integers(-100, 100, (2000, 40))
        + 1000 * np.eye(40, dtype=int)[[*range(40)] * 50]
    )
    vectors_df = create_literal_df(spark, enumerate(peaked.tolist()), VECTOR_SCHEMA)
    shard = Shard(build_index(vectors_df, shards=1).toArrow())
    assert np.all(np.diff(np.abs(shard.impacts)) <= 0)
    (hits,) = shard.search(vectors_df.filter("vec_id % 50 = 0").toArrow(), 5)
    assert hits.T.tolist() == [
        [hit[0], *hit[2:]] for hit in brute_force_top_k(peaked.tolist(), 5)
    ]
    assert shard.bounds[shard.segments_read] < 0.7 * len(shard.postings)
