"""Test that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm.jaccard import BlockConfig, drop_near_duplicates, jaccard_join
from claimloom.llm.minhash import (
    SimilarityConfig,
    generate_candidate_pairs,
    meets_jaccard_threshold,
    compute_signatures,
)
from claimloom.llm.queries import similar_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_words,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

# Texts of 84 and 104 words share 80 of 100 shingles, which is exactly the threshold.
AT_THRESHOLD = [
    " ".join(generate_text(20, 105).split()[:length]) for length in (84, 104)
]
BELOW_THRESHOLD = [
    " ".join(generate_text(21, 105).split()[:length]) for length in (83, 104)
]
TEXTS = [
    *AT_THRESHOLD,
    *BELOW_THRESHOLD,
    *(
        replace_words(generate_text(22), *range(10, 10 * num_edits + 1, 10))
        for num_edits in range(9)
    ),
    *(replace_words(generate_text(23, 80), i % 50, i % 7) for i in range(90)),
    *[generate_text(23, 80)] * 40,
    *(f"{generate_text(24, 100)} {generate_text(seed, 20)}" for seed in range(30, 60)),
    replace_words(generate_text(9, 60_000), *range(0, 60_000, 100)),
    *("two words", "two\twords ", "Two words", "two words two"),
]
ROWS = EDGE_CASE_ROWS + list(enumerate(TEXTS, 100))


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"\S+", text or "", re.ASCII)
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def brute_force_clusters(rows) -> tuple[list[int], list[set[int]]]:
    """Return each row's degree in the similarity graph and the row indices in its cluster."""
    shingle_sets = [shingles(text) for _, text in rows]
    degrees = [0] * len(rows)
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 9 * overlap >= 4 * (len(shingle_sets[left]) + len(shingle_sets[right])):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    return degrees, clusters


def brute_force_similarity_join(rows) -> list[tuple]:
    return [
        (
            doc_id,
            min({rows[member][0] for member in members} - {None}, default=None),
            degree,
        )
        for (doc_id, _), degree, members in zip(rows, *brute_force_clusters(rows))
    ]


@pytest.mark.parametrize(
    "blocks", [BlockConfig(), BlockConfig(texts=8, bytes=3000)], ids=["whole", "tiled"]
)
def test_degrees_and_clusters_match_brute_force(spark, blocks):
    joined_df = jaccard_join(
        with_clashing_columns(documents(spark, ROWS)), blocks=blocks
    )
    assert_same_rows(joined_df.collect(), brute_force_similarity_join(ROWS))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    representatives = {
        min(
            members,
            key=lambda member: (ROWS[member][0] is None, ROWS[member][0], member),
        )
        for members in brute_force_clusters(ROWS)[1]
    }
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, ROWS))
    )
    expected_df = with_clashing_columns(
        documents(spark, [ROWS[index] for index in representatives])
    )
    assert deduplicated_df.columns == expected_df.columns
    assert_same_rows(deduplicated_df.collect(), expected_df.collect())


def test_large_buckets_find_duplicates_outside_main_cluster(spark):
    shared_prefix = generate_text(70, 200)
    main_cluster = [
        replace_words(f"{shared_prefix} {generate_text(71, 30)}", position)
        for position in range(60)
    ]
    outliers = [f"{shared_prefix} {generate_text(seed, 30)}" for seed in range(72, 102)]
    near_duplicates = [replace_words(text, 229) for text in outliers]
    rows = list(enumerate([*main_cluster, *outliers, *near_duplicates]))
    expected_ids = {(min(members),) for members in brute_force_clusters(rows)[1]}
    assert len(expected_ids) == 1 + len(outliers)

    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), blocks=BlockConfig(texts=4, large_bucket=3)
    )
    assert_same_rows(deduplicated_df.select("doc_id").collect(), expected_ids)


def test_sample_corpus_join_matches_brute_force(spark, sample_tables):
    expected = brute_force_similarity_join(
        read_stored_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert_same_rows(similar_documents(spark, sample_tables).collect(), expected)


def test_pruning_bounds_match_posterior_tolerance():
    match_rates = np.linspace(0, 1, 200_001)
    for num_hashes, min_matches in SimilarityConfig().agreements_needed.items():
        densities = [
            match_rates**matches * (1 - match_rates) ** (num_hashes - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        prob_below_bound, prob_at_bound = (
            density[match_rates >= 0.8 + 0.2 / 256].sum() / density.sum()
            for density in densities
        )
        assert prob_below_bound < 1e-6 <= prob_at_bound


def test_signature_agreement_estimates_jaccard_with_binomial_variance():
    texts = [
        " ".join(generate_text(seed).split()[:num_words])
        for num_words in (84, 104)
        for seed in range(600)
    ]
    short_signatures, long_signatures = np.split(
        compute_signatures(pa.array(texts), SimilarityConfig()), 2
    )
    agreement = (short_signatures == long_signatures).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.006)
    assert agreement.std() == pytest.approx(math.sqrt(0.8 * 0.2 / 160), rel=0.12)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    def count_candidate_pairs(num_words: int) -> int:
        texts = [
            " ".join(generate_text(seed).split()[:end])
            for seed in range(200)
            for end in (num_words, 104)
        ]
        signatures = np.tile(
            compute_signatures(pa.array(texts), SimilarityConfig()), (32, 1)
        )
        indices = np.arange(len(signatures))
        pairs = generate_candidate_pairs(
            signatures,
            indices // 400,
            (indices + 1, 1 - indices % 2),
            SimilarityConfig(),
        )
        return sum(len(left) for left, _ in pairs)

    assert (count_candidate_pairs(84), count_candidate_pairs(49)) == (200, 0)


def test_verification_is_exact_for_custom_threshold():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    pairs = list(combinations(range(len(texts)), 2))
    is_similar = meets_jaccard_threshold(
        pa.array(texts), tuple(np.transpose(pairs)), SimilarityConfig(threshold=0.5)
    )
    shingle_sets = list(map(shingles, texts))
    assert list(is_similar) == [
        2 * len(shingle_sets[a] & shingle_sets[b])
        >= len(shingle_sets[a] | shingle_sets[b])
        for a, b in pairs
    ]
