"""Similarity self-join of documents by the Jaccard similarity of their word shingles.

1. Exact duplicates are collapsed into one node, so they add no pairwise comparisons.
2. Nodes that match on a band of their MinHash signatures share an LSH bucket. Large buckets are
   split into blocks, and each pair of blocks forms a tile, so a task holds at most two at a time.
3. Within a tile, signatures are compared incrementally, and a pair is pruned as soon as the
   posterior probability that it meets the threshold falls below the tolerance.
4. Texts are fetched only for nodes in a remaining candidate pair, and those pairs are verified
   exactly.

Pairs are never shuffled. Each tile emits per-node link counts and a spanning forest, whose
connected components are the duplicate clusters. When only the clusters are needed, most tiles of a
large near-duplicate group are skipped, because their texts are already known to be connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    Batches,
    to_binary_array,
    flatten_to_bytes,
    find_group_offsets,
    materialize_in_small_batches,
    chunk_by_size,
    split_batches,
    rebatch_by_group,
)
from claimloom.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    text_digest,
    unique_column_name,
    exclude_by_digest,
)
from claimloom.llm.minhash import (
    Pairs,
    SimilarityConfig,
    generate_candidate_pairs,
    meets_jaccard_threshold,
    compute_signatures,
)
from claimloom.operators.graph_tasks import min_component_labels
from claimloom.operators.graphs import connected_components
from claimloom.scratch import materialize

_TILE_KEYS = ("bucket", "band", "low", "high")
_MEMBER_COLUMNS = (*_TILE_KEYS, "block", "node")
_MEMBER_SCHEMA = "bucket long, band int, low long, high long, block long, node long"
_SIGNATURE_SCHEMA = "doc_id long, digest binary, bytes int, signature binary"
_VERIFY_BATCH_PAIRS = 1 << 20


@dataclass(frozen=True)
class BlockConfig:
    """Target block size and the block count at which a bucket is considered large.

    These settings affect performance only, not the result.
    """

    texts: int = 1024
    bytes: int = 4 << 20
    large_bucket: int = 8

    def needed(self) -> Column:
        """Return an aggregate expression for the number of `blocks` a group of nodes needs."""
        num_blocks_sql = (
            f"ceil(greatest(count(*) / {self.texts}, sum(bytes) / {self.bytes}))"
        )
        return F.expr(f"least(count(*), {num_blocks_sql}) AS blocks")


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` and `n_links` to other rows, including exact duplicates.

    `class_id` is the minimum `doc_id` in the row's cluster, a connected component of the links.
    Words are compared without normalization. A text shorter than one shingle is treated as a single
    short shingle, so null, empty and blank texts are linked to each other. Each input row produces
    one output row, even if its id is null or duplicated; a cluster with only null ids has a null
    `class_id`. Other columns are ignored.
    """
    index = _LshIndex(docs, similarity, blocks)
    clusters = _build_duplicate_clusters(index.nodes, index.all_links())
    return index.signed.join(clusters, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each `jaccard_join` cluster, with all its columns.

    Null ids sort last. If several rows tie on id, only one is kept.
    """
    index = _LshIndex(docs, similarity, blocks)
    clusters = _build_duplicate_clusters(index.nodes, index.spanning_links())
    digest_col = unique_column_name(docs, "digest")
    representatives = _get_representative_rows(
        docs, clusters.filter("leads"), digest_col
    )
    return exclude_by_digest(docs, clusters).union(representatives.drop(digest_col))


class _LshIndex:
    """LSH index of row signatures (`signed`), distinct texts (`nodes`) and shared `buckets`."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, blocks: BlockConfig
    ) -> None:
        self.texts = select_id_and_text(docs)
        self.similarity = similarity
        self.blocks = blocks
        with_digests = self.texts.select(
            "doc_id",
            text_digest().alias("digest"),
            F.octet_length("text").alias("bytes"),
            "text",
        )
        signatures = with_digests.mapInArrow(
            partial(_compute_signature_batches, similarity), _SIGNATURE_SCHEMA
        )
        self.signed = materialize_in_small_batches(signatures, "signed")
        distinct_texts = self.signed.groupBy("digest", "bytes", "signature").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        with_node_ids = distinct_texts.withColumn(
            "node", F.monotonically_increasing_id()
        )
        self.nodes = materialize(with_node_ids, "nodes")
        bucket_sizes = (
            self._banded()
            .groupBy("bucket")
            .agg(F.count("*").alias("size"), blocks.needed())
        )
        self.buckets = materialize(
            bucket_sizes.filter("size > 1").drop("size"), "buckets"
        )

    def all_links(self) -> DataFrame:
        """Verify every tile of every bucket, counting each link exactly once."""
        return self._verified(self._members(self.buckets), "sequence(0, blocks - 1)")

    def spanning_links(self) -> DataFrame:
        """Return links with the same connectivity as `all_links`, but without accurate counts.

        The first pass compares each block of a large bucket only with itself and adjacent blocks,
        which takes linear time and connects a group of near duplicates. The second pass compares
        only the nodes outside the bucket's largest component against all other nodes.
        """
        is_large = f"blocks >= {self.blocks.large_bucket}"
        radius = f"IF({is_large}, 1, blocks)"
        nearby_blocks = f"sequence(greatest(block - {radius}, 0), least(block + {radius}, blocks - 1))"
        links = self._verified(self._members(self.buckets), nearby_blocks)
        large_buckets = self.buckets.filter(is_large)
        if large_buckets.isEmpty():
            return links
        reblocked = _reblock_outliers_first(
            self._members(large_buckets), _find_components(links), self.blocks
        )
        outlier_links = self._verified(
            reblocked, "sequence(0, IF(is_stray, blocks, stray_blocks) - 1)"
        )
        return links.union(outlier_links)

    def _banded(self) -> DataFrame:
        band_size = self.similarity.band_size
        return self.nodes.selectExpr(
            "*", f"explode(sequence(0, {self.similarity.bands - 1})) AS band"
        ).selectExpr(
            f"xxhash64(band, substring(signature, band * {band_size} + 1, {band_size})) AS bucket",
            "band",
            "node",
            "bytes",
        )

    def _members(self, buckets: DataFrame) -> DataFrame:
        """Return one row per node in each of the given buckets, with its assigned `block`."""
        members = self._banded().join(broadcast_if_small(buckets), "bucket")
        return members.withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))

    def _verified(self, members: DataFrame, partner_blocks_sql: str) -> DataFrame:
        """Prune and verify the tiles pairing each member's block with `partner_blocks_sql`."""
        tiled = (
            members.join(self.nodes.select("node", "signature"), "node")
            .withColumn("other", F.expr(f"explode({partner_blocks_sql})"))
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .select(*_MEMBER_COLUMNS, "signature")
        )
        pruned = _partition_by_tile(tiled).mapInArrow(
            partial(_prune_candidates, self.similarity), _MEMBER_SCHEMA
        )
        candidates = materialize(pruned, "pruned")
        candidate_nodes = materialize(
            self.nodes.join(candidates, "node", "left_semi"), "wanted"
        )
        candidate_texts = _get_representative_rows(
            self.texts, candidate_nodes, "digest"
        ).join(candidate_nodes, "digest")
        with_digests = candidates.join(
            candidate_nodes.select("node", "digest"), "node"
        ).drop("node")
        to_verify = with_digests.join(candidate_texts, "digest").select(
            *_MEMBER_COLUMNS, "signature", "copies", "text"
        )
        verified = _partition_by_tile(to_verify).mapInArrow(
            partial(_verify_candidates, self.similarity),
            "node long, root long, links long",
        )
        return materialize_in_small_batches(verified, "links")


def _get_representative_rows(
    docs: DataFrame, nodes: DataFrame, digest_col: str
) -> DataFrame:
    """Return one row per materialized node, matching its text and minimum id, plus `digest_col`."""
    join_key_col = unique_column_name(docs, "row")
    node_keys = broadcast_if_small(
        nodes.select(F.struct("digest", "first_id").alias(join_key_col))
    )
    doc_key = F.struct(
        F.col(digest_col).alias("digest"),
        F.col("doc_id").cast("long").alias("first_id"),
    )
    with_digests = docs.withColumn(digest_col, text_digest())
    return with_digests.join(
        node_keys, doc_key == F.col(join_key_col), "left_semi"
    ).dropDuplicates([digest_col])


def _reblock_outliers_first(
    members: DataFrame, components: DataFrame, blocks: BlockConfig
) -> DataFrame:
    """Return members of multi-component buckets, with outliers reassigned to the first blocks.

    An outlier (`is_stray`) is a member outside its bucket's largest component.
    """
    labelled = members.join(components, "node", "left").selectExpr(
        "bucket", "band", "node", "bytes", "coalesce(component, node) AS component"
    )
    labelled = materialize(labelled, "labelled")
    component_sizes = labelled.groupBy("bucket", "component").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("largest")
    )
    flagged = labelled.join(
        materialize(largest_components, "largest"), "bucket"
    ).withColumn("is_stray", F.expr("component <> largest"))
    buckets_with_outliers = (
        flagged.groupBy("bucket", "is_stray")
        .agg(blocks.needed())
        .groupBy("bucket")
        .agg(
            F.expr("sum(blocks) AS blocks"),
            F.expr("sum(blocks * int(is_stray)) AS stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    outlier_block_sql = "pmod(xxhash64(node), stray_blocks)"
    inlier_block_sql = "stray_blocks + pmod(xxhash64(node), blocks - stray_blocks)"
    return flagged.join(
        materialize(buckets_with_outliers, "mixed"), "bucket"
    ).withColumn(
        "block", F.expr(f"IF(is_stray, {outlier_block_sql}, {inlier_block_sql})")
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block")


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.filter("node <> root").selectExpr("node AS source", "root AS target")
    return connected_components(edges)


def _build_duplicate_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = (
        nodes.join(link_counts.join(_find_components(links), "node"), "node", "left")
        .filter("copies > 1 OR links > 0")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    members = materialize(members, "members")
    sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("leader"))
    clusters = members.join(
        materialize(representatives, "leaders"), "component"
    ).selectExpr(
        "digest",
        "first_id",
        "n_links",
        "leader.first_id AS class_id",
        "leader.digest = digest AS leads",
    )
    return materialize(clusters, "classes")


def _compute_signature_batches(
    similarity: SimilarityConfig, batches: Batches
) -> Batches:
    for batch in split_batches(batches, "text"):
        signatures = compute_signatures(batch["text"], similarity)
        signature_array = to_binary_array(
            signatures.ravel(), similarity.values * np.arange(len(batch) + 1)
        )
        yield batch.drop_columns("text").append_column("signature", signature_array)


def _iter_candidate_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[Pairs]:
    """Yield, in order, the candidate pairs that pass pruning in a batch of complete tiles.

    Pairs are formed within the block of a one-block tile, or across the blocks of a two-block tile.
    """
    tile_offsets = find_group_offsets(tiles, _TILE_KEYS)
    block_offsets = find_group_offsets(tiles, (*_TILE_KEYS, "block"))
    tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    block_ends = np.repeat(block_offsets[1:], np.diff(block_offsets))
    has_one_block = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    partner_starts = np.where(has_one_block, np.arange(1, len(tiles) + 1), block_ends)
    signatures = flatten_to_bytes(tiles["signature"])[0].reshape(len(tiles), -1)
    bands = tiles["band"].to_numpy()
    return generate_candidate_pairs(
        signatures, bands, (partner_starts, tile_ends - partner_starts), similarity
    )


def _prune_candidates(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for tiles in rebatch_by_group(batches, _TILE_KEYS):
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _iter_candidate_pairs(similarity, tiles):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.select(_MEMBER_COLUMNS).filter(is_candidate)


def _verify_candidates(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Recompute the candidate pairs, which is cheaper than storing them, and verify each one."""
    for batch in rebatch_by_group(split_batches(batches, "text"), _TILE_KEYS):
        tile_offsets = find_group_offsets(batch, _TILE_KEYS)
        for chunk in chunk_by_size(np.diff(tile_offsets) ** 2, _VERIFY_BATCH_PAIRS):
            yield _compute_links(
                similarity, batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
            )


def _compute_links(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    pairs = np.hstack(list(_iter_candidate_pairs(similarity, tiles)))
    is_link = np.zeros(pairs.shape[1], bool)
    for start, stop in pairwise(find_group_offsets(tiles, _TILE_KEYS)):
        pair_slice = slice(*np.searchsorted(pairs[0], [start, stop]))
        texts = tiles["text"][start:stop]
        is_link[pair_slice] = meets_jaccard_threshold(
            texts, tuple(pairs[:, pair_slice] - start), similarity
        )

    left, right = pairs[:, is_link]
    copy_counts = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    roots = tiles["node"].take(min_component_labels(len(tiles), left, right))
    return pa.record_batch(
        {"node": tiles["node"], "root": roots, "links": link_counts}
    ).filter(link_counts > 0)
