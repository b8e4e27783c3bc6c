"""Partition a corpus into shards of near-equal byte size using a k-d tree over its metadata.

Each node is split along its widest dimension at the byte-weighted median, or at the quantile given
by its children's shard counts, until every leaf is one shard. This co-locates similar documents,
so a reader that filters on language or source can skip most shards.

All nodes of a tree level are split together. Exact medians are found by iterative histogram
refinement, so finding a split point needs only scans and partial aggregation, not a sort.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from claimloom.llm.corpus import text_digest, text_or_empty, unique_column_name
from claimloom.operators.frames import create_literal_df
from claimloom.operators.ranking import with_running_totals
from claimloom.scratch import materialize

ROW_OVERHEAD_BYTES = 8

_NUM_BINS = 4096
_COORDINATE_BITS = 20
_GROUP_BITS, _MEMBER_BITS = 24, 18
_TIEBREAK_BITS = _GROUP_BITS + _MEMBER_BITS
_HEAVY_HITTER_SHARD_FRACTION = 0.02
_MAX_COORDINATE = 1e150


class _SplitSearch(NamedTuple):
    """Split search state: the left child needs `wanted` more bytes from keys in [`low`, `high`]."""

    shard: int
    axis: int
    low: int
    high: int
    wanted: float


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and consecutive `slot` in id order.

    Pass either the number of `shards` or the `target_bytes` per shard. A row's size is the UTF-8
    length of its text (0 if null) plus `ROW_OVERHEAD_BYTES`. Numeric dimensions are min-max scaled,
    with null and NaN lowest; other dimensions are ordered by hash, with null as an ordinary value.
    Ties are broken by a hash of the text, so even a heavily skewed source is split evenly.

    Duplicate texts share their minimum coordinates and their shard, unless their total size exceeds
    both 2% of a shard and the largest document, in which case they may be split by id. Each input
    row yields one output row, even if its id is null or duplicated. If there are fewer texts than
    shards, some shards are empty.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "Give at least one dimension, and either shards or target_bytes"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    doc_metadata = docs.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        text_digest().alias("digest"),
        *(
            _dimension_coordinate(docs, name).alias(axis)
            for name, axis in zip(dimensions, axes)
        ),
    )
    rows = materialize(doc_metadata, "described")
    total_bytes, max_doc_bytes, *extents = rows.agg(
        F.expr("coalesce(sum(size), 0)"),
        F.expr("coalesce(max(size), 0)"),
        *(F.array(F.min(axis), F.max(axis)) for axis in axes),
    ).first()
    shards = shards or max(1, -(-total_bytes // target_bytes))

    heavy_hitter_bytes = max(
        max_doc_bytes, _HEAVY_HITTER_SHARD_FRACTION * total_bytes / shards
    )
    points = _build_points(rows, dict(zip(axes, extents)), heavy_hitter_bytes)
    # Maps each node, identified by its first shard id, to its shard count.
    nodes = {0: shards}
    while any(count > 1 for count in nodes.values()):
        points, nodes = _split_tree_level(
            materialize(points, "points"), nodes, len(axes)
        )

    leaves = points.drop("keys").withColumn("count", F.lit(1))
    order_by = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    return with_running_totals(leaves, "shard", order_by, ["count"]).selectExpr(
        "doc_id", "size", "text_crc32", "shard", "running_count - 1 AS slot"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write the documents to a new `output_dir` as Parquet, partitioned by shard, sorted by id."""
    key_col = unique_column_name(docs, "row")
    shard_lookup = assignments.groupBy(
        F.struct("doc_id", "text_crc32").alias(key_col)
    ).agg(F.min("shard").alias("shard"))
    join_key = F.struct("doc_id", F.crc32(text_or_empty()).alias("text_crc32"))
    sharded = (
        docs.drop("shard")
        .withColumn(key_col, join_key)
        .join(shard_lookup, key_col)
        .drop(key_col)
    )
    ordered = sharded.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _dimension_coordinate(docs: DataFrame, name: str) -> Column:
    """Return a row's coordinate along one dimension, as a finite number or null."""
    if not isinstance(docs.select(name).schema[0].dataType, NumericType):
        return F.xxhash64(name).cast("double")
    value = F.col(name).cast("double")
    limit = F.lit(_MAX_COORDINATE)
    return F.when(
        value.isNotNull() & ~F.isnan(value), F.greatest(-limit, F.least(value, limit))
    )


def _build_points(
    rows: DataFrame, extents: dict[str, list[float]], heavy_hitter_bytes: float
) -> DataFrame:
    """Assign all rows to shard 0 and add `keys`: per axis, scaled coordinate then tiebreak bits."""
    min_coordinates = (F.min(axis).alias(f"group_{axis}") for axis in extents)
    by_digest = rows.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.sum("size").alias("group_size"),
        *min_coordinates,
    )
    duplicate_groups = materialize(by_digest.filter("copies > 1"), "groups")

    salt = F.when(
        F.col("group_size") > heavy_hitter_bytes, _hash_bits("doc_id", _MEMBER_BITS)
    ).otherwise(0)
    tiebreaker = F.shiftleft(_hash_bits("digest", _GROUP_BITS), _MEMBER_BITS) + salt

    def axis_key(axis: str, low: float | None, high: float | None) -> Column:
        if low == high:
            return tiebreaker
        scaled = (F.coalesce(f"group_{axis}", axis, F.lit(low)) - low) / (high - low)
        return (
            F.shiftleft(F.floor(scaled * ((1 << _COORDINATE_BITS) - 1)), _TIEBREAK_BITS)
            + tiebreaker
        )

    keys = F.array(*(axis_key(axis, *extent) for axis, extent in extents.items()))
    return rows.join(duplicate_groups, "digest", "left").select(
        "doc_id", "size", "text_crc32", keys.alias("keys"), F.lit(0).alias("shard")
    )


def _hash_bits(column: str, num_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - num_bits)


def _split_tree_level(
    points: DataFrame, nodes: dict[int, int], num_axes: int
) -> tuple[DataFrame, dict[int, int]]:
    """Split every multi-shard node in two. Only one row per node is collected or broadcast."""
    keys = [F.col("keys")[axis] for axis in range(num_axes)]
    bounding_boxes = points.groupBy("shard").agg(
        F.sum("size"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
    )
    searches, children = [], {}
    for shard, size, lows, highs in bounding_boxes.collect():
        num_shards = nodes[shard]
        num_left = nodes[shard] // 2
        children[shard + num_left] = num_shards - num_left
        if num_left:
            children[shard] = num_left
            widths = [
                (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
                for low, high in zip(lows, highs)
            ]
            axis = widths.index(max(widths))
            searches.append(
                _SplitSearch(
                    shard, axis, lows[axis], highs[axis], size * num_left / num_shards
                )
            )

    split_keys = _weighted_quantiles(points, searches)
    splits = [
        (node, axis, split_keys[node], node + children[node])
        for node, axis, *_ in searches
    ]
    splits_df = create_literal_df(
        points.sparkSession, splits, "shard int, axis int, cut long, sibling int"
    )
    reassigned = points.join(F.broadcast(splits_df), "shard", "left").withColumn(
        "shard", F.expr("IF(keys[axis] > cut, sibling, shard)")
    )
    return reassigned.select(*points.columns), children


def _weighted_quantiles(
    points: DataFrame, searches: list[_SplitSearch]
) -> dict[int, int]:
    """Return the inclusive upper key bound of each node's left child.

    The key that straddles the quantile goes to the side that gives the more balanced split.
    """
    split_keys = {}
    cumulative_size = F.sum("size").over(Window.partitionBy("shard").orderBy("bin"))
    while searches:
        searches_df = create_literal_df(
            points.sparkSession,
            searches,
            "shard int, axis int, low long, high long, wanted double",
        )
        quantile_bins = (
            points.join(F.broadcast(searches_df), "shard")
            .withColumn("key", F.expr("keys[axis]"))
            .filter("key BETWEEN low AND high")
            .withColumn(
                "bin", F.expr(f"(key - low) div ((high - low) div {_NUM_BINS} + 1)")
            )
            .groupBy("shard", "axis", "wanted", "bin")
            .agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.sum("size").alias("size"),
            )
            .withColumn("wanted", F.col("wanted") - (cumulative_size - F.col("size")))
            .filter("wanted > 0 AND wanted <= size")
        )
        searches = []
        for row in quantile_bins.collect():
            if row.low < row.high:
                searches.append(
                    _SplitSearch(*(row[name] for name in _SplitSearch._fields))
                )
            else:
                split_keys[row.shard] = row.low - (row.wanted < row.size / 2)
    return split_keys
