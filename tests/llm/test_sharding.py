"""Tests that k-d tree shards are balanced, have contiguous slots and co-locate similar docs."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimloom.llm.queries import document_shards
from claimloom.llm.sharding import assign_shards, write_shards
from claimloom.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values


def described(rows):
    encoded = ((doc_id, (text or "").encode()) for doc_id, text, *_ in rows)
    return [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]


def check_contiguous_shard_sizes(assignments, rows) -> dict[int, int]:
    assert_same_rows((row[:3] for row in assignments), described(rows))
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


def test_skewed_source_and_text_are_split_while_small_groups_stay_colocated(spark):
    rng = random.Random(0)
    texts = [f"{number} {'é' * rng.randrange(40)}" for number in range(1500)] * 2 + [
        "hot"
    ] * 3000
    rows = [
        (n, text, rng.choice(["big", "big", "small", None]))
        for n, text in enumerate(texts)
    ]
    docs_df = create_literal_df(spark, rows, "doc_id long, text string, source string")
    total_bytes = sum(size for _, size, _ in described(rows))
    assignments = assign_shards(
        docs_df, ["source"], target_bytes=total_bytes // 7 + 1
    ).collect()

    sizes = check_contiguous_shard_sizes(assignments, rows)
    assert sizes == pytest.approx(dict.fromkeys(range(7), total_bytes / 7), abs=200)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert all(
        shard_by_doc[number] == shard_by_doc[number + 1500] for number in range(1500)
    )


def test_each_node_splits_on_its_widest_dimension(spark):
    rows = [
        (100 + 8 * x + y, f"{x}{y}", x, y * 1e6) for x in range(8) for y in range(8)
    ]
    docs_df = create_literal_df(
        spark, rows, "doc_id long, text string, x int, y double"
    )
    assignments_df = assign_shards(docs_df, ["x", "y"], shards=4)
    quadrants = [(doc_id, 2 * (x >= 4) + (y >= 4e6)) for doc_id, _, x, y in rows]
    assert values(assignments_df, "doc_id", "shard") == quadrants


def test_edge_case_rows_get_unique_slots_and_are_written_to_assigned_shards(
    spark, tmp_path
):
    extremes = F.expr(
        "array(double('nan'), double('inf'), -1e308, NULL)[pmod(doc_id, 4)]"
    )
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "weight", extremes
    )
    assignments_df = assign_shards(
        docs_df, ["lang", "source", "n_chars", "weight"], shards=4
    )
    assert set(
        check_contiguous_shard_sizes(assignments_df.collect(), EDGE_CASE_ROWS)
    ) <= set(range(4))

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "doc_id", "shard") == values(
        assignments_df, "doc_id", "shard"
    )
    assert_same_rows(written_df.select("doc_id", "text").collect(), EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(documents(spark, []), ["lang", "n_chars"], shards=24).collect()
        == []
    )


def test_sample_corpus_shards_are_balanced_within_one_document(spark, large_tables):
    assignments = document_shards(spark, large_tables).collect()
    sizes = check_contiguous_shard_sizes(
        assignments, read_stored_rows(large_tables, "documents", "doc_id", "text")
    )
    balanced_sizes = dict.fromkeys(range(24), sum(sizes.values()) / 24)
    assert sizes == pytest.approx(
        balanced_sizes, abs=max(row.size for row in assignments)
    )
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
