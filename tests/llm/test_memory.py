"""Test that Arrow batch sizes and Python worker memory stay bounded. All texts are synthetic."""

import tracemalloc
from itertools import islice, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark import AccumulatorParam
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from claimloom.llm import batches, bpe, pii
from claimloom.llm.jaccard import drop_near_duplicates
from claimloom.llm.packing import pack_documents
from claimloom.llm.pii import discover_identifiers
from tests.llm.corpora import documents, generate_text, replace_words
from tests.support import settings

MB = 1 << 20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def definition():
    return Path(bpe.resolve_vocabulary_path()).read_text(encoding="utf-8")


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Return an accumulator tracking the largest batch, in bytes, passed to any `mapInArrow` task."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        max_batch_bytes.add(batch.nbytes)
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batch_iter: func(map(record_batch_size, batch_iter)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    return max_batch_bytes


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        discover_identifiers,
        lambda docs_df: pack_documents(docs_df, 2048, 1),
    ],
    ids=["deduplication", "personal_data", "packing"],
)
def test_operators_limit_arrow_batch_size(spark, largest_batch, operator):
    originals = [generate_text(seed, 3000) for seed in range(100)]
    texts = [*originals, *(replace_words(text, 50) for text in originals)]
    operator(documents(spark, enumerate(texts)).coalesce(1))
    assert 0 < largest_batch.value < 1.5 * MB
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_pipeline_redaction_limits_arrow_batch_size(
    spark, largest_batch, monkeypatch, tmp_path
):
    original_all_spans = pii._all_spans

    def instrumented_all_spans(texts, *args):
        largest_batch.add(texts.nbytes)
        return original_all_spans(texts, *args)

    monkeypatch.setattr(pii, "_all_spans", instrumented_all_spans)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pii", corpus_pipeline.redact)])
    docs_df = documents(
        spark, [(seed, generate_text(seed, 3000)) for seed in range(200)]
    )
    docs_df.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 200
    assert 0 < largest_batch.value < 1.5 * MB


def test_respects_session_batch_size_limit(spark, largest_batch):
    with settings(spark, {MAX_BATCH_BYTES_KEY: "16k"}):
        pack_documents(
            documents(spark, [(seed, generate_text(seed)) for seed in range(300)]),
            2048,
            1,
        )
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "16k"
    assert 0 < largest_batch.value < 24_000


def test_restores_session_config_after_job_failure(spark):
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('stop') AS string) AS text"
    )
    with pytest.raises(PySparkException, match="stop"):
        batches.materialize_in_small_batches(failing_df, "failing")
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_encoder_memory_is_bounded_with_many_distinct_words(definition):
    encoder = bpe.TextEncoder(definition, lambda word: [0] * len(word))
    words = (
        "x" * 50 + "".join(letters) for letters in product(ascii_lowercase, repeat=4)
    )
    text_batches = [pa.array([" ".join(islice(words, 5000))]) for _ in range(20)]
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for batch in text_batches:
            encoder.encode(batch)
            retained_bytes = (
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - baseline_arrow_bytes
            )
            assert retained_bytes < 16 * MB
    finally:
        tracemalloc.stop()


def test_token_ids_match_reference_after_cache_eviction(definition, monkeypatch):
    monkeypatch.setattr(bpe, "_CHUNK_MEMO_BYTES", 8000)
    encoder = bpe.TextEncoder(definition, bpe.BacktrackingEncoder(definition))
    reference_tokenizer = Tokenizer.from_str(definition)
    for seed in range(20):
        texts = [generate_text(seed), "", "漢字" * 40, generate_text(seed // 2)]
        encoded = encoder.encode(pa.array(texts)).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
