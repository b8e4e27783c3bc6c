"""Tests for text metrics, the label model and filtering. Low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimloom.llm.quality import (
    LabelingRule,
    fit_label_model,
    filter_by_quality,
    compute_text_metrics,
    score_quality,
)
from claimloom.llm.queries import quality_verdicts
from claimloom.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_final_plan

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LOW_QUALITY_TEXTS = [
    " ".join(f"{word}###" for word in generate_text(1).split()),
    " ".join(f"{word.upper()}!!" for word in generate_text(2).split()),
    " | ".join(word for word in generate_text(3).split() if len(word) > 4),
    "Again " * 90,
    "Too short to judge.",
]


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_metrics_match_python_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "b\r\n", "a\v", "\n", "é&\f", "😀\u00a0<"]
    texts = ["".join(rng.choices(fragments[: 3 + n % 6], k=n // 3)) for n in range(300)]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    scored_df = score_quality(with_clashing_columns(documents(spark, rows))).select(
        "doc_id", *BASE_COLUMNS
    )
    assert_same_rows(
        scored_df.collect(),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )


def test_label_model_learns_accuracies_without_labels_and_outvotes_weak_rule(spark):
    rng = random.Random(0)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.6}
    vote_rows = [
        [
            0 if rng.random() < 0.2 else label * (-1) ** (rng.random() > p)
            for p in correct_probs
        ]
        for label in rng.choices([1, -1], [7, 3], k=20_000)
        for correct_probs in [accuracies.values()]
    ]
    votes_df = create_literal_df(spark, vote_rows, "a int, b int, c int, d int")
    model = fit_label_model(
        votes_df, [LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    )
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    scored_df = model.judge(
        votes_df.withColumns({"n_words": F.lit(99), "n_repeat_words": F.lit(0)})
    )
    assert scored_df.filter("a + b + c = 3 AND d < 0").first().kept


@pytest.mark.parametrize(
    "junk",
    [[], LOW_QUALITY_TEXTS, LOW_QUALITY_TEXTS * 20],
    ids=["no", "little", "mostly"],
)
def test_filter_preserves_clean_rows_at_any_low_quality_ratio(spark, junk):
    clean_rows = (
        [(n, generate_text(n, 30 + 7 * n)) for n in range(20, 50)]
        + EDGE_CASE_ROWS[3:4]
        + EDGE_CASE_ROWS[5:8]
    )
    docs_df = with_clashing_columns(
        documents(spark, [*clean_rows, *EDGE_CASE_ROWS[:3], *enumerate(junk)])
    )
    expected_df = with_clashing_columns(documents(spark, clean_rows))
    assert_same_rows(filter_by_quality(docs_df).collect(), expected_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).collect() == []


def test_metrics_tokenize_once_without_python_udf_or_shuffle(spark):
    metrics_df = compute_text_metrics(
        documents(spark, EDGE_CASE_ROWS[:6]), F.col("doc_id")
    )
    plan = get_final_plan(
        metrics_df.filter("n_words > 1 AND n_repeat_words < n_legible")
    )
    assert plan.count("regexp_extract_all") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_verdicts_match_held_out_labels(spark, sample_tables):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_tables).collect()
    }
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        assert tuple(
            verdicts[doc_id][name] for name in BASE_COLUMNS
        ) == reference_counts(text)
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    for label in (0, 1):
        predictions = [
            verdicts[doc_id].kept
            for doc_id, quality in read_stored_rows(
                sample_tables, "labels", "doc_id", "quality"
            )
            if quality == label and not verdicts[doc_id].base_failed
        ]
        assert sum(predictions) / len(predictions) == pytest.approx(label, abs=0.03)


def test_clean_text_in_unlisted_language_is_kept(spark, large_tables):
    foreign_text = re.sub(r"\b(the|of|and|to|in)\b", "og", generate_text(1, 300))
    corpus_df = spark.read.parquet(f"{large_tables}/documents.parquet").repartition(8)
    scored_df = score_quality(
        corpus_df.unionByName(documents(spark, [(-1, foreign_text)]))
    )
    assert scored_df.filter("doc_id = -1").first().p_good > 0.8
