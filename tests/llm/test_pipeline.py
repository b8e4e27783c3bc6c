"""End-to-end tests for the corpus pipeline. Low-quality text and contact details are synthetic."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from claimloom.llm.bpe import resolve_vocabulary_path
from claimloom.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import values

ROWS = [
    *EDGE_CASE_ROWS[:7],
    *EDGE_CASE_ROWS[8:],
    (10, generate_text(10)),
    (11, generate_text(10)),
    (12, replace_words(generate_text(10), 50)),
    (
        13,
        f"{generate_text(13)} Write to someone@example.org or call +1 (555) 010-9999.",
    ),
    (14, " ".join(f"{word.upper()}!!" for word in generate_text(14).split())),
]


def test_each_stage_consumes_previous_stage_output(spark):
    docs_df = input_df = with_clashing_columns(documents(spark, ROWS))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        stage_outputs.append(docs_df)
    filtered_df, deduped_df, redacted_df, tokenized_df = stage_outputs

    assert (
        filtered_df.columns
        == deduped_df.columns
        == redacted_df.columns
        == input_df.columns
    )
    assert values(filtered_df, "doc_id") == [None, -9, 5, 5, 10, 11, 12, 13]
    assert values(deduped_df, "doc_id") == [None, -9, 5, 10, 13]
    texts = dict(values(redacted_df, "doc_id", "text"))
    expected_changes = {13: f"{generate_text(13)} Write to [EMAIL] or call [PHONE]."}
    assert texts == dict(values(deduped_df, "doc_id", "text")) | expected_changes
    assert redacted_df.filter("n_chars <> length(text)").isEmpty()

    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    for doc_id, _, chunk in values(tokenized_df, "doc_id", "start", "ids"):
        ids_by_doc[doc_id] += np.frombuffer(chunk, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == texts


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
