"""Small test corpora. All texts, addresses and credentials in them are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.frames import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "digest",
        "_digest",
        "Row",
        "discovered",
        "spans",
        "pattern",
        "count",
        "length",
        "start",
    ),
    *(
        "piece",
        "ids",
        "size",
        "shard",
        "keys",
        "key",
        "node",
        "first_id",
        "class_id",
        "kept",
    ),
    *("n_words", "host", "rule", "payload", "offset", "vector", "score", "a.b"),
)

_SYLLABLES = (
    "ba",
    "ker",
    "lo",
    "min",
    "ta",
    "ven",
    "ri",
    "sol",
    "du",
    "pe",
    "nor",
    "wi",
)
_STOP_WORDS = ("the", "of", "and", "to", "in")


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words. Different seeds produce different sentences."""
    rng, sentences = random.Random(seed), []
    for start in range(0, num_words, 12):
        words = [
            (
                rng.choice(_STOP_WORDS)
                if position % 4 == 2
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for position in range(min(12, num_words - start))
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


def replace_words(text: str, *positions: int) -> str:
    """Return the text with "x" appended to the words at the given positions."""
    words = text.split()
    return " ".join(
        f"{word}x" if position in positions else word
        for position, word in enumerate(words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r "),
    (None, generate_text(4)),
    (None, None),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (5, generate_text(6)),
    (7, "naïve 😀 漢字\u00a0ß\u2028x\0y"),
    (8, "x" * 150_000),
    (-9, generate_text(9, 60_000)),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition documents DataFrame from (doc_id, text) rows, with some null metadata."""
    rows_with_metadata = [
        (
            doc_id,
            text,
            (None, "en", "de")[len(text or "") % 3],
            None,
            text and len(text) or None,
        )
        for doc_id, text in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_literal_df(spark, rows_with_metadata, schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def collect_span_rows(spans_df: DataFrame) -> list[tuple]:
    return [(doc_id, tuple(map(tuple, spans))) for doc_id, spans in spans_df.collect()]
