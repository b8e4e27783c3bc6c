"""Builders for small test inputs. Every person, provider and claim in the tests is synthetic."""

import gzip
import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from math import ceil
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimloom.dataset import INPUT_SCHEMAS
from claimloom.feeds import RAW_SCHEMA
from claimloom.ingestion.landing import Landing
from claimloom.operators.frames import create_literal_df

NOW = datetime(2026, 1, 16, 9)
JAN, FEB, MAR, APR = (datetime(2025, month, 1, 2) for month in (1, 2, 3, 4))


def claim(
    claim_id="C1", member_id="M1", *, billed=100, allowed=80, paid=60, **more
) -> dict:
    return {
        "claim_id": claim_id,
        "member_id": member_id,
        "service_date": "2025-01-15",
        "status": "active",
        "provider": {"npi": "P1", "name": "North Clinic", "specialty": "Rehab"},
        "financials": {
            "billed_amount": billed,
            "allowed_amount": allowed,
            "paid_amount": paid,
        },
        **more,
    }


def patient(
    member_id="M1", *, plan="Gold Open", line="Gold", zip_code="01234", **more
) -> dict:
    return {
        "member_id": member_id,
        "birthDate": "1980-02-29",
        "gender": "other",
        "address": [{"state": "QA", "postalCode": zip_code}],
        "enrollment": {
            "plan_type": plan,
            "enrollment_date": "2023-06-01",
            "line_of_business": line,
        },
        **more,
    }


def coverage(member_id="M1", start="2025-01-01", end="2025-12-31", **more) -> dict:
    period = {"start": start, "end": end}
    return {"member_id": member_id, "period": period, "status": "active", **more}


def request(pa_id="A1", member_id="M1", **more) -> dict:
    defaults = {"submitted_date": "2025-01-10", "status": "pending"}
    return {"pa_id": pa_id, "member_id": member_id, **defaults, **more}


def load(loaded_at: datetime, *documents: object, file: str = "a.json") -> list[tuple]:
    """Build the raw rows for one load. Strings and None are used as payloads without serialization."""
    payloads = (
        doc if doc is None or isinstance(doc, str) else json.dumps(doc)
        for doc in documents
    )
    return [(payload, loaded_at, file) for payload in payloads]


def raw(spark: SparkSession, *loads: list[tuple]) -> DataFrame:
    return create_literal_df(spark, [row for rows in loads for row in rows], RAW_SCHEMA)


def write_landing_file(landing: Landing, file_name: str, *lines: object) -> None:
    """Write a JSON Lines file to the landing folder, simulating an upstream delivery."""
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    content = "".join(f"{text}\n" for text in serialized_lines).encode()
    file_bytes = gzip.compress(content) if file_name.endswith(".gz") else content
    Path(landing.folder, file_name).write_bytes(file_bytes)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the input tables to `folder` as Parquet. Omitted tables are written empty.

    Larger tables are split across files so that their rows are only co-located after a shuffle.
    """
    for name, ddl in INPUT_SCHEMAS.items():
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE TABLE shape ({ddl.replace('timestamp_ntz', 'timestamp')})"
            )
            schema = connection.sql("FROM shape").to_arrow_table().schema
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        table = pa.Table.from_pylist(records, schema)
        path = folder / f"{name}.parquet"
        if len(table) < 100:
            pq.write_table(table, path)
        else:
            rows_per_file = ceil(len(table) / 3)
            pq.write_to_dataset(
                table,
                path,
                max_rows_per_file=rows_per_file,
                row_group_size=rows_per_file,
            )
    return str(folder)
