"""Tables covering every diagnosis on a claim; the claim fact holds only the primary one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import LINEAGE_COLUMNS
from claimloom.functions.labels import fill_unknown
from claimloom.functions.numbers import count_where, sum_money_or_zero
from claimloom.functions.payload import NULL_TOKENS, PAYLOAD, Field
from claimloom.marts.summaries import IncrementalAggregate
from claimloom.operators.documents import flatten
from claimloom.operators.joins import lookup_join
from claimloom.staging.typed import accepted

DIAGNOSES_TYPE = "array<struct<code: string, display: string>>"

_DIAGNOSIS_FIELDS = (
    Field("diagnosis_code", path="code"),
    Field("diagnosis_display", path="display"),
)


def explode_diagnoses(raw_claims: DataFrame) -> DataFrame:
    """Explode raw claims to one row per diagnosis. A claim with none keeps one row of nulls."""
    return flatten(
        raw_claims, "diagnosis", _DIAGNOSIS_FIELDS, [Field("claim_id")], LINEAGE_COLUMNS
    ).selectExpr(
        "claim_id",
        "position AS dx_position",
        "diagnosis_code",
        "diagnosis_display",
        *LINEAGE_COLUMNS,
    )


def build_diagnosis_dimension(diagnosis_lines: DataFrame) -> DataFrame:
    """Build one row per code with a display name and counts of distinct names and occurrences."""
    return (
        diagnosis_lines.filter("diagnosis_code IS NOT NULL")
        .groupBy("diagnosis_code", "diagnosis_display")
        .count()
        .groupBy("diagnosis_code")
        .agg(
            F.min("diagnosis_display").alias("diagnosis_display"),
            F.count("diagnosis_display").alias("display_variants"),
            F.sum("count").alias("mentions"),
        )
    )


def extract_diagnoses() -> Column:
    """Extract the raw code and display name of each diagnosis in a parsed claim payload."""
    return F.expr(PAYLOAD.at("diagnosis").sql(DIAGNOSES_TYPE))


def diagnosis_spend(
    fact: DataFrame, claim_codes: DataFrame, display_names: DataFrame
) -> DataFrame:
    """Aggregate claims, members and payments by line of business and diagnosis code.

    Claims and payments are also subtotaled for claims where the code is the primary diagnosis.
    """
    is_primary = "primary_dx_code = diagnosis_code"
    totals = (
        lookup_join(claim_codes, fact, ["claim_id"], "inner")
        .groupBy(fill_unknown("line_of_business"), "diagnosis_code")
        .agg(
            F.count("*").alias("claims"),
            F.count_distinct("member_id").alias("members"),
            sum_money_or_zero("paid_amount").alias("total_paid"),
            count_where(is_primary).alias("primary_claims"),
            sum_money_or_zero(f"CASE WHEN {is_primary} THEN paid_amount END").alias(
                "primary_paid"
            ),
        )
    )
    lob_col, code_col, *metric_cols = totals.columns
    return lookup_join(totals, display_names, [code_col]).select(
        lob_col, code_col, "diagnosis_display", *metric_cols
    )


def _explode_typed_diagnoses(claims: DataFrame) -> DataFrame:
    """Explode typed claims to one row per diagnosis. A claim with none keeps one row of nulls."""
    raw_columns = {field.name: F.col(field.path) for field in _DIAGNOSIS_FIELDS}
    return claims.select("claim_id", F.inline_outer("diagnoses")).select(
        "claim_id",
        *(
            F.when(~column.isin(*NULL_TOKENS), column).alias(name)
            for name, column in raw_columns.items()
        ),
    )


def _min_display_names(mentions: DataFrame) -> DataFrame:
    by_code = mentions.filter("diagnosis_code IS NOT NULL").groupBy("diagnosis_code")
    return by_code.agg(F.min("diagnosis_display").alias("diagnosis_display"))


def _distinct_codes(mentions: DataFrame) -> DataFrame:
    by_claim = mentions.groupBy("claim_id").agg(
        F.collect_set("diagnosis_code").alias("codes")
    )
    return by_claim.select("claim_id", F.explode_outer("codes").alias("diagnosis_code"))


# The lexicographically smallest display name per code. Includes claims with missing keys.
DIAGNOSIS_NAMES = IncrementalAggregate(
    lambda claims: _explode_typed_diagnoses(claims).drop("claim_id"), _min_display_names
)

# The distinct codes per claim across all its deliveries, or a single null code if it has none.
CLAIM_CODES = IncrementalAggregate(
    lambda claims: _explode_typed_diagnoses(accepted(claims)).drop("diagnosis_display"),
    _distinct_codes,
)
