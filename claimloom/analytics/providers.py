"""Provider reports: rankings within each specialty and referral network analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import count_where, percent, sum_money
from claimloom.marts.claims import active
from claimloom.marts.members import with_member_columns
from claimloom.marts.providers import PROVIDER_COLUMNS
from claimloom.operators.graphs import page_rank
from claimloom.operators.ranking import with_rank
from claimloom.scratch import materialize

REFERRAL_ITERATIONS = 20
REFERRAL_DAMPING = 0.85


def scorecard(
    providers: DataFrame, claims: DataFrame, requests: DataFrame
) -> DataFrame:
    """Summarize claims, payments and denials per provider, ranked by payments within specialty."""
    claim_stats = (
        active(claims)
        .groupBy("provider_npi")
        .agg(
            F.count("*").alias("claims"),
            F.count_distinct("member_id").alias("members"),
            sum_money("billed_amount").alias("total_billed"),
            sum_money("paid_amount").alias("total_paid"),
        )
    )
    request_stats = requests.groupBy(F.col("requesting_npi").alias("provider_npi")).agg(
        F.count("*").alias("requests"), count_where("status = 'denied'").alias("denied")
    )
    scores = (
        providers.select(*PROVIDER_COLUMNS)
        .join(claim_stats, "provider_npi", "left")
        .join(request_stats, "provider_npi", "left")
        .fillna(0)
        .withColumn("denial_rate_pct", percent("denied", "requests", 1))
    )
    materialized = materialize(scores, "scorecard")
    return with_rank(materialized, "provider_specialty", "total_paid", "specialty_rank")


def compute_referral_pagerank(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Compute PageRank over referrals from members' primary care providers to other providers."""
    referrals = (
        with_member_columns(
            active(claims).groupBy("member_id", "provider_npi").count(),
            members,
            "pcp_npi",
        )
        .filter("pcp_npi <> provider_npi")
        .groupBy(
            F.col("pcp_npi").alias("source"), F.col("provider_npi").alias("target")
        )
        .agg(F.sum("count").alias("weight"))
    )
    edges = materialize(referrals, "referrals")
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, got, sent)"
    )
    referral_counts = endpoints.groupBy("node").agg(
        F.sum("got").alias("referrals_in"), F.sum("sent").alias("referrals_out")
    )
    scores = page_rank(edges, REFERRAL_ITERATIONS, REFERRAL_DAMPING)
    return referral_counts.join(scores, "node").withColumnRenamed(
        "node", "provider_npi"
    )
