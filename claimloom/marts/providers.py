"""Provider dimension, built from the details embedded in claims and from the provider registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.payload import PAYLOAD, Field, with_payload
from claimloom.marts.summaries import IncrementalAggregate
from claimloom.operators.changes import latest_per_key
from claimloom.operators.documents import ELEMENT, extract_typed_fields, shred
from claimloom.operators.joins import lookup_join

# Extracted from a claim in addition to its staged fields, which include only the provider's NPI.
PROVIDER_DETAIL_FIELDS = (
    Field("provider_name", path="provider.name"),
    Field("provider_specialty", path="provider.specialty"),
)
PROVIDER_COLUMNS = ("provider_npi", "provider_name", "provider_specialty")

_REGISTRY_FIELDS = (
    Field("provider_npi", path="npi"),
    Field("registry_name", path="name"),
    Field("provider_state", path="address.state"),
    Field("provider_zip", path="address.postalCode"),
)


def extract_claim_providers(raw_claims: DataFrame) -> DataFrame:
    """Extract the provider details from each raw claim, including claims with missing keys."""
    fields = [Field("provider_npi", path="provider.npi"), *PROVIDER_DETAIL_FIELDS]
    return shred(raw_claims, fields, ["loaded_at"])


def current_providers(sightings: DataFrame) -> DataFrame:
    """Return the latest loaded record per NPI, so that joining on NPI cannot duplicate claims."""
    with_npi = sightings.filter("provider_npi IS NOT NULL").select(
        *PROVIDER_COLUMNS, "loaded_at"
    )
    return latest_per_key(with_npi, ["provider_npi"], ["loaded_at"])


CURRENT_PROVIDERS = IncrementalAggregate(
    entries=lambda claims: claims.select(*PROVIDER_COLUMNS, "loaded_at"),
    combine=current_providers,
)


def provider_variants(sightings: DataFrame) -> DataFrame:
    """Return each NPI's distinct name and specialty pairs, flagging exactly one as `is_current`."""
    variants = (
        sightings.filter("provider_npi IS NOT NULL")
        .groupBy(*PROVIDER_COLUMNS)
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    sort_key = F.struct("loaded_at", "provider_name", "provider_specialty")
    latest = variants.groupBy("provider_npi").agg(F.max(sort_key).alias("newest"))
    return lookup_join(variants, latest, ["provider_npi"]).select(
        *PROVIDER_COLUMNS, (sort_key == F.col("newest")).alias("is_current")
    )


def get_latest_registry_records(raw_providers: DataFrame) -> DataFrame:
    """Return the latest registry record per NPI, using its first primary taxonomy as specialty."""
    primary_taxonomies = F.filter(
        PAYLOAD.at("taxonomies").elements(),
        lambda taxonomy: F.try_variant_get(taxonomy, "$.primary", "string") == "true",
    )
    order_cols = ["loaded_at", "source_file", "raw_data"]
    parsed = with_payload(raw_providers).withColumn(
        ELEMENT.column, F.get(primary_taxonomies, 0)
    )
    specialty = Field("registry_specialty", path="desc")
    parsed = extract_typed_fields(
        parsed, ELEMENT, [specialty], [PAYLOAD.column, *order_cols]
    )
    records = extract_typed_fields(
        parsed, PAYLOAD, _REGISTRY_FIELDS, [specialty.name, *order_cols]
    )
    with_npi = records.filter("provider_npi IS NOT NULL")
    return latest_per_key(with_npi, ["provider_npi"], order_cols).drop(*order_cols)


def conform_providers(claim_providers: DataFrame, registry: DataFrame) -> DataFrame:
    """Merge claim and registry providers, preferring registry values, with a flag per source."""
    from_claims = claim_providers.withColumn("on_claims", F.lit(True))
    from_registry = registry.withColumn("in_registry", F.lit(True))
    return from_claims.join(from_registry, "provider_npi", "full").selectExpr(
        "provider_npi",
        "coalesce(registry_name, provider_name) AS provider_name",
        "coalesce(registry_specialty, provider_specialty) AS provider_specialty",
        "provider_state",
        "provider_zip",
        "on_claims IS NOT NULL AS on_claims",
        "in_registry IS NOT NULL AS in_registry",
    )
