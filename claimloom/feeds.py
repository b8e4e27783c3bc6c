"""Definitions of the four feeds, which drive type casting, quarantine, merging and export."""

from dataclasses import dataclass, replace

from claimloom.functions.payload import BOOLEAN, DATE, INTEGER, MONEY, Field

RAW_SCHEMA = "raw_data string, loaded_at timestamp_ntz, source_file string"
LINEAGE_COLUMNS = ("source_file", "loaded_at")


@dataclass(frozen=True)
class Feed:
    """Definition of a JSON feed and the table it is flattened into.

    The first field is the business key. Rows missing any `required` field are rejected.
    `event_date` names the record's effective date field, and `insert_only` lists the fields
    that later deliveries must not update.
    """

    name: str
    fields: tuple[Field, ...]
    required: tuple[str, ...]
    event_date: str
    insert_only: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the business key."""
        return self.fields[0].name

    @property
    def field_names(self) -> list[str]:
        """The field names, starting with the business key."""
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The staging column names: the fields followed by the lineage columns."""
        return [*self.field_names, *LINEAGE_COLUMNS]

    @property
    def field_schema(self) -> str:
        """The DDL schema of the fields."""
        return ", ".join(f"{field.name} {field.type.sql_type}" for field in self.fields)

    @property
    def schema(self) -> str:
        """The DDL schema of the staging table, including the lineage columns."""
        return f"{self.field_schema}, source_file string, loaded_at timestamp_ntz"

    @property
    def raw_name(self) -> str:
        """The name of the feed's raw table."""
        return f"raw_{self.name}"

    @property
    def staging_name(self) -> str:
        """The name of the feed's staging table."""
        return f"stg_{self.name}"

    def up_to(self, name: str) -> "Feed":
        """Return a copy with the fields after `name` pruned, to avoid parsing or shuffling them.

        Required fields are always kept. Pruning does not change the merged values, because a later
        field only breaks ties between rows that match on all earlier ones. Catalyst cannot infer
        this on its own.
        """
        last_index = max(map(self.field_names.index, (name, *self.required)))
        return replace(self, fields=self.fields[: last_index + 1])

    def plus(self, *fields: Field) -> "Feed":
        """Return a copy of the feed with `fields` appended."""
        return replace(self, fields=(*self.fields, *fields))

    def with_field(self, name: str, **changes: object) -> "Feed":
        """Return a copy of the feed with `changes` applied to the named field."""
        if name not in self.field_names:
            raise ValueError(f"The {self.name} feed has no field {name!r}")
        fields = (replace(f, **changes) if f.name == name else f for f in self.fields)
        return replace(self, fields=tuple(fields))


# Column names, types and JSON paths of each feed, per the data contract with the source systems.
CLAIMS = Feed(
    name="claims",
    fields=(
        Field("claim_id"),
        Field("member_id"),
        Field("service_date", DATE),
        Field("status"),
        Field("claim_type", path="type"),
        Field("place_of_service"),
        Field("primary_dx_code", path="diagnosis[0].code"),
        Field("provider_npi", path="provider.npi"),
        Field("billed_amount", MONEY, "financials.billed_amount"),
        Field("allowed_amount", MONEY, "financials.allowed_amount"),
        Field("paid_amount", MONEY, "financials.paid_amount"),
        Field("member_liability", MONEY, "financials.member_liability"),
        Field("requires_prior_auth", BOOLEAN),
    ),
    required=("claim_id", "member_id"),
    event_date="service_date",
)

PATIENTS = Feed(
    name="patients",
    fields=(
        Field("member_id"),
        Field("dob", DATE, "birthDate"),
        Field("gender"),
        Field("state", path="address[0].state"),
        Field("zip_code", path="address[0].postalCode"),
        Field("plan_type", path="enrollment.plan_type"),
        Field("enrollment_date", DATE, "enrollment.enrollment_date"),
        Field("pcp_npi", path="enrollment.pcp_npi"),
        Field("line_of_business", path="enrollment.line_of_business"),
    ),
    required=("member_id",),
    event_date="enrollment_date",
)

COVERAGE = Feed(
    name="coverage",
    fields=(
        Field("member_id"),
        Field("subscriber_id"),
        Field("plan_id", path="plan.plan_id"),
        Field("plan_name", path="plan.plan_name"),
        Field("plan_type", path="plan.plan_type"),
        Field("group_id", path="plan.group_id"),
        Field("coverage_start", DATE, "period.start"),
        Field("coverage_end", DATE, "period.end"),
        Field("payor"),
        Field("line_of_business"),
        Field("status"),
    ),
    required=("member_id",),
    event_date="coverage_start",
)

PRIOR_AUTH = Feed(
    name="prior_auth",
    fields=(
        Field("pa_id"),
        Field("member_id"),
        Field("requesting_npi"),
        Field("procedure_code", path="procedure.code"),
        Field("diagnosis_code"),
        Field("submitted_date", DATE),
        Field("decision_date", DATE),
        Field("decision_days", INTEGER),
        Field("status"),
        Field("denial_reason"),
        Field("appeal_outcome"),
        Field("urgency"),
    ),
    required=("pa_id", "member_id"),
    event_date="submitted_date",
    insert_only=(
        "requesting_npi",
        "procedure_code",
        "diagnosis_code",
        "submitted_date",
        "urgency",
    ),
)

FEEDS = (CLAIMS, PATIENTS, COVERAGE, PRIOR_AUTH)

# Pruned claim feeds that cover most reports: service and provider fields, optionally with amounts.
CLAIM_SERVICES = CLAIMS.up_to("provider_npi")
CLAIM_PAYMENTS = CLAIMS.up_to("paid_amount")
