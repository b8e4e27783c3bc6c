"""Configuration of what a warehouse stages and publishes. Existing warehouses adapt to changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimloom.defaults import CALENDAR
from claimloom.feeds import CLAIMS, COVERAGE, PATIENTS, PRIOR_AUTH, Feed
from claimloom.functions.periods import Calendar
from claimloom.marts.claims import FACT_COLUMNS, claim_fact


@dataclass(frozen=True)
class Model:
    """Feed definitions, claim fact columns and the reporting calendar.

    Each fact column is a name or a SQL expression over the staged claim columns and those added by
    `claim_fact`. The fact must include `claim_id`, `member_id`, `provider_npi` and `service_date`.
    """

    claims: Feed = CLAIMS
    patients: Feed = PATIENTS
    coverage: Feed = COVERAGE
    prior_auth: Feed = PRIOR_AUTH
    fact_columns: tuple[str, ...] = FACT_COLUMNS
    calendar: Calendar = CALENDAR

    @property
    def feeds(self) -> tuple[Feed, ...]:
        """All four feeds."""
        return self.claims, self.patients, self.coverage, self.prior_auth

    def fact(
        self, claims: DataFrame, members: DataFrame, providers: DataFrame
    ) -> DataFrame:
        """Build fact rows from merged claims."""
        return claim_fact(claims, members, providers, self.calendar, self.fact_columns)
