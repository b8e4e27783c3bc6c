"""Small synthetic input tables with a high density of edge cases.

Values are drawn from small pools to produce duplicate keys, tied timestamps, boundary dates and
many null or unparsable fields. The corrupted payloads and lines are deliberate.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.builders import write_tables

ABSENT = object()
NULL_VALUES = [ABSENT, None, "", "null", "NULL"]
BAD_DATES = [
    "2025-02-30",
    "2025",
    "2025-1-5",
    "2025-01-05 tbc",
    " 2025-01-05",
    20250105,
]
BAD_NUMBERS = ["n/a", "$5", " 5", "+5", "05", "1,000", True, 1e15]
DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-09-08",
    "2025-01-01",
    "2025-03-31",
    "2025-04-01",
    "2025-04-02",
    "2025-06-30",
    "2025-07-01",
    "2025-12-31",
    "2026-01-01",
]
AMOUNTS = [
    0,
    1,
    3,
    8,
    80,
    160,
    0.005,
    0.015,
    -0.125,
    12.345,
    "12.5",
    -40,
    2.5e2,
    9999999999.99,
]
LOAD_TIMES = [
    datetime(2024, 1, 1),
    datetime(2024, 9, 8, 0, 30),
    datetime(2025, 3, 31, 8),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 4, 1),
    datetime(2025, 7, 1),
    datetime(2026, 1, 15, 21),
    datetime(2026, 2, 1),
]
# The last two sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
NAMES = ["Ana", "ana", "Ana ", 'A "B", C', "é", "é", "～", "\U0001f600"]
LINES = ["Gold", "gold", "Gold ", "Silver", "Unknown", "*"]
MEMBER_IDS = [f"M{number}" for number in range(40)] + ["M0"] * 15 + ["m1", "M1 ", " "]
NPIS = ["100", 100, "200", "300", "400", "500", "0100"]
CODES = ["A1", "a1", "B2", "C3", 7]
UNUSABLE_PAYLOADS = [
    None,
    "",
    "null",
    '"text"',
    "[]",
    "{}",
    "17",
    '{"member_id": "M1"',
    '{"member_id":1} x',
]
DUPLICATE_KEY_JSON = (
    '{"claim_id": "C1", "pa_id": "A1", "member_id": "M1", "meta": {"a": 1, "a": 2}}'
)


class EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def one_of(self, common_values: list, edge_cases: list = NULL_VALUES) -> object:
        return self.random.choice(
            edge_cases if self.random.random() < 0.12 else common_values
        )

    def document(self, **fields: object) -> dict:
        return {key: value for key, value in fields.items() if value is not ABSENT}

    def part(self, **fields: object) -> object:
        return self.one_of([self.document(**fields)], [ABSENT, None, {}, [], "text"])

    def parts(self, factory, most: int = 3) -> object:
        items = [factory() for _ in range(self.random.randint(0, most))]
        return self.one_of(
            [[None if item is ABSENT else item for item in items]], [*NULL_VALUES, {}]
        )

    def day(self) -> object:
        return self.one_of(DAYS, NULL_VALUES + BAD_DATES)

    def amount(self) -> object:
        return self.one_of(AMOUNTS, NULL_VALUES + BAD_NUMBERS)

    def coded(self) -> object:
        sequence = self.one_of([1, "2", 2.5], [100000, "x", ABSENT])
        return self.part(
            code=self.one_of(CODES), display=self.one_of(NAMES), sequence=sequence
        )

    def claim(self) -> dict:
        claim_ids = [f"C{self.random.randrange(200)}"] * 4 + ["C0"]
        timestamps = ["2025-01-01T10:00:00", "2025-01-01T10:00:00.123456"]
        return self.document(
            claim_id=self.one_of(claim_ids),
            claimId=self.one_of([ABSENT, "C0", f"C{self.random.randrange(400)}"]),
            member_id=self.one_of([*MEMBER_IDS, "nobody"]),
            memberId=self.one_of([ABSENT, "M2"]),
            service_date=self.day(),
            status=self.one_of(["active"] * 6 + ["cancelled", "Active"]),
            type=self.one_of(["pharmacy", "Unknown"]),
            place_of_service=self.one_of(["11", 11, "21"]),
            provider=self.part(
                npi=self.one_of(NPIS),
                name=self.one_of(NAMES),
                specialty=self.one_of(["A", "B"]),
            ),
            diagnosis=self.parts(self.coded, most=5),
            procedure=self.parts(self.coded),
            financials=self.part(
                billed_amount=self.one_of([160, self.amount()]),
                allowed_amount=self.amount(),
                paid_amount=self.amount(),
                member_liability=self.amount(),
            ),
            requires_prior_auth=self.one_of([True, "true", False]),
            meta=self.part(
                lastUpdated=self.one_of(
                    timestamps, ["2025-01-01T24:00:00", timestamps[0] + "Z"]
                )
            ),
        )

    def wrapped_claims(self) -> object:
        entries = self.parts(lambda: self.part(resource=self.claim()))
        bundle = self.document(resourceType=self.one_of(["Bundle"]), entry=entries)
        return self.random.choice(
            [bundle, [self.claim(), None, [self.claim()], self.claim()]]
        )

    def patient(self) -> dict:
        def make_address() -> object:
            return self.part(
                state="QA", postalCode=self.one_of(["01234", "01299", 1234, "7"])
            )

        def make_name() -> object:
            given_names = self.parts(lambda: self.one_of(NAMES))
            return self.part(family=self.one_of(NAMES), given=given_names)

        return self.document(
            member_id=self.one_of(MEMBER_IDS),
            birthDate=self.one_of(
                ["1980-02-29", "1500-01-01"], NULL_VALUES + BAD_DATES
            ),
            gender=self.one_of(["other", "unknown", "X"]),
            ssn=self.one_of(["000-00-0000"]),
            name=self.parts(make_name),
            address=self.one_of(
                [[{"state": "QA", "postalCode": "01234"}], self.parts(make_address)]
            ),
            enrollment=self.part(
                plan_type=self.one_of(["Gold Open", "Gold Open", "Silver", "Unknown"]),
                enrollment_date=self.day(),
                pcp_npi=self.one_of(NPIS[:4]),
                line_of_business=self.one_of(["Gold", self.one_of(LINES)]),
            ),
        )

    def coverage(self) -> dict:
        member_number = self.random.randrange(60)
        return self.document(
            member_id=self.one_of([f"M{member_number}"]),
            subscriber_id=self.one_of(
                [f"S{member_number // 2}"] * 8 + [f"S{member_number // 2 + 1}"]
            ),
            plan=self.part(plan_id=self.one_of(CODES), plan_type=self.one_of(NAMES)),
            period=self.part(
                start=self.day(), end=self.one_of([self.day()], ["9999-12-31"])
            ),
            line_of_business=self.one_of(LINES),
            status=self.one_of(["active"] * 4 + ["cancelled"]),
            **{"plan.plan_id": self.one_of([ABSENT], ["A1"])},
        )

    def request(self) -> dict:
        return self.document(
            pa_id=self.one_of([f"A{self.random.randrange(200)}"] * 4 + ["A0"]),
            member_id=self.one_of([*MEMBER_IDS, "stranger"]),
            requesting_npi=self.one_of([*NPIS, "999"]),
            procedure=self.coded(),
            diagnosis_code=self.one_of(CODES),
            submitted_date=self.day(),
            decision_date=self.day(),
            decision_days=self.one_of(
                [0, 1, 2, "12", 7.5, -2.5, -9], [*NULL_VALUES, 99999, 99999.5]
            ),
            status=self.one_of(
                ["approved"] * 4 + ["denied", "pending", "appealed", "Denied"]
            ),
            denial_reason=self.one_of(NAMES),
            appeal_outcome=self.one_of(["overturned", "upheld"]),
            urgency=self.one_of(["routine", "urgent", "emergent", "Unknown"]),
        )

    def provider(self) -> dict:
        def make_taxonomy() -> object:
            return self.part(
                desc=self.one_of(NAMES), primary=self.one_of([True, "true", False, 1])
            )

        return self.document(
            npi=self.one_of([*NPIS[:4], *range(600, 612)]),
            name=self.one_of(NAMES),
            taxonomies=self.parts(make_taxonomy),
            address=self.part(
                state=self.one_of(["QA"]), postalCode=self.one_of(["00932", 932])
            ),
        )

    def text(self, document: object) -> str:
        return json.dumps(document, ensure_ascii=self.random.random() < 0.5)

    def raw(self, factory, count: int) -> list[tuple]:
        payloads = [self.text(factory()) for _ in range(count)] + UNUSABLE_PAYLOADS
        file_names = ["a.json", "b (2).json", "é.json"]
        rows = [
            (p, self.random.choice(LOAD_TIMES), self.random.choice(file_names))
            for p in payloads
        ]
        return rows + self.random.sample(rows, count // 10)

    def landing_lines(self) -> list[tuple]:
        def make_lines(factory, *extra_lines: str) -> list[str]:
            return [self.text(factory()) for _ in range(6)] + [
                "",
                " \t",
                "null",
                ' ["x"] ',
                *extra_lines,
            ]

        lines_by_file = {
            "claims-1.json": make_lines(self.claim),
            "claims-2 (a+b) 100%41 [x] {y} é#?.json.gz": make_lines(self.claim),
            "claims-3.json.gz": make_lines(
                self.claim, '{"cut": ', "1 2", DUPLICATE_KEY_JSON
            ),
            "claims-4.json": ["", " "],
            "patients-1.json.gz": make_lines(self.patient),
            "patients": make_lines(self.patient),
            "prior_auth-1.json": ["TRAILER"],
            "claims.json": make_lines(self.claim),
            "_notes-1.txt": ["not JSON"],
        }
        return [
            (
                file_name,
                700 * line_index + 1,
                line,
                datetime(2026, 1, 18 + file_index % 2, line_index % 2),
            )
            for file_index, (file_name, lines) in enumerate(lines_by_file.items())
            for line_index, line in enumerate(lines)
        ]

    def claim_changes(self) -> list[tuple]:
        def make_change(change_id: int) -> tuple:
            choice = self.random.choice
            amounts = self.random.choices(
                [None, *map(Decimal, ("0", "8.00", "-0.01"))], k=4
            )
            return (
                *(
                    change_id,
                    choice(["insert", "update", "delete", "DELETE"]),
                    choice(LOAD_TIMES),
                ),
                *(f"C{self.random.randrange(180, 220)}", choice(MEMBER_IDS)),
                choice([None, *map(date.fromisoformat, DAYS)]),
                *(
                    choice([None, "active"]),
                    None,
                    None,
                    None,
                    choice([None, "100", "999"]),
                ),
                *(
                    *amounts,
                    choice([None, True]),
                    choice([None, "c.json"]),
                    choice([None, *LOAD_TIMES]),
                ),
            )

        changes = [
            make_change(change_id)
            for change_id in self.random.sample(range(-50, 500), 120)
        ]
        return changes + changes[:20]

    def run_log(self) -> list[tuple]:
        def make_log_entry(log_id: int) -> tuple:
            choice = self.random.choice
            base_ts = datetime(2024, 9, 6, 12, microsecond=choice([0, 0, 1]))
            run_ts = base_ts + timedelta(minutes=30 * self.random.randrange(150))
            return (
                *(log_id, run_ts, choice(["a", "a", "b", "unknown", None])),
                *(
                    choice(["feed", None]),
                    choice([None, 0, 7, 793]),
                    choice([None, 0, 1]),
                ),
                choice(
                    ["FAILED", "FAILED", "FAILED", "SUCCESS", "SKIPPED", "failed", None]
                ),
                *(choice([None, "two\nlines"]), None, None),
            )

        return [
            make_log_entry(log_id) for log_id in self.random.sample(range(1000), 250)
        ]

    def grants(self) -> list[tuple]:
        roles = [
            "analyst",
            "Analyst",
            "community_analyst",
            "admin",
            ' a, "b"/c ',
            "",
            None,
        ]
        lines_of_business = [*LINES, "", None, "two\nlines", "back\\slash"]
        random_grants = [
            (self.random.choice(roles), self.random.choice(lines_of_business))
            for _ in range(30)
        ]
        return [
            *random_grants,
            *[("community_analyst", "Gold")] * 2,
            ("admin", None),
            (None, None),
        ]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    generator = EdgeCaseGenerator(seed)
    duplicate_key_rows = [(DUPLICATE_KEY_JSON, LOAD_TIMES[0], "a.json")]
    bundle_rows = generator.raw(generator.wrapped_claims, 20)
    return write_tables(
        folder,
        raw_claims=generator.raw(generator.claim, 500)
        + bundle_rows
        + duplicate_key_rows,
        raw_patients=generator.raw(generator.patient, 200) + duplicate_key_rows,
        raw_coverage=generator.raw(generator.coverage, 300),
        raw_prior_auth=generator.raw(generator.request, 500),
        raw_providers=generator.raw(generator.provider, 50),
        landing_lines=generator.landing_lines(),
        claim_changes=generator.claim_changes(),
        run_log=generator.run_log(),
        role_lob_mapping=generator.grants(),
    )
