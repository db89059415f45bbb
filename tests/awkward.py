"""Small random tables of edge cases: nulls, ties, boundary values, orphan keys and unusual text.

All values are synthetic. IDs come from small ranges to produce collisions and dangling foreign
keys. Timestamps come from a short list so that they tie and fall exactly on the jobs' boundaries.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    TimestampNTZType,
)

from haulview.defaults import CLOCK
from haulview.sources.schemas import CATALOG_SCHEMAS, REGISTRY_SCHEMAS, SCHEMAS

TEXTS = [
    *(
        "",
        " ",
        "N",
        "null",
        "a",
        "A",
        "a ",
        "Z",
        "b",
        "Á",
        "Á",
        "ñandú, sur",
        "🚚" * 10,
        "🚚" * 11,
    ),
    *("12", " -7 ", "+3.5", "6,2", "6.2 t", "12\n", "\t5", "1" * 19, "١٢"),
    *('say "hi"\\', "two\nlines\r\x01\x7f", '{"a": 1}', ' {"a":1.0} ', '{"a":', "1:a"),
]
BOUNDARY_TIMES = [
    CLOCK - timedelta(days=days) for days in (-1, 0, 1, 2, 3, 7, 14, 30, 60)
] + [
    datetime(2025, 11, 29),
    datetime(2025, 12, 1),
    datetime(2026, 1, 5),
    datetime(2026, 1, 12),
    datetime(2026, 1, 15),
]
TICK = timedelta(microseconds=1)
STATUSES = [None, 1, 2, 7, 7, 7, 10, 10, 13, 13, 14, 15, 16, 99]
REQUEST_IDS = [-4, 0, *range(1, 58), 2**62 + 1]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, enforcing only what the source guarantees."""
    rng = _RandomValueGenerator(seed)
    tables = {
        name: rng.rows(name, range(1, 7)) for name in CATALOG_SCHEMAS | REGISTRY_SCHEMAS
    }
    tables["requeststatuses"] = rng.rows("requeststatuses", range(1, 16)) + [{"id": 16}]
    tables["businessproducts"] = rng.rows("businessproducts", range(25))
    tables["bookings"] = rng.rows("bookings", range(1, 25))
    tables["booking_addresses"] = rng.rows("booking_addresses", range(80))
    tables["requests"] = rng.rows("requests", REQUEST_IDS, "created_at")
    for name in ("consecutive_ministries", "comply_destinations", "liquidations"):
        tables[name] = rng.rows(name, range(160))

    events = rng.rows("status_events", range(420), "created_at")
    tables["status_events"] = events + [
        {**event, "id": 500 + event["id"]} for event in events[:25]
    ]
    tables["stored_requests"] = _generate_stored_requests(rng, tables["requests"])
    tables["request_polls"] = _generate_polls(rng, tables["requests"])
    tables["sync_runs"] = _generate_runs(rng)
    return tables


class _RandomValueGenerator(random.Random):
    def rows(self, table: str, ids, *required_timestamps: str) -> list[dict]:
        rows = [
            {field.name: self.value(field) for field in SCHEMAS[table]} | {"id": i}
            for i in ids
        ]
        self.shuffle(rows)
        return [
            row | {name: self.time() for name in required_timestamps} for row in rows
        ]

    def changed(self, request: dict) -> dict:
        """Return a copy of the request, either unchanged or with one field regenerated."""
        field = self.choice(SCHEMAS["requests"].fields[2:])
        change = self.choice(
            [{}, {}, {field.name: self.value(field)}, {"created_at": self.time()}]
        )
        return request | change

    def time(self) -> datetime:
        jitter = [
            timedelta(0),
            timedelta(0),
            TICK,
            -TICK,
            -timedelta(seconds=self.uniform(0, 9e4)),
        ]
        return self.choice(BOUNDARY_TIMES) + self.choice(jitter)

    def value(self, field: StructField) -> object:
        if (
            "status" in field.name
            and field.name.endswith("_id")
            or "statatus" in field.name
        ):
            return self.choice(STATUSES)
        if self.random() < 0.12:
            return None
        if field.name == "request_id":
            return self.choice([1, self.choice(REQUEST_IDS), self.randrange(64)])
        if field.name in ("booking_id", "load_id", "trip_id"):
            return self.randrange(28 if field.name == "booking_id" else 200)
        if field.name.endswith("_id"):
            return self.randrange(1, 8)
        match field.dataType:
            case StringType():
                return self.choice(TEXTS)
            case BooleanType():
                return self.random() < 0.5
            case TimestampNTZType():
                return self.time()
            case DateType():
                return date(2026, 1, self.randrange(7, 16))
            case DecimalType():
                return Decimal(
                    self.choice(["0", "0.01", "-5", "1234.5", "99999999.99"])
                )
        return self.choice([-1, 0, 1, 1, 2, 7, 2_000_000_000])


def _generate_stored_requests(
    rng: _RandomValueGenerator, requests: list[dict]
) -> list[dict]:
    deleted_at_source = rng.rows("requests", range(70, 90))
    rows = [rng.changed(request) for request in requests[8:]] + deleted_at_source
    return [
        row
        | {
            "surrogate_id": 3 * index - 5,
            "deleted_at": rng.time() if rng.random() < 0.2 else None,
            "synced_at": rng.choice([rng.time(), CLOCK - timedelta(minutes=20)]),
        }
        for index, row in enumerate(rows)
    ]


def _generate_polls(rng: _RandomValueGenerator, requests: list[dict]) -> list[dict]:
    polls = []
    for hours in (72, 48, 24, 1):
        requests = [rng.changed(request) for request in requests]
        sampled = [request for request in requests if rng.random() < 0.8]
        polls += [
            request | {"polled_at": CLOCK - timedelta(hours=hours)}
            for request in sampled
        ]
    # This poll has no requests inside its own time window.
    polls.append(
        requests[0] | {"created_at": CLOCK, "polled_at": CLOCK - timedelta(hours=30)}
    )
    polls += rng.sample(polls, 20)
    rng.shuffle(polls)
    return polls


def _generate_runs(rng: _RandomValueGenerator) -> list[dict]:
    runs = []
    for target in ("a", "A", "a ", "", "b", "c"):
        for cycles_ago in rng.sample(range(-1, 30), rng.randrange(1, 20)):
            started_at = CLOCK - timedelta(minutes=10 * cycles_ago)
            seconds = rng.choice([0, 0, 84, 84.000001, 600, 1200])
            run = {
                field.name: rng.value(field)
                for field in SCHEMAS["sync_runs"].fields[4:]
            }
            finished_at = (
                started_at + timedelta(seconds=seconds) if rng.random() < 0.9 else None
            )
            id_fields = {"run_id": "0000abcd", "target_name": target}
            runs.append(
                run | id_fields | {"started_at": started_at, "finished_at": finished_at}
            )
    return runs + rng.sample(runs, 5)
