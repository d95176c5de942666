"""Generate synthetic tables from a small pool of edge-case values, so that ties and duplicates are common.

The uploaded lines are deliberately corrupted for the tests.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from spokehouse.model.operational import (
    BIKE_CHANGES,
    BIKE_TYPES,
    BIKES,
    FEEDBACKS,
    MAINTENANCE,
    OPERATIONAL_TABLES,
    PAYMENTS,
    RENTAL_CHANGES,
    RENTALS,
    STATIONS,
    UPLOAD_LINES,
    USER_CHANGES,
    USERS,
)
from spokehouse.model.table import Table

EXPORTED_TABLES = (
    *OPERATIONAL_TABLES,
    USER_CHANGES,
    BIKE_CHANGES,
    RENTAL_CHANGES,
    UPLOAD_LINES,
)

STORED_KEYS = {
    USERS: ["", "0", "00", "007", "7", "999000000000", *map(str, range(20, 34))],
    BIKE_TYPES: ["Trail Hardtail", "trail hardtail", 'Compact 20"', "Vélo, couché", ""],
    BIKES: [-1, 0, 2**63 - 1, *range(1, 9)],
    STATIONS: [
        "Velmorra Central Quay",
        "Gate",
        "gate",
        "Gate ",
        "",
        'The "Old" Wharf',
        "Причал",
        "🚲",
        "￮",
    ],
    RENTALS: [-(2**63), 2**33, *range(400)],
    MAINTENANCE: list(range(90)),
    PAYMENTS: list(range(500)),
    FEEDBACKS: list(range(150)),
}
NEW_KEYS = {
    USERS: list(map(str, range(50, 75))),
    BIKE_TYPES: ["Tandem", "tandem", "Cargo", "Quad"],
    BIKES: list(range(50, 60)),
    STATIONS: ["Depot", "Depot ", "Pier", "Yard", "Mill"],
    RENTALS: list(range(1000, 1020)),
    MAINTENANCE: list(range(1000, 1020)),
    PAYMENTS: list(range(1000, 1020)),
    FEEDBACKS: list(range(1000, 1020)),
}

# Timestamps near year and quarter boundaries, load cutoffs, a leap day, and New York DST transitions.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2022-12-31 23:59:59",
        "2023-03-10 08:00:00",
        "2023-12-27 20:00:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00:00",
        "2024-01-14 23:00:00",
        "2024-02-29 04:59:59",
        "2024-03-10 01:59:00",
        "2024-03-10 02:30:00",
        "2024-03-31 23:50:00",
        "2024-04-01 00:00:00",
        "2024-06-30 00:00:00",
        "2024-07-01 00:00:00",
        "2024-09-30 12:00:00",
        "2024-11-03 01:30:00",
        "2024-12-31 23:59:59.5",
        "2025-01-01 00:00:00",
        "2025-03-31 10:00:00",
        "2026-01-02 10:00:00",
    )
]
DURATIONS_SECONDS = [
    *(-150, -29.999999, 0, 0.000001, 29.999999, 30, 90, 120, 149.5, 150),
    *(600, 600.000001, 3600, 86400, 90000, 400000),
]
AMOUNTS = [
    Decimal(text)
    for text in ("-5.00", "0.00", "0.01", "2.50", "5.00", "5.00", "99999999.99")
]
EMAILS = [
    *(None, "", " ", "a@x.example", " A@X.example ", "É@x.example", "é@x.example"),
    *(f"{n}@x.example" for n in range(60)),
]
STATUSES = ["available"] * 6 + ["Available", "available ", "in_workshop", ""]
WORDS = [
    "",
    " ",
    "bent fork",
    "BENT FORK",
    'said "ok", left',
    "back\\slash\\",
    "🚲 très",
    '"',
]
COMMENTS = [
    None,
    *WORDS,
    "two\nlines",
    "cr\rlf\r\n",
    '\n"\n',
    "x" * 9000,
    "null",
    "\x00",
]
CORRUPT_FIELDS = [
    *(
        "",
        '""',
        " ",
        '"',
        'a"b',
        '"a"b',
        "a,b",
        " 1",
        "+1",
        "1.",
        ".5",
        "1e3",
        "١",
        "-0",
        "0007",
        "6",
        "0",
        '"3"',
    ),
    *(
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "1.005",
        "-1.005",
        "99999999.994",
        "99999999.995",
    ),
    *(
        "0." + "4" * 60,
        "9" * 60,
        "2024-02-30",
        "2023-2-3",
        "02/29/2024",
        "2/29/2023",
        "13/1/2024",
        "0000-01-01",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "2024-03-10 02:30:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
    ),
    *(
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.5",
        "é" * 12,
        "é" * 13,
        "7" + " " * 300,
        "🚲" * 11 + "\t",
        "x" * 300,
    ),
]


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.starts = {
            key: self.pick(TIMESTAMPS)
            for key in STORED_KEYS[RENTALS] + NEW_KEYS[RENTALS]
        }

    def key(self, table: Table, unknown: float = 0.08):
        """Sample a new key with probability `unknown`, otherwise a stored key, favoring the first to create a hot key."""
        if self.random.random() < unknown:
            return self.pick(NEW_KEYS[table])
        return (
            STORED_KEYS[table][0]
            if self.random.random() < 0.3
            else self.pick(STORED_KEYS[table])
        )

    def after(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(seconds=self.pick(DURATIONS_SECONDS))

    def maybe(self, value):
        return None if self.random.random() < 0.2 else value

    def row(self, table: Table, key, unknown_type_rate: float = 0.0) -> tuple:
        choice = self.pick
        timestamp = self.pick(TIMESTAMPS)
        if table is USERS:
            birth_date = choice(
                [
                    date(1900, 1, 1),
                    date(1994, 12, 31),
                    date(2024, 6, 1),
                    date(2025, 1, 1),
                ]
            )
            return key, choice(WORDS[:3]), choice(EMAILS), birth_date, timestamp.date()
        if table is BIKE_TYPES:
            return key, choice([Decimal("0.60"), Decimal("-0.60"), Decimal("7.10")])
        if table is BIKES:
            return (
                key,
                self.key(BIKE_TYPES, unknown_type_rate),
                choice(WORDS[:2]),
                choice(STATUSES),
            )
        if table is STATIONS:
            return key, f"{self.random.randrange(60)} Row", choice([-1, 0, 1, 3])
        if table is RENTALS:
            start = self.starts[key]
            foreign_keys = (self.key(parent) for parent in table.parents)
            return (
                key,
                *foreign_keys,
                start,
                self.maybe(self.after(start)),
                self.maybe(choice(AMOUNTS)),
                self.after(start),
            )
        if table is MAINTENANCE:
            start = timestamp.date() + timedelta(days=choice([-2, -1, 0, 0, 1]))
            end = self.maybe(start + timedelta(days=choice([-1, 0, 1, 2, 90])))
            return (
                key,
                self.key(BIKES),
                self.key(STATIONS),
                choice(WORDS),
                start,
                end,
                choice(AMOUNTS),
                self.after(timestamp),
            )
        rental_id = self.key(RENTALS)
        if table is PAYMENTS:
            method = choice(["card", "card", " Card ", "CARD\t", "ÉCU", "écu", ""])
            return (
                key,
                rental_id,
                choice(AMOUNTS),
                self.after(self.starts[rental_id]),
                method,
            )
        return (
            key,
            rental_id,
            self.key(USERS),
            choice([None, 1, 2, 3, 4, 5, 5, 5, 6]),
            choice(COMMENTS),
        )

    def changes(self, table: Table, count: int) -> list[tuple]:
        """Generate a change log with timestamp ties, no-op updates, deletes and duplicate events."""
        log, last_row_by_key = [], {}
        for change_id in range(count):
            key = self.key(table, unknown=0.25)
            if key not in last_row_by_key or self.random.random() < 0.7:
                last_row_by_key[key] = self.row(table, key)[: len(table.upload_fields)]
            deleted = () if table is BIKES else (self.random.random() < 0.25,)
            log += [
                (change_id, self.pick(TIMESTAMPS), *deleted, *last_row_by_key[key])
            ] * self.pick([1, 1, 1, 2, 3])
        self.random.shuffle(log)
        return log

    def upload_line(self, table: Table, corruption_rate: float) -> str:
        values = dict(
            zip(
                table.columns,
                self.row(table, self.key(table, unknown=0.8), 0.2),
                strict=True,
            )
        )
        fields = [
            format_csv_field(values[field.name], self.random)
            for field in table.upload_fields
        ]
        return ",".join(
            (
                self.pick(CORRUPT_FIELDS)
                if self.random.random() < corruption_rate
                else field
            )
            for field in fields
        )

    def upload_lines(self) -> list[tuple]:
        file_names = [
            "B.csv",
            "a.csv",
            "a b+c%20.csv",
            "_late.csv",
            "é.csv",
            *(f"{n}.csv" for n in range(12)),
        ]
        files = {"elsewhere/ignored.csv": ["1,2"]}
        for table in OPERATIONAL_TABLES:
            for name in file_names:
                files[f"{table.name}/{name}"] = [
                    self.upload_line(table, 0.01)
                    for _ in range(self.random.randrange(5))
                ]
            files[f"{table.name}/corrupt.csv"] = [
                "",
                *(self.upload_line(table, 0.3) for _ in range(150)),
            ]
        return [
            (name, line_number, line)
            for name, lines in files.items()
            for line_number, line in enumerate(['any "header', *lines], 1)
        ]


def format_csv_field(value, rng: random.Random) -> str:
    if value is None:
        return ""
    if isinstance(value, datetime):
        text = f"{value:%Y-%m-%d %H:%M:%S}"
    elif isinstance(value, date):
        text = rng.choice(
            [
                value.isoformat(),
                f"{value.month}/{value.day}/{value.year}",
                f"{value:%m/%d/%Y}",
            ]
        )
    else:
        text = str(value).replace("\n", " ")
    needs_quotes = not text or "," in text or '"' in text or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def generate_edge_case_tables(seed: int) -> dict[Table, list[tuple]]:
    generator = EdgeCaseDataGenerator(seed)
    tables = {
        table: [generator.row(table, key) for key in keys]
        for table, keys in STORED_KEYS.items()
    }
    rentals_to_duplicate = tables[RENTALS][:40]
    tables[RENTALS] += [
        (500 + n, *row[1:-1], generator.pick(TIMESTAMPS))
        for n, row in enumerate(rentals_to_duplicate)
    ]
    generator.starts = {
        key: generator.pick([start, generator.pick(TIMESTAMPS)])
        for key, start in generator.starts.items()
    }
    return tables | {
        USER_CHANGES: generator.changes(USERS, 90),
        BIKE_CHANGES: generator.changes(BIKES, 120),
        RENTAL_CHANGES: generator.changes(RENTALS, 250),
        UPLOAD_LINES: generator.upload_lines(),
    }
