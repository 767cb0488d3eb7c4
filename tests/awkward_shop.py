"""A small retail dataset of edge cases. All names, addresses and malformed values are synthetic.

It includes nulls in every nullable column, many ties, orphaned foreign keys, timestamps in DST
gaps, and skew: one customer, order, product and message each account for about a third of a table.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tillworks.model import CUSTOMER_TYPES, ORDER_STATUSES

BOUNDARY_TIMESTAMPS = [
    datetime(1000, 6, 1, 12),
    datetime(1970, 1, 1),
    datetime(2022, 12, 3),
    datetime(2023, 12, 1),
    datetime(2024, 1, 29, 23, 59, 59),
    datetime(2024, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59, 500_000),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 23, 59, 59, 999_999),
    datetime(2024, 4, 1),
    datetime(2024, 6, 14, 23, 59, 59),
    datetime(2024, 6, 15),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 11),
    datetime(2024, 11, 24, 23, 59, 59),
    datetime(2024, 12, 31, 12),
    datetime(2025, 3, 1),
    datetime(2025, 6, 15),
    datetime(2025, 6, 15, 0, 0, 1),
    datetime(2999, 12, 31),
]
TEXTS = [
    "Ann",
    "ann",
    " Ann ",
    "",
    "NA",
    'say "hi"',
    "a,b",
    "a\\",
    "two\nlines",
    "x\r\ny",
    "岚 жол",
]
EMAILS = [
    "a@b.example",
    "a@.",
    "a@@b.c",
    "a b@c.d",
    "a.b@c",
    "@a@b.c",
    "",
    "null",
    "a@b\n.c",
    None,
]
NAMES = [
    "u-lock",
    " USB hub\t",
    "cook's 2kg",
    "ÉTUDE",
    "Tidy Name",
    " none ",
    "nan",
    "\xa0",
    None,
]
CATEGORIES = ["Garden", "garden", "Toys", "", None]
REGIONS = ["NORTH", "north", "SOUTH", None]
MALFORMED_VALUES = [
    *(None, "", " ", " ", "NA", "None", " NA", "UNKNOWN", "guest", "vip", "PLACED "),
    *(
        "1.",
        ".5",
        ".",
        "1,5",
        "1e2",
        "-0",
        "+ 1",
        "٣",
        "2.005",
        "999.995",
        "2147483648",
        "9" * 20,
    ),
    *(
        "2024-03-05",
        "31-02-2024",
        "5-3-2024",
        "2024-3-10 2:30:0",
        "2024-03-05 24:00:00",
    ),
    *(
        "2024-03-05 23:59:60",
        "0000-00-00 00:00:00",
        "2024-03-05T10:00:00",
        "01-01-0001",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_key(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else choice(other_keys)

    def random_timestamp():
        regular_ts = datetime(2023, 1, 1) + timedelta(
            minutes=72 * rng.randrange(18_000)
        )
        return choice([None, *rng.choices(BOUNDARY_TIMESTAMPS, k=6), *[regular_ts] * 9])

    def order_values():
        customer_id = skewed_key(12, [None] * 6 + list(range(-2, 66)))
        return customer_id, random_timestamp(), choice(ORDER_STATUSES), choice(REGIONS)

    def item_values(order_id):
        price = choice(
            [None, "0", "0.01", "1.01", "19.99", "2500", "5000", "5000", "-3.35"]
        )
        discount = choice(
            [None, "0", "0", "0", "50", "10", "10.01", "100", "100.01", "-5", "33.33"]
        )
        return (
            order_id,
            skewed_key(7, [None, *range(-1, 72), *range(10, 16), *range(10, 16)]),
            choice([None, 0, 1, 1, 1, 2, 3, -1, -4]),
            *(None if text is None else Decimal(text) for text in (price, discount)),
        )

    def random_sent_at():
        return datetime(2025, 3, 8) + timedelta(
            hours=rng.randrange(240), seconds=choice([0, 0, 1])
        )

    def add_duplicates(rows):
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(all_rows, len(all_rows))

    def to_raw_rows(rows):
        def to_raw_value(value):
            if rng.random() < 0.05:
                return choice(MALFORMED_VALUES)
            if isinstance(value, datetime):
                return choice(
                    [f"{value:%Y-%m-%d %H:%M:%S}"] * 3 + [f"\t{value:%d-%m-%Y}\xa0"]
                )
            if isinstance(value, int):
                return choice([f"{value}"] * 5 + [f" {value}\xa0", f"{value:+05d}"])
            return None if value is None else str(value)

        key_conflicts = [
            (choice(rows)[0], *choice(rows)[1:]) for _ in range(len(rows) // 20)
        ]
        format_variants = rng.choices(rows, k=len(rows) // 10)
        return add_duplicates(
            [
                tuple(map(to_raw_value, row))
                for row in rows + key_conflicts + format_variants
            ]
        )

    def order_message(event_id):
        sent_at = random_sent_at()
        changed_at = sent_at.replace(second=0) - timedelta(
            hours=choice([0, 1, 1, 2, 100])
        )
        return (
            event_id,
            skewed_key(395, range(380, 450)),
            *order_values(),
            changed_at,
            sent_at,
        )

    costs = [None, Decimal("0.99"), Decimal("1200.50")]
    shop_tables = {
        "customers": [
            (
                key,
                choice([*TEXTS, None]),
                choice(EMAILS),
                random_timestamp(),
                choice(CUSTOMER_TYPES),
            )
            for key in [*range(-1, 60), 900]
        ],
        "products": [
            (
                key,
                choice(NAMES),
                choice(CATEGORIES),
                choice(["Small", "Large", None]),
                choice(costs),
            )
            for key in [*range(-1, 66), 900, 901]
        ],
        "orders": [(key, *order_values()) for key in range(-1, 400)],
        "order_items": [
            (key, *item_values(skewed_key(5, range(-1, 410)))) for key in range(1200)
        ],
    }
    report_dates = [
        None,
        "",
        "2024-3-1",
        " 2024-03-31\xa0",
        "2023-02-29",
        "0001-01-01",
        "9999-12-31",
    ]
    report_dates += [
        "2024-03-10",
        "2024-11-24",
        "2019-05-01",
        "2023-08-15",
        "2024-03-01 00:00:00",
    ]
    report_types = ["daily", "weekly", "monthly", " WEEKLY\t", "Daily", "yearly", None]
    return {
        **{f"shop_{name}": rows for name, rows in shop_tables.items()},
        **{f"raw_{name}": to_raw_rows(rows) for name, rows in shop_tables.items()},
        "order_feed": add_duplicates(
            [order_message(event_id) for event_id in range(240)]
        ),
        "item_feed": add_duplicates(
            [
                (key, *item_values(skewed_key(420, range(370, 460))), random_sent_at())
                for key in range(1100, 1400)
            ]
            + [(*row, random_sent_at()) for row in shop_tables["order_items"][:5]]
        ),
        "report_requests": [
            (key, choice(report_types), choice(report_dates), choice(report_dates))
            for key in range(120)
        ],
        "csv_uploads": [(1, "orders.csv", "orders", "status,order_id\nPLACED,1\n")],
        **{f"next_{name}": to_raw_rows(rows) for name, rows in shop_tables.items()},
    }
