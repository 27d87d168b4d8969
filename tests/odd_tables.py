"""Synthetic test tables, sampled from small value pools to force key collisions and tied counts.

They include nulls, duplicate rows, orders that differ only by id, orphaned foreign keys, ids wider
than 32 bits, timestamps exactly at midnight, prices that cause overflow and edge-case strings.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from tallyhouse.model import DIMENSIONS, ORDERS
from tallyhouse.sources.systems import SOURCES

_IDS = [1, 2, 3, 4, 5, 7, 8, 9, 12, 13, 2**33, 2**33 + 5]
_NAMES = ["Ann", "Ann", "Ann", "ann ", "Anna", "Ren\u00e9", "Rene\u0301", "Юля"]
_EMAILS = ["a@example.test", "a@example.test", "A@example.test", "b@example.test", ""]
_ADDRESSES = [
    "1 Elm St",
    "2 Oak St",
    "",
    ' "Flat", 3\\\n',
    "\uff5e street",
    "\U0001f3e0 street",
]
_BIRTHDAYS = [
    date(1900, 1, 1),
    date(1980, 2, 29),
    date(1980, 2, 29),
    date(1999, 12, 31),
]
_PRICES = [
    "0.00",
    "0.01",
    "0.02",
    "15.00",
    "-25.00",
    "24.99",
    "999999999.00",
    "9999999999999.99",
]
_DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 5, 31),
    date(2024, 7, 1),
    date(2024, 11, 30),
    date(2024, 12, 1),
    date(2024, 12, 8),
]
_TIMESTAMPS = [
    *[datetime(2024, 1, 2, 2, 30)] * 12,
    datetime(2024, 10, 1, 3),
    datetime(2024, 10, 20, 14),
    datetime(2024, 11, 30, 23, 59, 59, 999999),
    datetime(2024, 12, 9),
    datetime(2024, 12, 9),
]
_LATE_TIMESTAMPS = [
    datetime(2024, 12, 9, 0, 0, 0, 1),
    datetime(2024, 12, 16),
    datetime(2024, 12, 17, 14),
]

_VALUE_POOLS = {
    "id": _IDS,
    "name": _NAMES,
    "email": _EMAILS,
    "address": _ADDRESSES,
    "birthday": _BIRTHDAYS,
    "description": ["plain", "plain", "x" * 3000],
    "type": ["toys", "toys ", "Toys", "soap", "", "1"],
    "price": [Decimal(price) for price in _PRICES],
    "date": _DAYS,
    "status": [
        "created",
        "in progress",
        "delivery",
        "done",
        "done",
        "Done",
        "cancelled",
        "",
    ],
    "dttm": _TIMESTAMPS,
}


def generate_edge_case_tables(seed):
    """Generate edge-case rows for all twelve tables, keyed by table."""
    rng = random.Random(seed)

    def generate_row(table, null_rate=0.06):
        return {
            field.name: (
                None
                if field.nullable and rng.random() < null_rate
                else rng.choice(_VALUE_POOLS[field.name.rpartition("_")[2]])
            )
            for field in table.fields
        }

    tables = {}
    for dimension in DIMENSIONS:
        ids = [*_IDS[:-1], *range(20, 50)]
        tables[dimension] = [
            generate_row(dimension) | {dimension.id_column: row_id} for row_id in ids
        ]
        rng.choice(tables[dimension])["load_dttm"] = rng.choice(_LATE_TIMESTAMPS)

    tables[ORDERS], existing_records = [], []
    for i in range(300):
        order = generate_row(ORDERS) | {"order_id": 2**32 - 450 + 3 * i}
        if i % 30 == 0:
            order["load_dttm"] = rng.choice(_LATE_TIMESTAMPS)
        if i % 8:
            dim_values = {
                k: v for dim in DIMENSIONS for k, v in rng.choice(tables[dim]).items()
            }
            order |= {dim.id_column: dim_values[dim.id_column] for dim in DIMENSIONS}
            existing_records.append(
                dim_values | {"order_created_date": order["order_created_date"]}
            )
        tables[ORDERS].append(order)
    duplicates = rng.sample(tables[ORDERS], 30)
    tables[ORDERS] += [
        order | {"order_id": order["order_id"] + 1} for order in duplicates
    ]

    merge_keys = [
        "order_created_date",
        *(name for dim in DIMENSIONS for name in dim.key),
    ]
    for source in SOURCES:
        for table in source.tables:
            rows = [
                generate_row(table)
                for _ in range(120 if table is source.orders else 20)
            ]
            for source_row in rows[::2]:
                existing = rng.choice(existing_records[:40])
                source_row.update(
                    {name: existing[name] for name in merge_keys if name in source_row}
                )
            tables[table] = [
                *rows,
                *rng.choices(rows, k=10),
                generate_row(table, null_rate=1),
            ]
    return tables
