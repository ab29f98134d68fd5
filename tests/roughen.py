"""Generate a dirty copy of the sample tables with hot keys, ties, duplicates, nulls and edge-case strings.

All corruption is synthetic. Only the constraints guaranteed by the raw tables are preserved.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tests.helpers import read_source_rows, write_source
from tillhouse.sources.schemas import TABLE_SCHEMAS

UNIQUE_KEYS = {
    "order_feed": "feed_row",
    "customers_source": "customer_id",
    "product_catalog": "product_id",
    "distributor_master": "feed_row",
    "stockist_inventory": "feed_row",
    "loyalty_affinity": "feed_row",
    "reminder_preferences": "preference_id",
    "store_events": "event_id",
    "landed_files": "upload_id",
}
NON_NULL_COLUMNS = {
    "product_catalog": ("category", "name", "price"),
    "reminder_preferences": ("updated_at",),
    "store_events": ("created_at",),
    "landed_files": ("feed", "origin", "path", "uploaded_at"),
}
# Column name -> (hot value, fraction of rows assigned that value).
HOT_KEYS = {
    "customer_id": (3, 0.33),
    "product_id": (2, 0.33),
    "csr_id": (1, 0.33),
    "stockist_id": (1, 0.33),
    "order_id": (7, 0.01),
    "distributor_id": ("DIS5", 0.1),
    "path": ("shop-1/everything.csv", 0.33),
}
EDGE_CASE_STRINGS = (
    "",
    " ",
    ' "a", b ',
    "two\nlines",
    "cr\rand\r\ncrlf",
    "\tTab",
    "back\\slash\\",
    "#NA",
    "Crème 🍮",
)


def _corrupt_value(value: object, rng: random.Random, nullable: bool = True) -> object:
    if nullable and rng.random() < 0.03:
        return None
    if isinstance(value, dict):
        return {
            name: _corrupt_value(field_value, rng)
            for name, field_value in value.items()
        }
    if isinstance(value, list):
        return [
            _corrupt_value(element, rng)
            for element in value + value[: rng.randrange(2)]
        ]
    if rng.random() > 0.04:
        return value
    if isinstance(value, str):
        return rng.choice(
            [
                rng.choice(EDGE_CASE_STRINGS),
                value.upper(),
                f" {value}\n",
                value[: len(value) // 2],
            ]
        )
    if isinstance(value, datetime):
        return rng.choice(
            [
                value.replace(day=1, hour=0, minute=0, second=0),
                value.replace(microsecond=999_999),
            ]
        )
    if isinstance(value, float):
        return rng.choice([float("nan"), 0.0, 1.0])
    if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
        return value * rng.choice([0, -1])
    return value


def write_dirty_source(source_dir: str, output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    tables = {name: read_source_rows(source_dir, name) for name in TABLE_SCHEMAS}
    for name, rows in tables.items():
        for row in rows:
            for column in [column for column in row if column != UNIQUE_KEYS.get(name)]:
                hot_value, hot_fraction = HOT_KEYS.get(column, (None, 0))
                if rng.random() < hot_fraction:
                    row[column] = hot_value
                else:
                    row[column] = _corrupt_value(
                        row[column], rng, column not in NON_NULL_COLUMNS.get(name, ())
                    )
        if name not in UNIQUE_KEYS:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return write_source(output_dir, **tables)
