"""Small synthetic versions of the retail tables, populated with edge-case rows for testing."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.support import Line
from tillwise.runtime import create_local_dataframe
from tillwise.sources.tables import SCHEMAS

RESELLER_ID = 7

_OTHER_SCHEMAS = {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_quantity double, l_extendedprice double, l_returnflag string",
}
_START = datetime(2024, 1, 20, 9, 30)


def write_rows(
    spark: SparkSession,
    data_dir: Path,
    table_name: str,
    rows: Iterable[Sequence],
    part: int = 0,
) -> None:
    """Write the rows as one Parquet part file of a table."""
    (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    table = create_local_dataframe(
        spark, rows, (SCHEMAS | _OTHER_SCHEMAS)[table_name]
    ).toArrow()
    pq.write_table(table, data_dir / f"{table_name}.parquet" / f"part-{part}.parquet")


def _random_line(rng: random.Random, n_customers: int, n_days: int) -> Line:
    invoice_no = str(rng.randrange(12))
    return Line(
        invoice_no=rng.choice(
            [invoice_no] * 12
            + [None, "", f"C{invoice_no}", f"c{invoice_no}", f" C{invoice_no}"]
        ),
        stock_code=rng.choice(["K1", "k1", "K2"]),
        description=rng.choice(
            [None, "", " ", "Café", "Café", "Ａ", "\U0001f381", 'a "b"\nc' * 400]
        ),
        quantity=rng.choice([*range(1, 15), 0, -3, 9000]),
        invoice_date=_START + timedelta(minutes=rng.randrange(n_days * 1440)),
        unit_price=rng.choice(
            [rng.uniform(0.5, 30)] * 16 + [None, math.nan, 0.0, -1.5, 0.001]
        ),
        customer_id=rng.choice(
            [
                None,
                RESELLER_ID,
                RESELLER_ID,
                *(rng.randrange(-2, n_customers) for _ in range(3)),
            ]
        ),
        country=rng.choice(["Home"] * 9 + [None, "HOME", "Home ", "", *"ABCDEFGHÎ"]),
    )


def history_rows() -> list[Line]:
    rng = random.Random(1)
    lines = [_random_line(rng, n_customers=70, n_days=100) for _ in range(500)]
    # Twelve customers with identical purchases, timestamped inside New York's daylight saving time gap.
    tied_lines = [
        Line(customer_id=2**40 + i, invoice_date=datetime(2024, 3, 10, 2, 30))
        for i in range(12)
    ]
    return lines + lines[:25] + tied_lines


def invoice_feed_rows() -> list[tuple]:
    """Return out-of-order feed rows for existing and new customers and invoices, some delivered two or three times."""
    rng = random.Random(2)
    sent_times = [
        datetime(2024, 5, 28) + timedelta(minutes=rng.randrange(7 * 1440))
        for _ in range(200)
    ]
    rows = [
        (line_id, sent_at, *_random_line(rng, n_customers=90, n_days=150))
        for line_id, sent_at in enumerate(sent_times)
    ]
    return rng.sample(rows + rows[:30] + rows[:10], len(rows) + 40)


def write_models(spark: SparkSession, data_dir: Path) -> None:
    """Write the saved models. Model 2 has a zero scale and duplicate centers, 3 has no centers, and 4 has no scaler."""
    scalers = [
        (1, "a", 30, 40, 1, 1, 5, 2),
        (2, "b", 20, 25, 1, 0, 4, 1),
        (3, "c", 0, 1, 0, 1, 0, 1),
    ]
    centers = [
        (1, 0, "Fresh", -0.5, 0.5, 0.5),
        (1, 4, None, 1.0, 0.0, -0.5),
        (2, 9, "Twin", 0.0, 0.0, 1.0),
        (2, 2, "Twin", 0.0, 0.0, 1.0),
        (2, 5, "Quiet", 3.0, 0.0, 0.0),
        (2, 6, "Far", 90.0, 0.0, 0.0),
        (4, 0, "Orphan", 0.0, 0.0, 0.0),
    ]
    write_rows(spark, data_dir, "saved_scalers", scalers)
    write_rows(spark, data_dir, "saved_centers", centers)


def write_all_tables(spark: SparkSession, data_dir: Path) -> None:
    rng = random.Random(3)
    customer_ids = [*range(-2, 75), *range(2**40, 2**40 + 12)]
    labels = [
        *(
            (customer_id, "crm_persona", 3 * rng.randrange(11) - 1)
            for customer_id in customer_ids[5:]
        ),
        *(
            (
                customer_id,
                "account_tier",
                5 if customer_id == RESELLER_ID else customer_id % 2,
            )
            for customer_id in customer_ids
        ),
        *(
            (customer_id, "newsletter", customer_id % 2 - 1)
            for customer_id in customer_ids[::3]
        ),
        *((customer_id, "pending_review", -1) for customer_id in customer_ids[::7]),
        (999, "it's nobody's", 0),
    ]

    def random_timestamp() -> datetime | None:
        return rng.choice(
            [
                None,
                *[_START + timedelta(microseconds=rng.randrange(9 * 86_400_000_000))]
                * 9,
            ]
        )

    def random_amount() -> float | None:
        return rng.choice([None, math.nan, 0.0, -1.0, *[rng.uniform(1, 9)] * 9])

    user_ids = [None, *range(12)]
    event_types = ["purchase"] * 6 + ["Purchase", "purchase ", "view", None]
    events = [
        (
            rng.randrange(40),
            random_timestamp(),
            rng.choice(user_ids),
            rng.choice(event_types),
            random_amount(),
        )
        for _ in range(200)
    ]
    order_lines = [
        (
            rng.randrange(50),
            random_amount(),
            random_amount(),
            rng.choice([None, *"RrAN"]),
        )
        for _ in range(200)
    ]
    write_rows(spark, data_dir, "invoice_lines", history_rows())
    write_rows(spark, data_dir, "invoice_feed", invoice_feed_rows())
    write_rows(spark, data_dir, "customer_labels", labels)
    write_rows(spark, data_dir, "events", events + events[:20])
    write_rows(
        spark,
        data_dir,
        "orders",
        [
            (order_key, rng.choice(user_ids), random_timestamp())
            for order_key in range(5, 60)
        ],
    )
    write_rows(spark, data_dir, "lineitem", order_lines + order_lines[:20])
    write_models(spark, data_dir)
