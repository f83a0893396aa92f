"""Test queries against hand-computed results on a small synthetic retail dataset."""

import math
from datetime import datetime

import pytest

from tests.odd_tables import write_rows
from tests.support import Line, assert_same_rows
from tillwise.queries import density
from tillwise.settings import Settings


def noon(month, day):
    return datetime(2024, month, day, 12)


def sale(customer_id, invoice_no, invoice_date, unit_price, country="Home"):
    return Line(
        invoice_no,
        invoice_date=invoice_date,
        unit_price=float(unit_price),
        customer_id=customer_id,
        country=country,
    )


# RFM: customer 1 is (1, 2, 1500), customer 2 is (32, 1, 300), customer 3 is (11, 1, 50). Customer 4 has only a cancellation.
HISTORY = [
    sale(1, "10", noon(4, 20), 900),
    sale(1, "11", noon(5, 21), 600, "Away"),
    sale(2, "12", noon(4, 20), 150),
    sale(2, "12", noon(4, 20), 150),
    sale(3, "13", noon(5, 11), 50, None),
    sale(4, "C14", noon(5, 30), 70),
    sale(None, "15", noon(5, 30), 80),
]
LABELS = [
    (1, "account_tier", 0),
    (2, "account_tier", 0),
    (3, "account_tier", 5),
    (4, "account_tier", 5),
]
LABELS += [(1, "newsletter", -1), (2, "newsletter", 1)]
# After the feed is applied, the recencies of customers 1, 2, 3 and 9 are 21, 1, 31 and 2.
VALID_FEED_ROWS = [
    (1, noon(6, 10), *sale(2, "20", noon(6, 10), 40)),
    (2, noon(6, 10), *sale(9, "21", noon(6, 9), 25, "Away")),
    (3, noon(6, 11), *sale(1, "10", noon(4, 20), 15, "Away")),
]
INVALID_FEED_ROWS = [
    (4, noon(6, 11), *sale(None, "C22", noon(6, 11), 5)),
    (5, noon(6, 11), *sale(3, "C23", noon(6, 11), -5)),
    (6, noon(6, 11), *sale(3, "24", noon(6, 11), math.nan)),
]
TABLES = {
    "invoice_lines": HISTORY,
    "invoice_feed": [*VALID_FEED_ROWS, VALID_FEED_ROWS[0], *INVALID_FEED_ROWS],
    "customer_labels": LABELS,
    # The centers differ only in recency, so the decision boundary is at 15 days.
    "saved_scalers": [(1, "by recency", 0, 1, 0, 1, 0, 1)],
    "saved_centers": [(1, 0, "Active", 0.0, 0.0, 0.0), (1, 1, "Quiet", 30.0, 0.0, 0.0)],
    "events": [
        (1, noon(1, 1), 7, "purchase", 5.0),
        (1, noon(1, 1), 7, "purchase", 5.0),
        (2, datetime(2024, 1, 3, 11), 8, "purchase", 2.0),
        (3, noon(1, 9), 7, "view", 9.0),
        (4, noon(1, 9), 8, "purchase", 0.0),
    ],
    "orders": [
        (1, 7, noon(1, 1)),
        (2, 7, noon(1, 4)),
        (3, 8, noon(1, 6)),
        (4, 8, noon(1, 9)),
    ],
    "lineitem": [
        (1, 2.0, 10.0, "N"),
        (1, 1.0, 5.0, None),
        (2, 3.0, 1.0, "A"),
        (3, 1.0, 4.0, "N"),
        (4, 1.0, 9.0, "R"),
    ],
}

# For three values, the interquartile range is half the difference between the maximum and the minimum.
SPEND_RANGE = math.log(1501 / 51) / 2


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    for table_name, rows in TABLES.items():
        write_rows(spark, data_dir, table_name, rows)
    return str(data_dir)


def test_outliers_are_ranked_by_descending_spend(spark, shop):
    """In scaled RFM space, customers 2 and 3 are 1.7 apart, and each is about 3 from customer 1."""
    min_two_points = Settings(eps=2.0, min_points=2)
    min_three_points = Settings(eps=2.0, min_points=3)
    assert_same_rows(
        density.dbscan_outlier_accounts(spark, shop, min_two_points),
        [(1, 1, 1, 2, 1500.0, 1)],
    )
    expected = [
        (1, 1, 1, 2, 1500.0, 1),
        (2, 2, 32, 1, 300.0, 2),
        (3, 3, 11, 1, 50.0, 2),
    ]
    assert_same_rows(
        density.dbscan_outlier_accounts(spark, shop, min_three_points), expected
    )
