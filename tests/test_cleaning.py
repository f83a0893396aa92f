"""Test the cleaning rules and the RFM features built from cleaned invoice lines."""

import math
from datetime import datetime, timedelta

import pytest

from tests.support import NOON, Line, assert_same_rows, create_lines_df, physical_plan
from tillwise.operators import cleaning, rfm, scaling
from tillwise.operators.scaling import RobustScaler
from tillwise.queries import sales
from tillwise.runtime import create_local_dataframe

VALID_LINES = [
    Line(invoice_no=invoice_no) for invoice_no in (None, "c1", "A1", " C1", "1", "1")
]
INVALID_LINES = [
    Line(customer_id=None, invoice_no="C1", quantity=-1),
    Line(invoice_no="C1", quantity=-1),
    Line(invoice_no="C1"),
    Line(quantity=0),
    *(Line(unit_price=price) for price in (0.0, -1.0, math.nan, None)),
]
RFM_SCHEMA = "customer_id bigint, recency bigint, frequency bigint, monetary double"


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    cleaned_df = cleaning.clean(create_lines_df(spark, VALID_LINES + INVALID_LINES))
    assert_same_rows(cleaned_df, [(*line, 2.0) for line in VALID_LINES])
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df)


def test_audit_counts_dropped_lines_under_first_failed_rule(spark):
    audit = (
        cleaning.audit_cleaning(create_lines_df(spark, VALID_LINES + INVALID_LINES))
        .first()
        .asDict()
    )
    drop_counts = {
        "n_no_customer": 1,
        "n_cancelled": 2,
        "n_non_positive": 5,
        "n_bad_date": 0,
    }
    assert audit == {"n_raw": 14, **drop_counts, "n_clean": 6, "n_customers": 1}


def test_audit_returns_zeros_for_empty_input(spark):
    assert set(cleaning.audit_cleaning(create_lines_df(spark, [])).first()) == {0}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables):
    plan = physical_plan(sales.monthly_revenue(spark, tables))
    assert "GreaterThan(quantity,0)" in plan and "IsNotNull(customer_id)" in plan
    assert "description" not in plan and "country" not in plan


def test_recency_counts_whole_days_of_wall_clock_time(spark):
    after_dst_change = datetime(2024, 3, 10, 12)
    offsets = [
        timedelta(0),
        timedelta(hours=23, minutes=59),
        timedelta(hours=24),
        timedelta(hours=47),
    ]
    lines = [
        Line(customer_id=i, invoice_date=after_dst_change - offset)
        for i, offset in enumerate(offsets)
    ]
    later_cancellation = Line(invoice_no="C1", invoice_date=NOON)
    rfm_df = rfm.build_rfm(
        cleaning.clean(create_lines_df(spark, [*lines, later_cancellation]))
    )
    assert_same_rows(rfm_df.select("customer_id", "recency"), enumerate([1, 1, 2, 2]))


def test_frequency_counts_distinct_non_null_invoices(spark):
    lines = [*VALID_LINES, Line(customer_id=2, invoice_no=None)]
    assert_same_rows(
        rfm.build_rfm(cleaning.clean(create_lines_df(spark, lines))),
        [(1, 1, 4, 12.0), (2, 1, 0, 2.0)],
    )


def test_monetary_sum_is_independent_of_row_order(spark):
    prices = {1: [0.1, 0.2, 0.3], 2: [0.3, 0.2, 0.1]}
    lines = [
        Line(customer_id=customer_id, unit_price=price)
        for customer_id in prices
        for price in prices[customer_id]
    ]
    rfm_df = rfm.build_rfm(cleaning.clean(create_lines_df(spark, lines).coalesce(1)))
    assert {row.monetary for row in rfm_df.collect()} == {math.fsum(prices[1])}


def test_constant_feature_is_centered_but_not_scaled(spark):
    rfm_df = create_local_dataframe(
        spark, [(i, i, 3, 10.0) for i in (1, 2, 3, 4)], RFM_SCHEMA
    )
    scaler = RobustScaler.fit(rfm_df)
    assert scaler.quartiles["recency"] == [1.75, 2.5, 3.25]
    assert RobustScaler.from_frame(scaler.to_frame(spark)) == scaler
    expected = [((days - 2.5) / 1.5, 0.0, 0.0) for days in (1, 2, 3, 4)]
    assert_same_rows(scaler.transform(rfm_df).select(*scaling.SCALED), expected)


def test_infinite_spend_can_be_scaled_but_not_clustered(spark):
    rows = [(i, 1, 1, math.inf if i == 8 else float(i)) for i in range(9)]
    features_df = scaling.scale(create_local_dataframe(spark, rows, RFM_SCHEMA))
    assert features_df.filter("customer_id = 4").first().monetary_scaled == 0
    with pytest.raises(Exception, match="Customer 8 has an infinite spend"):
        scaling.as_points(features_df).collect()
