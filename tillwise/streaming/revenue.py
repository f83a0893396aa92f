"""Incrementally update revenue tables from the invoice feed, accepting arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.operators import cleaning, revenue
from tillwise.sinks.batches import UpsertTable
from tillwise.streaming.runner import StreamRunner


def track_monthly_revenue(feed: DataFrame, runner: StreamRunner) -> DataFrame:
    """Upsert monthly totals into ``monthly_revenue``. Late-arriving lines count toward their invoice month."""
    monthly_totals = revenue.aggregate_by_month(
        cleaning.clean_deliveries(feed, "invoice_date", "total_price")
    )
    table = UpsertTable(
        runner.out.subfolder("monthly_revenue"),
        monthly_totals.schema.toDDL(),
        keys=["invoice_month"],
    )
    runner.run_batches(monthly_totals, "update", table.upsert)
    return table.read()


def track_top_countries(
    feed: DataFrame, runner: StreamRunner, n: int = 10
) -> DataFrame:
    """Overwrite ``top_countries`` with the top ``n`` countries by revenue after each micro-batch.

    Totals for all countries stay in state, so a country can re-enter the ranking.
    """
    totals = revenue.aggregate_by_country(
        cleaning.clean_deliveries(feed, "country", "total_price")
    )
    schema = "position int, country string, revenue double"
    table = UpsertTable(
        runner.out.subfolder("top_countries"), schema, keys=["position"]
    )
    runner.run_batches(
        totals,
        "complete",
        lambda df, batch_id: table.replace(revenue.top_countries(df, n), batch_id),
    )
    return table.read()
