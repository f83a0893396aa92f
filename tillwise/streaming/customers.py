"""Incrementally update customer RFM features and segments from the invoice feed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import recency_days, stable_sum
from tillwise.operators import cleaning, rfm, saved_models
from tillwise.operators.saved_models import SegmentModel
from tillwise.sinks.batches import UpsertTable
from tillwise.streaming.runner import StreamRunner

_AMOUNT_COLUMNS = ["customer_id", "invoice_date", "total_price"]
_INVOICE_KEY = ["customer_id", "invoice_no"]
_SEGMENT_KEY = ["model_id", "customer_id"]
_SEGMENT_SCHEMA = (
    "model_id bigint, customer_id bigint, recency bigint, frequency bigint, monetary double, "
    "cluster_id int, segment string"
)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _compute_running_totals(
    feed: DataFrame, history_stream: DataFrame | None = None
) -> DataFrame:
    """Return a stream of running totals per customer, including purchases from ``history_stream`` if given.

    Line and invoice deduplication use separate keyed state, and each customer's state holds only three
    aggregates. State values therefore stay fixed in size, even for a customer with millions of invoices.
    """
    amounts = cleaning.clean_deliveries(feed, *_AMOUNT_COLUMNS).select(_AMOUNT_COLUMNS)
    # Deduplicate locally first to avoid skew: streaming dropDuplicates runs only after the shuffle,
    # which would send every line of a large invoice to one task.
    invoices = cleaning.clean(feed).select(_INVOICE_KEY)
    invoices = invoices.mapInArrow(_deduplicate_within_batches, invoices.schema)
    if history_stream is not None:
        amounts = amounts.union(history_stream.select(_AMOUNT_COLUMNS))
        invoices = invoices.union(history_stream.select(_INVOICE_KEY))
    return (
        amounts.unionByName(
            invoices.dropna().dropDuplicates(), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.count("invoice_no").alias("frequency"),
            stable_sum("total_price").alias("monetary"),
        )
    )


def _get_customer_table(runner: StreamRunner) -> UpsertTable:
    return UpsertTable(
        runner.out.subfolder("customers"), rfm.TOTALS_SCHEMA, keys=["customer_id"]
    )


def track_rfm(feed: DataFrame, runner: StreamRunner) -> DataFrame:
    """Upsert each micro-batch's updated totals into ``customers`` and return RFM features for all customers.

    Recency is computed on read because a stored value could change for every customer with each new sale.
    """
    customers = _get_customer_table(runner)
    runner.run_batches(_compute_running_totals(feed), "update", customers.upsert)
    return rfm.with_recency(customers.read()).select(
        "customer_id", "last_purchase", *rfm.FEATURES
    )


def track_segments(
    history: DataFrame,
    feed: DataFrame,
    models: Sequence[SegmentModel],
    runner: StreamRunner,
) -> DataFrame:
    """Maintain ``segments`` for each model and customer from the purchase history and the feed.

    The first run aggregates the history by invoice and includes those totals in its first micro-batch,
    so the history is never read again. Each micro-batch scores the customers it updates, plus any other
    customers whose recency increased because the latest purchase time advanced.
    """
    customers = _get_customer_table(runner)
    segments = UpsertTable(
        runner.out.subfolder("segments"), _SEGMENT_SCHEMA, _SEGMENT_KEY
    )

    def rescore_customers(changed_totals: DataFrame, batch_id: int) -> None:
        updated = customers.upsert(changed_totals, batch_id)
        previous = customers.read(before=batch_id)
        prev_latest_sql = rfm.latest_purchase_sql(previous)
        recency = recency_days(
            "last_purchase",
            f"greatest({prev_latest_sql}, {rfm.latest_purchase_sql(updated)})",
        )
        stale = previous.filter(
            recency != recency_days("last_purchase", prev_latest_sql)
        ).join(updated, "customer_id", "left_anti")
        scored = saved_models.assign(
            updated.unionByName(stale).withColumn("recency", recency), models
        )
        segments.upsert(scored.drop("last_purchase", "distance"), batch_id)

    invoices = rfm.aggregate_by_invoice(cleaning.clean(history))
    if not runner.out.is_complete("history"):
        runner.out.write_table("history", invoices)
    history_stream = feed.sparkSession.readStream.schema(invoices.schema).parquet(
        runner.out.path("history")
    )
    runner.run_batches(
        _compute_running_totals(feed, history_stream), "update", rescore_customers
    )
    return segments.read()
