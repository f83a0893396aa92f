"""Incrementally update stored tables from new batches without rescanning the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import stable_sum
from tillwise.operators import cleaning, revenue, rfm
from tillwise.runtime import checkpoint, stage
from tillwise.sinks.batches import AppendTable, KeyIndex, UpsertTable
from tillwise.sinks.folder import OutputFolder

HISTORY_BATCH_ID = 0

_REVENUE_TABLE = "revenue_by_month_and_country"
_INCREMENT_SCHEMA = "invoice_month string, country string, revenue double, batch bigint"
_REVENUE_SCHEMA = "invoice_month string, country string, revenue double, previous_revenue double, month_rewritten boolean"


class CustomerTotalsStore:
    """Running totals per customer, initialised from the history and updated by incremental batches.

    Processed line and invoice keys are indexed so that redelivered records are counted only once.
    Recency is computed on read, because storing it would mean updating every customer on each new sale.
    A batch's customer rows are written last and act as its commit marker.
    """

    def __init__(self, out: OutputFolder):
        self._lines = KeyIndex(out.subfolder("merged_lines"), "line_id bigint")
        self._invoices = KeyIndex(
            out.subfolder("invoices"), "invoice_no string, customer_id bigint"
        )
        self._customers = UpsertTable(
            out.subfolder("customers"),
            f"{rfm.TOTALS_SCHEMA}, first_batch bigint, last_batch bigint",
            keys=["customer_id"],
        )

    def start(self, history: DataFrame) -> None:
        """Initialise the totals from historical invoice lines. No-op if already initialised."""
        if not self._customers.batches():
            self._merge(cleaning.clean(history), HISTORY_BATCH_ID)

    def deliver(self, incoming_lines: DataFrame) -> None:
        """Merge incoming lines that have not been processed yet, upserting only the affected customers."""
        if not (committed_batches := self._customers.batches()):
            raise ValueError("Store the history before the first delivery.")
        batch_id = committed_batches[-1] + 1
        purchases = _deduplicate_new_purchases(
            incoming_lines, self._lines, batch_id, *rfm.PURCHASE_COLUMNS
        )
        if not purchases.isEmpty():
            self._lines.record(purchases, batch_id)
            self._merge(purchases, batch_id)

    def _merge(self, purchases: DataFrame, batch_id: int) -> None:
        # Staging gives Spark size statistics, so it can broadcast a small batch instead of shuffling the large tables.
        invoices = stage(rfm.aggregate_by_invoice(purchases))
        invoice_keys = invoices.select("invoice_no", "customer_id").dropna()
        new_invoices = checkpoint(self._invoices.unseen(invoice_keys, batch_id))
        self._invoices.record(new_invoices, batch_id)

        increments = invoices.selectExpr(
            "customer_id",
            "invoice_date AS last_purchase",
            "total_price AS monetary",
            f"{batch_id}L AS first_batch",
        )
        existing_totals = self._customers.read().join(
            invoices, "customer_id", "left_semi"
        )
        merged = (
            increments.unionByName(
                new_invoices.selectExpr("customer_id", "1L AS frequency"),
                allowMissingColumns=True,
            )
            .unionByName(existing_totals.drop("last_batch"))
            .groupBy("customer_id")
            .agg(
                F.max("last_purchase").alias("last_purchase"),
                F.expr("coalesce(sum(frequency), 0) AS frequency"),
                stable_sum("monetary").alias("monetary"),
                F.min("first_batch").alias("first_batch"),
                F.expr(f"{batch_id}L AS last_batch"),
            )
        )
        self._customers.upsert(merged, batch_id)

    def read(self) -> DataFrame:
        """Return each customer's totals, current ``recency``, and first and last batch IDs."""
        return rfm.with_recency(checkpoint(self._customers.read()))


def _deduplicate_new_purchases(
    incoming_lines: DataFrame, line_index: KeyIndex, batch_id: int, *columns: str
) -> DataFrame:
    """Clean, deduplicate and stage incoming lines, excluding those processed in an earlier batch."""
    return stage(
        line_index.unseen(
            cleaning.clean(incoming_lines).select("line_id", *columns), batch_id
        ).distinct()
    )


def merge_deliveries(
    history: DataFrame, feed: DataFrame, out: OutputFolder
) -> DataFrame:
    """Build the customer table from the history, then merge the feed in one batch per ``sent_at`` month.

    Later runs accept either the full feed or an increment; only new lines are merged.
    ``merge_status`` shows whether a customer was ``inserted``, ``updated`` or ``kept`` (unchanged).
    """
    store = CustomerTotalsStore(out)
    store.start(history)
    for year, month in sorted(
        feed.selectExpr("year(sent_at)", "month(sent_at)").distinct().collect()
    ):
        month_start = f"make_timestamp_ntz({year}, {month}, 1, 0, 0, 0)"
        store.deliver(
            feed.filter(
                f"sent_at >= {month_start} AND sent_at < {month_start} + INTERVAL 1 MONTH"
            )
        )
    status = f"if(first_batch != {HISTORY_BATCH_ID}, 'inserted', if(last_batch != {HISTORY_BATCH_ID}, 'updated', 'kept'))"
    return store.read().selectExpr(
        "customer_id", *rfm.FEATURES, f"{status} AS merge_status"
    )


def _revenue_increments_table(out: OutputFolder) -> AppendTable:
    """Return the table of per-batch revenue by month and country. Appending a batch here commits it."""
    return AppendTable(out.subfolder("revenue_additions"), _INCREMENT_SCHEMA)


def _aggregate_batch_revenue(purchases: DataFrame, batch_id: int) -> DataFrame:
    return (
        revenue.aggregate_by_month(purchases, "country")
        .drop("n_lines")
        .withColumn("batch", F.expr(f"{batch_id}L"))
    )


def _publish_revenue(out: OutputFolder) -> DataFrame:
    """Rebuild the monthly revenue partitions affected by unpublished batches from the stored increments."""
    increments = _revenue_increments_table(out)
    publish_log = AppendTable(
        out.subfolder("revenue_published"), "invoice_month string"
    )
    for batch_id in sorted(set(increments.batches()) - set(publish_log.batches())):
        months = increments.read([batch_id]).select("invoice_month").distinct()
        totals = (
            increments.read()
            .join(months, "invoice_month")
            .groupBy("invoice_month", "country")
            .agg(
                stable_sum("revenue").alias("revenue"),
                F.expr(
                    f"max(if(batch = {HISTORY_BATCH_ID}, revenue, NULL)) AS previous_revenue"
                ),
                F.lit(batch_id != HISTORY_BATCH_ID).alias("month_rewritten"),
            )
        )
        out.replace_partitions(_REVENUE_TABLE, totals, partition_by="invoice_month")
        publish_log.append(months, batch_id)
    return out.read_table(_REVENUE_TABLE, _REVENUE_SCHEMA)


def store_revenue(history: DataFrame, out: OutputFolder) -> DataFrame:
    """Write historical revenue by month and country, partitioned by month, unless it is already stored."""
    if not _revenue_increments_table(out).batches():
        purchases = cleaning.clean(history.filter("country IS NOT NULL"))
        _revenue_increments_table(out).append(
            _aggregate_batch_revenue(purchases, HISTORY_BATCH_ID), HISTORY_BATCH_ID
        )
    return _publish_revenue(out)


def refresh_revenue(incoming_lines: DataFrame, out: OutputFolder) -> DataFrame:
    """Add unprocessed lines to the stored revenue, overwriting only the affected month partitions.

    ``incoming_lines`` may be a single batch or the full feed. ``previous_revenue`` always holds the
    revenue from the historical load.
    """
    if not (committed_batches := _revenue_increments_table(out).batches()):
        raise ValueError("Store the history before the first delivery.")
    line_index = KeyIndex(out.subfolder("revenue_lines"), "line_id bigint")
    batch_id = committed_batches[-1] + 1
    purchases = _deduplicate_new_purchases(
        incoming_lines.filter("country IS NOT NULL"),
        line_index,
        batch_id,
        "invoice_date",
        "country",
        "total_price",
    )
    if not purchases.isEmpty():
        line_index.record(purchases, batch_id)
        _revenue_increments_table(out).append(
            _aggregate_batch_revenue(purchases, batch_id), batch_id
        )
    return _publish_revenue(out)


def backfill_snapshots(
    lines: DataFrame, out: OutputFolder, months: list[str] | None = None
) -> DataFrame:
    """Write month-end RFM snapshots partitioned by month. If ``months`` is given, overwrite only those partitions."""
    snapshots = rfm.build_month_end_snapshots(cleaning.clean(lines))
    if months is None:
        return out.write_table(
            "rfm_snapshots", snapshots, partition_by="snapshot_month"
        )
    selected_snapshots = snapshots.filter(F.col("snapshot_month").isin(months))
    return out.replace_partitions(
        "rfm_snapshots", selected_snapshots, partition_by="snapshot_month"
    )
