"""Payments matched to invoices while both arrive, in either order."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainyard import schemas as S
from chainyard.operators.staging import unpack
from chainyard.sources.warehouse import FileSystem

MATCHED, WAITED, UNMATCHED = "matched", "waited", "unmatched"

_INVOICES, _PAYMENTS = S.STAGING_BY_NAME["stg_invoices"], S.STAGING_BY_NAME["stg_payments"]
# A payment without invoice id can't be staged, but is money received: it stays in the list of matches.
_PAYMENTS = replace(_PAYMENTS, columns=tuple(replace(c, required=False) for c in _PAYMENTS.columns))

_RECEIVED = "event_id long, invoice_id string, is_invoice boolean, amount decimal(14,2), batch long"


def received(events: DataFrame) -> DataFrame:
    """The payments and invoices among log events: event, invoice id, which of both, and amount."""

    def rows(table: S.StagingTable, is_invoice: bool) -> DataFrame:
        amount = F.col("amount").cast("decimal(14,2)").alias("amount")
        return unpack(events, table).select(
            F.col("source_event_id").alias("event_id"), "invoice_id", F.lit(is_invoice).alias("is_invoice"), amount
        )

    return rows(_PAYMENTS, False).unionByName(rows(_INVOICES, True).where("invoice_id IS NOT NULL"))


def payment_matches(rows: DataFrame, batch: int) -> DataFrame:
    """What a batch changes: a row for each of its payments, and for earlier ones whose wait ends with it.

    ``rows`` are all payments and invoices received up to this ``batch``. Only
    those of invoice ids that occur in it are looked at. ``open_amount`` is
    what the invoice lacks after the payment. Of several invoices with one id
    the first counts.
    """
    is_new = F.col("batch") == batch
    touched = rows.where(is_new).select("invoice_id").distinct()
    known = rows.where("invoice_id IS NOT NULL").join(touched, "invoice_id", "left_semi")
    account = Window.partitionBy("invoice_id")
    so_far = account.orderBy("event_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    payment = F.when(~F.col("is_invoice"), F.col("amount"))
    first = F.min(F.when(F.col("is_invoice"), F.struct("event_id", "amount", "batch"))).over(account)
    known = known.withColumns({"invoice": first, "paid": F.coalesce(F.sum(payment).over(so_far), F.lit(0))})
    known = known.where(~F.col("is_invoice") & (is_new | F.coalesce(F.col("invoice.batch") == batch, F.lit(False))))
    outcome = F.when(F.col("invoice").isNull(), UNMATCHED).when(F.col("invoice.event_id") < F.col("event_id"), MATCHED).otherwise(WAITED)
    found = _matches(known, F.col("invoice.event_id"), outcome, F.col("invoice.amount") - F.col("paid"))
    # Payments without invoice id have no account: no task gathers them.
    none = F.lit(None)
    return found.unionByName(_matches(rows.where(is_new & F.col("invoice_id").isNull()), none, F.lit(UNMATCHED), none))


def _matches(payments: DataFrame, invoice: Column, outcome: Column, open_amount: Column) -> DataFrame:
    return payments.select(
        F.col("event_id").alias("source_event_id"), "invoice_id", F.col("amount").cast("decimal(12,2)").alias("amount"),
        invoice.cast("bigint").alias("invoice_event_id"), outcome.alias("outcome"), open_amount.cast("decimal(14,2)").alias("open_amount"),
    )


def match_arrived_payments(events: DataFrame, matches: str, checkpoint: str) -> StreamingQuery:
    """Match all that has arrived since the last run with this ``checkpoint``, adding rows to the folder ``matches``.

    Events arrive in order of their ids. A payment whose invoice is there
    gives one row. One that comes first gives an 'unmatched' row, and a
    'waited' one when its invoice arrives, however much later. What was
    received is kept beside the checkpoint as a table, not in memory.

    A run that stops half way is taken up again by the next one; no payment is lost or repeated.
    """
    spark = events.sparkSession
    fs, kept = FileSystem(spark), f"{checkpoint}/received"

    def add(rows: DataFrame, folder: str, batch: int) -> None:
        """Add a batch in one step, unless a stopped run did so already."""
        if not fs.exists(f"{folder}/batch={batch}"):
            hidden = f"{folder}/_tmp-{uuid.uuid4().hex}"
            rows.write.parquet(hidden)
            fs.rename(hidden, f"{folder}/batch={batch}")

    def match(new: DataFrame, batch: int) -> None:
        add(new, kept, batch)
        rows = spark.read.schema(_RECEIVED).parquet(kept).where(F.col("batch") <= batch)
        add(payment_matches(rows, batch), matches, batch)

    found = received(events).writeStream.foreachBatch(match)
    return found.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def latest_matches(matches: DataFrame) -> DataFrame:
    """One row per payment: its match, or 'unmatched' as long as it waits."""
    others = [c for c in matches.columns if c not in ("source_event_id", "batch")]
    latest = F.max_by(F.struct(*others), F.col("outcome") != UNMATCHED).alias("latest")
    return matches.groupBy("source_event_id").agg(latest).select("source_event_id", "latest.*")
