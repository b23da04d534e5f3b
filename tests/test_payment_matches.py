"""Streamed payment matches against plain Python, for several batch sizes; all events are made up for the test."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from chainyard import schemas as S
from chainyard.session import fresh_folder
from chainyard.sources.warehouse import FileSystem
from chainyard.streaming.payment_matches import latest_matches, match_arrived_payments
from tests.helpers import log, uuid_of


def plain(rows):
    """One tuple per payment, from all events at once."""
    first, found = {}, []
    for event, _, kind, p in rows:
        if kind == "InvoiceCreated" and p.get("invoice_id"):
            first.setdefault(p["invoice_id"].lower(), (event, p["amount"]))
    paid = {}
    for event, _, kind, p in rows:
        if kind == "PaymentReceived":
            key = p.get("invoice_id") and p["invoice_id"].lower()
            amount = None if p["amount"] is None else Decimal(str(p["amount"]))
            paid[key] = paid.get(key, 0) + (amount or 0)
            invoice, invoiced = first.get(key, (None, None))
            outcome = "unmatched" if invoice is None else "matched" if invoice < event else "waited"
            found.append((event, key, amount, invoice, outcome, None if invoiced is None else Decimal(str(invoiced)) - paid[key]))
    return found


@pytest.mark.parametrize("cuts", [[200], [40, 41, 120, 200]])
def test_matches_do_not_depend_on_batches(spark, cuts):
    rng = random.Random(4)
    rows = []
    for event in range(1, 201):
        kind = "InvoiceCreated" if rng.random() < 0.3 else "PaymentReceived"
        invoice = uuid_of(rng.randint(1, 40), 5).replace("0000-4", "00aB-4")
        payload = {"invoice_id": rng.choice([invoice, invoice.upper(), None if kind == "PaymentReceived" else invoice])}
        payload["amount"] = rng.choice([None, 0, 1.25, 99.99, 1000])
        if kind == "InvoiceCreated":
            payload["order_id"] = uuid_of(event)
        rows.append((event, "2024-01-01T00:00:00Z", kind, payload))
    landing, matches, checkpoint = (fresh_folder(spark, name) for name in ("landing", "matches", "progress"))
    for start, end in zip([0, *cuts], cuts):
        log(spark, rows[start:end]).write.mode("append").parquet(landing)
        # Each batch is a new run, as after a restart.
        match_arrived_payments(spark.readStream.schema(S.EVENT_LOG_SCHEMA).parquet(landing), matches, checkpoint).awaitTermination()
    match_arrived_payments(spark.readStream.schema(S.EVENT_LOG_SCHEMA).parquet(landing), matches, checkpoint).awaitTermination()
    got = [tuple(r) for r in latest_matches(spark.read.parquet(matches)).collect()]
    wanted = plain(rows)
    assert sorted(got) == sorted(wanted)
    assert {"matched", "waited", "unmatched"} == {r[4] for r in wanted}


def test_a_stopped_run_is_completed_without_state_in_memory(spark):
    landing, matches, checkpoint = (fresh_folder(spark, name) for name in ("landing", "matches", "progress"))
    fs = FileSystem(spark)

    def deliver(first, kind, amount):
        payload = {"invoice_id": uuid_of(7, 5), "order_id": uuid_of(1), "amount": amount}
        log(spark, [(first, "2024-01-01T00:00:00Z", kind, payload)]).coalesce(1).write.mode("append").parquet(landing)
        query = match_arrived_payments(spark.readStream.schema(S.EVENT_LOG_SCHEMA).parquet(landing), matches, checkpoint)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]

    deliver(1, "PaymentReceived", 30)
    # As if the run had stopped after its rows were written, before the stream noted so.
    fs.rename(f"{checkpoint}/commits/0", f"{checkpoint}/commits/_0")
    deliver(2, "PaymentReceived", 50)
    deliver(3, "InvoiceCreated", 100)
    assert spark.read.parquet(matches).count() == 4
    found = latest_matches(spark.read.parquet(matches)).orderBy("source_event_id").collect()
    assert [(r["source_event_id"], r["outcome"], r["open_amount"]) for r in found] == [(1, "waited", 70), (2, "waited", 20)]
