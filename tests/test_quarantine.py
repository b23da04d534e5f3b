"""Staging with quarantine: faulty events and all that depends on them step aside. All events are invented."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainyard import schemas as S
from chainyard.operators import quality as Q
from chainyard.plans import jobs as J
from chainyard.plans.quarantine import stage_with_quarantine
from chainyard.session import fresh_folder
from chainyard.sources.warehouse import Warehouse
from tests.helpers import log, uuid_of

ORDER, LOAD, DELIVERY, INVOICE, OTHER = range(1, 6)


def dims(spark):
    tables = {name: spark.createDataFrame([], S.dimension_schema(name)) for name in S.DIMENSIONS}
    tables["dim_customers"] = spark.createDataFrame([("C-1",) + (None,) * 11], S.dimension_schema("dim_customers"))
    return tables.__getitem__


def order(n, **more):
    return "SalesOrderCreated", {"order_id": uuid_of(n, ORDER), **more}


def load(n, of):
    return "LoadCreated", {"load_id": uuid_of(n, LOAD), "order_id": uuid_of(of, ORDER)}


def delivery(n, of):
    return "DeliveryEvent", {"event_id": uuid_of(n, DELIVERY), "load_id": uuid_of(of, LOAD), "event_type": "Pickup"}


def invoice(n, of):
    return "InvoiceCreated", {"invoice_id": uuid_of(n, INVOICE), "order_id": uuid_of(of, ORDER)}


def payment(of, **more):
    return "PaymentReceived", {"invoice_id": uuid_of(of, INVOICE).upper(), **more}


def plan(product):
    return "SOPSnapshotCreated", {"plan_date": "2024-01-01", "product_id": product}


def events(spark, first_id, found):
    return log(spark, [(first_id + i, "2024-01-01T00:00:00Z", kind, payload) for i, (kind, payload) in enumerate(found)])


def test_children_follow_faulty_parents_at_any_depth(spark):
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.create_tables()
    get = dims(spark)
    wh.append_log(events(spark, 1, [order(1), load(1, 1), payment(7)]))
    J.stage_events(wh, get)
    batch = [
        # A faulty order, and what hangs on it: load, delivery, invoice, payment.
        (order(2, qty="many"), "quarantined"), (load(2, 2), "quarantined"), (delivery(2, 2), "quarantined"),
        (invoice(2, 2), "quarantined"), (payment(2), "pending"),
        # A stored key, and the first of two events with a new one.
        (order(1), "quarantined"), (order(3), "staged"), (order(3), "quarantined"), (load(3, 3), "staged"),
        (delivery(3, 3), "staged"), (delivery(4, 1), "staged"), (delivery(3, 1), "quarantined"),
        # Missing parents, unknown keys, and a payload that is no object.
        (load(5, 9), "quarantined"), (delivery(6, 5), "quarantined"), (order(4, customer_id="C-2"), "quarantined"),
        (order(5, colour="red"), "quarantined"), (("SalesOrderCreated", "[]"), "quarantined"),
        (plan("P-1"), "pending"), (("SOPSnapshotCreated", {"product_id": "P-1"}), "quarantined"), (plan(None), "staged"),
        (invoice(7, 3), "staged"), (payment(7, amount="x"), "quarantined"), (payment(7), "staged"), (payment(8), "pending"),
        # A payment whose invoice is sound, but not its order.
        (payment(7, order_id=uuid_of(2, ORDER)), "quarantined"),
        (("SimulatorHeartbeat", None), None),
    ]
    wh.append_log(events(spark, 10, [event for event, _ in batch]))
    found = {r.event_id: r.outcome for r in stage_with_quarantine(wh, get).collect()}
    wanted = {10 + i: outcome for i, (_, outcome) in enumerate(batch) if outcome}
    assert found == wanted | {3: "staged"}

    aside = {r.source_event_id: r for r in wh.table(S.QUARANTINE).collect()}
    assert set(aside) == {i for i, outcome in wanted.items() if outcome == "quarantined"}
    assert [tuple(r) for r in aside[10].reasons] == [("types", "qty", '"many"')]
    assert [tuple(r) for r in aside[12].reasons] == [("foreign_key", "load_id", uuid_of(2, LOAD))]
    assert all(r.reasons and r.table_name for r in aside.values())
    staged = {r.source_event_id for t in S.STAGING for r in wh.read_append(t.name).collect()}
    assert staged == {1, 2, 3} | {i for i, outcome in wanted.items() if outcome == "staged"}

    again = stage_with_quarantine(wh, get).collect()
    assert {(r.event_id, r.outcome) for r in again} == {(i, o) for i, o in wanted.items() if o == "pending"}
    assert wh.table(S.QUARANTINE).count() == len(aside)

    # What was staged passes every check, and what waited is staged once its invoice comes.
    log_rows = wh.event_log().where(F.col("event_id").isin(*staged))
    whole = Q.LenientBatch(log_rows, fresh_folder(spark, "unpacked"), lambda name: wh.read_append(name).limit(0))
    assert Q.violations(whole, get, fresh_folder(spark, "violations")).isEmpty()
    wh.append_log(events(spark, 60, [invoice(8, 1)]))
    assert {r.event_id for r in stage_with_quarantine(wh, get).where("outcome = 'staged'").collect()} == {60, 33}


def test_nothing_pending(spark):
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.create_tables()
    assert stage_with_quarantine(wh, dims(spark)).isEmpty()
