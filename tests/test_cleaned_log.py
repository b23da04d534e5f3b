"""Rebuilding a warehouse without repeated events; all events are made up for the test."""

from __future__ import annotations

from chainyard import schemas as S
from chainyard.plans import jobs as J
from chainyard.session import fresh_folder
from chainyard.sources.warehouse import Warehouse
from tests.helpers import log, uuid_of


def test_shipment_stored_twice_counts_once(spark):
    day = "2024-01-01T00:00:00Z"
    sent = {"order_id": uuid_of(1), "qty": 3}
    seed = fresh_folder(spark, "seed")
    log(spark, [(1, day, "SalesOrderCreated", {"order_id": uuid_of(1), "customer_id": "C-1", "product_id": "D-1"}), (2, day, "ShipmentCreated", sent), (3, day, "ShipmentCreated", sent)]).write.parquet(seed)
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"), seed_log=seed)
    wh.create_tables()
    for name in S.DIMENSIONS:
        schema, key = S.dimension_schema(name), {"dim_customers": "C-1", "dim_products": "D-1"}.get(name)
        wh.write_version(name, spark.createDataFrame([(key, *[None] * (len(schema) - 1))] if key else [], schema), 1)
    wh.commit_version("dimensions", 1)
    cleaned, removed = J.remove_repeated_events(wh, fresh_folder(spark, "cleaned"))
    assert [(r.event_id, r.kept_event_id) for r in removed.collect()] == [(3, 2)]
    assert [r.event_id for r in cleaned.event_log().orderBy("event_id").collect()] == [1, 2]
    assert [r.shipped_qty for r in cleaned.table("mart_orders_fulfillment").collect()] == [3]
    assert wh.event_log().count() == 3
