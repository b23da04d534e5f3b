"""Tracing of delivered units against a queue in plain Python; all rows are invented."""

from __future__ import annotations

import random
from collections import Counter, deque

import pytest

from chainyard.operators.tracing import trace_production_to_orders
from tests.helpers import ts

_DELIVERY = "source_event_id long, order_id string, product_id string, allocated_from_production_job_id string, event_timestamp timestamp"
_MADE = "source_event_id long, job_id string, product_id string, qty_produced int, event_timestamp timestamp"


def plain(delivered, made):
    """Units per (delivery, job, recorded), taken one by one."""
    found, named = Counter(), Counter()
    for event, _, _, job, _, qty in delivered:
        if job and (qty or 0) > 0:
            named[job] += qty
            found[event, job, True] += qty
    moves = [(time, 0, event, product, job, max(0, (qty or 0) - named[job])) for event, job, product, qty, time in made if job]
    moves += [(time, 1, event, product, None, qty) for event, _, product, job, time, qty in delivered if not job and (qty or 0) > 0]
    stock = {}
    for _, is_delivery, event, product, job, qty in sorted(moves, key=lambda m: m[:3]):
        units = stock.setdefault(product, deque()) if product else deque()
        for _ in range(qty):
            if is_delivery:
                found[event, units.popleft() if units else None, False] += 1
            else:
                units.append(job)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_queue_of_single_units(spark, seed):
    rng = random.Random(seed)
    time = lambda: ts(f"2024-01-{rng.randint(1, 9):02d}T{rng.randint(0, 3):02d}:00:00Z")
    product = lambda: rng.choice(["D-1", "D-1", "D-1", "D-2", None])
    made = [(i, f"job{i}" if i % 9 else None, product(), rng.choice([None, 0, 1, 5, 40]), time()) for i in range(60)]
    delivered = [
        (100 + i, f"order{i % 50}", product(), rng.choice([None] * 5 + ["job1", "job2", "other"]), time(), rng.choice([None, -1, 0, 1, 3, 9, 60]))
        for i in range(200)
    ]
    shipments = spark.createDataFrame(delivered[:120], f"{_DELIVERY}, qty int")
    fulfillments = spark.createDataFrame(delivered[120:], f"{_DELIVERY}, qty_shipped int")
    rows = trace_production_to_orders(shipments, fulfillments, spark.createDataFrame(made, _MADE)).collect()
    wanted = plain(delivered, made)
    assert len(rows) == len(wanted)
    assert {(r.source_event_id, r.job_id, r.recorded): r.qty for r in rows} == wanted
    about = {d[0]: d[1:3] for d in delivered}
    assert all((r.order_id, r.product_id) == about[r.source_event_id] for r in rows)


def test_job_completed_twice_and_empty_tables(spark):
    shipments, fulfillments = (spark.createDataFrame([], f"{_DELIVERY}, {qty} int") for qty in ("qty", "qty_shipped"))
    assert trace_production_to_orders(shipments, fulfillments, spark.createDataFrame([], _MADE)).isEmpty()
    twice = spark.createDataFrame([(i, "job", "D-1", 1, ts("2024-01-01T00:00:00Z")) for i in (1, 2)], _MADE)
    with pytest.raises(Exception, match="repeated key job"):
        trace_production_to_orders(shipments, fulfillments, twice).collect()
