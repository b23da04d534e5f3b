"""Declarative registry of the warehouse tables.

One declaration per staging table drives payload unpacking, type checks,
required-column checks, key and reference checks, and table creation, so the
seventeen staging operators are seventeen declarations over one function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Column kinds of staging tables.
UUID = "uuid"              # 8-4-4-4-12 hex text, stored lower-case
TEXT = "text"              # text of at most `length` characters (None: unlimited)
INT = "int"                # JSON number rounded half away from zero to a 32-bit integer
DECIMAL = "decimal"        # JSON number rounded half away from zero to decimal(precision, 2)
BOOL = "bool"              # JSON true or false
TIMESTAMP = "timestamp"    # ISO 8601 date-time text
DATE = "date"              # YYYY-MM-DD text
UUID_LIST = "uuid_list"    # JSON list of UUIDs
JSON = "json"              # any JSON value, kept as its JSON text
DELIVERY_KIND = "kind"     # 'Pickup' -> 'P', 'Delivery' -> 'D', anything else NULL
EVENT_TIME = "event_time"  # the log row's timestamp
LINEAGE = "lineage"        # the log row's event_id


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    length: int | None = 100
    precision: int = 12
    required: bool = False
    default: object = None

    @property
    def from_payload(self) -> bool:
        return self.kind not in (EVENT_TIME, LINEAGE)

    def spark_type(self) -> T.DataType:
        return {
            UUID: T.StringType(),
            TEXT: T.StringType(),
            DELIVERY_KIND: T.StringType(),
            JSON: T.StringType(),
            INT: T.IntegerType(),
            BOOL: T.BooleanType(),
            TIMESTAMP: T.TimestampType(),
            EVENT_TIME: T.TimestampType(),
            DATE: T.DateType(),
            UUID_LIST: T.ArrayType(T.StringType()),
            LINEAGE: T.LongType(),
        }.get(self.kind) or T.DecimalType(self.precision, 2)


def _c(name, kind, length=100, precision=12, required=False, default=None):
    return Column(name, kind, length, precision, required, default)


def _lineage():
    return _c("source_event_id", LINEAGE, required=True)


def _event_time(name="event_timestamp"):
    return _c(name, EVENT_TIME, required=True)


@dataclass(frozen=True)
class StagingTable:
    name: str
    event_type: str
    columns: tuple[Column, ...]
    key: str | None = None
    discards: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type(), not c.required) for c in self.columns]
        )

    @property
    def allowed_payload_keys(self) -> set[str]:
        return set(self.column_names) | set(self.discards)


STAGING = (
    StagingTable(
        "stg_orders", "SalesOrderCreated",
        (
            _c("order_id", UUID, required=True),
            _c("customer_id", TEXT),
            _c("product_id", TEXT),
            _event_time("order_date"),
            _c("qty", INT),
            _c("unit_price", DECIMAL, precision=10),
            _c("line_total", DECIMAL, precision=12),
            _c("promo_id", UUID),
            _lineage(),
        ),
        key="order_id",
    ),
    StagingTable(
        "stg_backorders", "BackorderCreated",
        (
            _c("order_id", UUID, required=True),
            _c("customer_id", TEXT),
            _c("product_id", TEXT),
            _event_time("backorder_timestamp"),
            _c("qty_backordered", INT),
            _c("original_order_qty", INT),
            _c("reason", TEXT),
            _lineage(),
        ),
        key="order_id",
    ),
    StagingTable(
        "stg_loads", "LoadCreated",
        (
            _c("load_id", UUID, required=True),
            _c("order_id", UUID),
            _c("order_ids", UUID_LIST, required=True, default=()),
            _c("customer_id", TEXT),
            _c("route_id", TEXT),
            _c("product_id", TEXT),
            _c("qty", INT),
            _c("weight_lbs", DECIMAL, precision=10),
            _c("pieces", INT),
            _c("load_status", TEXT, length=50),
            _c("scheduled_pickup", TIMESTAMP),
            _c("scheduled_delivery", TIMESTAMP),
            _c("actual_delivery", TIMESTAMP),
            _c("created_at", TIMESTAMP),
            _c("distance_miles", INT),
            _lineage(),
        ),
        key="load_id",
    ),
    StagingTable(
        "stg_delivery_events", "DeliveryEvent",
        (
            _c("event_id", UUID, required=True),
            _c("load_id", UUID),
            _c("event_type", DELIVERY_KIND, length=1, required=True),
            _c("facility_id", TEXT),
            _event_time("event_timestamp"),
            _c("scheduled_datetime", TIMESTAMP),
            _c("actual_datetime", TIMESTAMP),
            _c("detention_minutes", INT),
            _c("on_time_flag", BOOL),
            _lineage(),
        ),
        key="event_id",
    ),
    StagingTable(
        "stg_invoices", "InvoiceCreated",
        (
            _c("invoice_id", UUID, required=True),
            _c("order_id", UUID),
            _c("customer_id", TEXT),
            _c("product_id", TEXT),
            _c("qty", INT),
            _c("amount", DECIMAL, precision=12),
            _c("currency", TEXT, length=10),
            _c("due_date", TIMESTAMP),
            _event_time("invoice_timestamp"),
            _lineage(),
        ),
        key="invoice_id",
        discards=("timestamp",),
    ),
    StagingTable(
        "stg_demand_forecasts", "DemandForecastCreated",
        (
            _c("snapshot_date", DATE, required=True),
            _c("product_id", TEXT),
            _c("forecast_qty", DECIMAL, precision=12),
            _c("horizon_days", INT),
            _c("forecast_date", DATE, required=True),
            _lineage(),
            _event_time(),
        ),
    ),
    StagingTable(
        "stg_production_jobs", "ProductionJobCreated",
        (
            _c("job_id", UUID, required=True),
            _c("product_id", TEXT),
            _c("status", TEXT, length=50),
            _c("production_duration_hours", INT),
            _c("qty_per_job", INT),
            _lineage(),
            _event_time(),
        ),
        key="job_id",
    ),
    StagingTable(
        "stg_purchase_orders", "PurchaseOrderCreated",
        (
            _c("purchase_order_id", UUID, required=True),
            _c("part_id", TEXT, length=50),
            _c("qty", INT),
            _c("supplier_id", TEXT),
            _c("supplier_country", TEXT),
            _c("lead_time_hours", INT),
            _c("eta", TIMESTAMP),
            _c("is_reorder", BOOL),
            _c("unit_cost", DECIMAL, precision=12),
            _c("total_cost", DECIMAL, precision=14),
            _c("base_cost", DECIMAL, precision=12),
            _lineage(),
            _event_time(),
        ),
        key="purchase_order_id",
        # Simulator-only keys the purchase order payload carries and staging drops.
        discards=(
            "cost_variance_pct",
            "supplier_reliability",
            "effective_reliability",
            "seasonal_lead_time_mult",
            "seasonal_reliability_mult",
        ),
    ),
    StagingTable(
        "stg_po_receipts", "PurchaseOrderReceived",
        (
            _c("purchase_order_id", UUID, required=True),
            _c("part_id", TEXT, length=50, required=True),
            _c("qty_ordered", INT, required=True),
            _c("qty_received", INT, required=True),
            _c("qty_rejected", INT, required=True, default=0),
            _c("supplier_id", TEXT, required=True),
            _c("was_partial_shipment", BOOL, required=True, default=False),
            _c("new_qty_on_hand", INT, required=True),
            _c("projected_eta", TIMESTAMP),
            _c("actual_receipt_time", TIMESTAMP),
            _event_time("received_timestamp"),
            _lineage(),
        ),
    ),
    StagingTable(
        "stg_backorder_fulfillments", "BackorderFulfilled",
        (
            _c("order_id", UUID),
            _c("customer_id", TEXT),
            _c("product_id", TEXT),
            _c("qty_shipped", INT),
            _c("qty_still_pending", INT),
            _c("original_order_qty", INT),
            _c("remaining_stock", INT),
            _c("allocation_source", TEXT),
            _c("unit_price", DECIMAL, precision=12),
            _c("amount", DECIMAL, precision=12),
            _c("allocated_from_production_job_id", UUID),
            _lineage(),
            _event_time(),
        ),
    ),
    StagingTable(
        "stg_shipments", "ShipmentCreated",
        (
            _c("order_id", UUID),
            _c("customer_id", TEXT),
            _c("product_id", TEXT),
            _c("qty", INT),
            _c("qty_ordered", INT),
            _c("fulfillment_type", TEXT),
            _c("remaining_stock", INT),
            _c("allocation_source", TEXT),
            _c("unit_price", DECIMAL, precision=12),
            _c("amount", DECIMAL, precision=12),
            _c("allocated_from_production_job_id", UUID),
            _lineage(),
            _event_time(),
        ),
    ),
    StagingTable(
        "stg_material_requirements", "MaterialRequirementsCreated",
        (
            _c("order_id", UUID),
            _c("product_id", TEXT),
            _c("source", TEXT),
            _c("required_by_date", DATE),
            _c("requirements", JSON, length=None),
            _lineage(),
            _event_time(),
        ),
    ),
    StagingTable(
        "stg_production_starts", "ProductionStarted",
        (
            _c("job_id", UUID),
            _c("product_id", TEXT),
            _c("status", TEXT, length=50),
            _c("expected_completion", TIMESTAMP),
            _event_time(),
            _lineage(),
        ),
    ),
    StagingTable(
        "stg_production_completions", "ProductionCompleted",
        (
            _c("job_id", UUID),
            _c("product_id", TEXT),
            _c("status", TEXT, length=50),
            _c("qty_produced", INT),
            _c("new_qty_on_hand", INT),
            _event_time(),
            _lineage(),
        ),
    ),
    StagingTable(
        "stg_sop_snapshots", "SOPSnapshotCreated",
        (
            _c("plan_date", DATE, required=True),
            _c("scenario", TEXT),
            _c("product_id", TEXT),
            _c("demand_forecast_qty", DECIMAL, precision=12),
            _c("supply_plan_qty", DECIMAL, precision=12),
            _c("inventory_plan_qty", DECIMAL, precision=12),
            _event_time(),
            _lineage(),
        ),
    ),
    StagingTable(
        "stg_payments", "PaymentReceived",
        (
            _c("invoice_id", UUID, required=True),
            _c("order_id", UUID),
            _c("amount", DECIMAL, precision=12),
            _c("paid_at", TIMESTAMP),
            _c("on_time", BOOL),
            _lineage(),
            _event_time(),
        ),
    ),
    StagingTable(
        "stg_reorders", "ReorderTriggered",
        (
            _c("part_id", TEXT, length=50, required=True),
            _c("qty_on_hand", INT, required=True),
            _c("reorder_point", INT, required=True),
            _c("net_position", INT, required=True),
            _c("order_qty", INT, required=True),
            _lineage(),
            _event_time(),
        ),
    ),
)

STAGING_BY_NAME = {t.name: t for t in STAGING}
STAGED_EVENT_TYPES = tuple(t.event_type for t in STAGING)

# Write order: parents before the children that reference them.
STAGING_WRITE_ORDER = (
    "stg_orders",
    "stg_production_jobs",
    "stg_purchase_orders",
    "stg_loads",
    "stg_invoices",
    "stg_backorders",
    "stg_delivery_events",
    "stg_payments",
    "stg_po_receipts",
    "stg_backorder_fulfillments",
    "stg_shipments",
    "stg_material_requirements",
    "stg_production_starts",
    "stg_production_completions",
    "stg_demand_forecasts",
    "stg_sop_snapshots",
    "stg_reorders",
)

# Reference columns and the table whose key they point to. A column is not a
# reference inside the table it keys, and receipts' supplier_id is unchecked.
REFERENCES = {
    "customer_id": ("dim_customers", "customer_id"),
    "product_id": ("dim_products", "product_id"),
    "part_id": ("dim_parts", "part_id"),
    "supplier_id": ("dim_suppliers", "supplier_id"),
    "route_id": ("dim_routes", "route_id"),
    "facility_id": ("dim_facilities", "facility_id"),
    "order_id": ("stg_orders", "order_id"),
    "load_id": ("stg_loads", "load_id"),
    "purchase_order_id": ("stg_purchase_orders", "purchase_order_id"),
    "job_id": ("stg_production_jobs", "job_id"),
    "allocated_from_production_job_id": ("stg_production_jobs", "job_id"),
}
UNCHECKED_REFERENCES = {("stg_po_receipts", "supplier_id")}


def references_of(table: StagingTable) -> list[tuple[str, str, str]]:
    """(column, parent table, parent key) for each reference column of a table."""
    out = []
    for c in table.columns:
        target = REFERENCES.get(c.name)
        if target is None or target[0] == table.name:
            continue
        if (table.name, c.name) in UNCHECKED_REFERENCES:
            continue
        out.append((c.name, target[0], target[1]))
    return out


# Event log layout.
EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("payload", T.StringType(), True),
    ]
)

# Events that staging set aside, each with what the checks found.
QUARANTINE = "quarantined_events"
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_event_id", T.LongType(), False),
        *EVENT_LOG_SCHEMA.fields[1:],
        T.StructField("table_name", T.StringType()),
        T.StructField(
            "reasons",
            T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in ("check", "column_name", "detail")])),
        ),
    ]
)

# Dimension layouts: (column, Spark type, max characters or None).
DIMENSIONS = {
    "dim_suppliers": (
        ("supplier_id", "string", 100),
        ("name", "string", 255),
        ("country", "string", 100),
        ("reliability_score", "decimal(3,2)", None),
        ("risk_factor", "string", 50),
        ("price_multiplier", "decimal(4,2)", None),
    ),
    "dim_customers": (
        ("customer_id", "string", 100),
        ("company_name", "string", 255),
        ("segment", "string", 100),
        ("region", "string", 100),
        ("country", "string", 100),
        ("street", "string", 255),
        ("city", "string", 100),
        ("state", "string", 100),
        ("postal_code", "string", 50),
        ("destination_facility_id", "string", 100),
        ("delivery_location_code", "string", 100),
        ("contract_priority", "string", 50),
    ),
    "dim_parts": (
        ("part_id", "string", 50),
        ("name", "string", 255),
        ("category", "string", 100),
        ("standard_cost", "decimal(10,2)", None),
        ("unit_of_measure", "string", 50),
        ("reorder_point", "int", None),
        ("safety_stock", "int", None),
    ),
    "dim_facilities": (
        ("facility_id", "string", 100),
        ("facility_name", "string", 255),
        ("city", "string", 100),
        ("state", "string", 100),
        ("country", "string", 100),
        ("facility_type", "string", 100),
        ("region", "string", 100),
        ("location_code", "string", 100),
    ),
    "dim_products": (
        ("product_id", "string", 100),
        ("name", "string", 255),
        ("type", "string", 100),
        ("key_features", "string", None),
    ),
    "dim_routes": (
        ("route_id", "string", 100),
        ("origin_facility_id", "string", 100),
        ("origin_location_code", "string", 100),
        ("destination_country", "string", 100),
        ("typical_distance_miles", "int", None),
        ("typical_transit_days", "int", None),
        ("base_rate_per_mile", "decimal(10,2)", None),
        ("direction", "string", 50),
        ("destination_facility_id", "string", 100),
        ("destination_location_code", "string", 100),
    ),
}
DIMENSION_KEYS = {
    "dim_suppliers": "supplier_id",
    "dim_customers": "customer_id",
    "dim_parts": "part_id",
    "dim_facilities": "facility_id",
    "dim_products": "product_id",
    "dim_routes": "route_id",
}

# Mart keys, checked before a refresh replaces the marts.
MART_KEYS = {
    "mart_sales_revenue": ("invoice_id",),
    "mart_orders_fulfillment": ("order_id",),
    "mart_logistics": ("load_id",),
    "mart_procurement": ("purchase_order_id",),
    "mart_production": ("job_id",),
    "mart_demand_forecasts": ("source_event_id",),
    "mart_sop_snapshots": ("source_event_id",),
    "mart_orders_by_customer_month": ("customer_id", "year", "month"),
    "mart_forecast_vs_actual": ("product_id", "period_type", "period_start"),
}
MART_NAMES = tuple(MART_KEYS)


def spark_type(type_name: str) -> T.DataType:
    """Spark type for the short type names used in the dimension layouts."""
    if type_name.startswith("decimal("):
        precision, scale = type_name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return {"string": T.StringType(), "int": T.IntegerType()}[type_name]


def dimension_schema(name: str) -> T.StructType:
    return T.StructType(
        [T.StructField(c, spark_type(t), True) for c, t, _ in DIMENSIONS[name]]
    )
