"""Unpacking of logged events into the seventeen typed staging tables.

Each staging table takes the events of one exact, case-sensitive type, lifts
the payload's top-level members into typed columns, copies the log row's
timestamp into its time column and its event_id into ``source_event_id``.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainyard import schemas as S
from chainyard.functions.guards import fail_when, fence
from chainyard.functions.payload import typed_member, with_members
from chainyard.functions.text import UUID_PATTERN

_OBJECT_TEXT = r"^\s*\{"
TYPES, REQUIRED = "types", "required"
_FINDINGS = "array<struct<check:string,column_name:string,raw_value:string>>"


def _with_variant(events: DataFrame, table: S.StagingTable) -> DataFrame:
    """Rows of one event type, the payload parsed once into ``_v`` and its members lifted."""
    parsed = events.filter(F.col("event_type") == table.event_type).select(
        "event_id",
        "timestamp",
        "payload",
        F.try_parse_json("payload").alias("_v"),
    )
    return with_members(parsed, "_v", [c for c in table.columns if c.from_payload])


def _is_object() -> Column:
    return F.col("_v").isNotNull() & F.coalesce(F.col("payload").rlike(_OBJECT_TEXT), F.lit(False))


@lru_cache(maxsize=None)
def _typed_columns(table: S.StagingTable) -> tuple[list[Column], list[Column], list[Column]]:
    """Output columns, problem labels, and structs that name the check a column breaks.

    The expressions depend only on the table's declaration, so they are
    built once per process and reused by every unpack of that table.
    """
    outputs, problems, findings = [], [], []
    for c in table.columns:
        if c.kind == S.LINEAGE:
            outputs.append(F.col("event_id").cast("bigint").alias(c.name))
            continue
        if c.kind == S.EVENT_TIME:
            outputs.append(F.col("timestamp").alias(c.name))
            continue
        m = typed_member(c)
        outputs.append(m.value.alias(c.name))
        missing = F.lit(c.required) & m.value.isNull() & ~m.unfit
        problems.append(F.when(m.unfit, F.lit(f"{c.name} does not fit its type")))
        problems.append(F.when(missing, F.lit(f"{c.name} is required")))
        findings.append(
            F.struct(
                F.when(m.unfit, F.lit(TYPES)).when(missing, F.lit(REQUIRED)).alias("check"),
                F.lit(c.name).alias("column_name"),
                F.when(m.unfit, m.raw_json).alias("raw_value"),
            )
        )
    return outputs, problems, findings


def is_part_plan() -> Column:
    """Whether a plan is for a part (its id starts 'P-'), which is not staged; NULL products are."""
    return F.coalesce(F.col("product_id").startswith("P-"), F.lit(False))


def drop_part_plans(df: DataFrame, table: S.StagingTable) -> DataFrame:
    if table.name == "stg_sop_snapshots":
        return df.filter(~is_part_plan())
    return df


def unpack(events: DataFrame, table: S.StagingTable) -> DataFrame:
    """Typed rows of one staging table; the query fails on any invalid row.

    A row is invalid if its payload is not a JSON object, a present value
    does not fit its column, or a required column is NULL after defaults.
    """
    outputs, problems, _ = _typed_columns(table)
    not_object = F.when(~_is_object(), F.lit("payload is not a JSON object"))
    rows = _with_variant(events, table).select(
        *outputs,
        F.concat_ws("; ", not_object, *problems).alias("_problems"),
        F.col("event_id").alias("_event_id"),
    )
    rows = drop_part_plans(fence(rows), table)
    rows = fail_when(
        rows,
        F.col("_problems") != "",
        F.concat(
            F.lit(f"{table.name}: event "),
            F.col("_event_id").cast("string"),
            F.lit(": "),
            F.col("_problems"),
        ),
    )
    return rows.select(*table.column_names)


def unpack_lenient(events: DataFrame, table: S.StagingTable) -> DataFrame:
    """Typed rows with unfit values set to NULL instead of failing.

    Adds ``_findings``: the check, column and raw JSON text of every value that
    doesn't fit or is missing, or one for the whole payload if it is no JSON
    object. Rows that can't be staged yet are included.
    """
    outputs, problems, findings = _typed_columns(table)
    no_object = F.struct(
        F.lit(TYPES).alias("check"), F.lit("payload").alias("column_name"), F.col("payload").alias("raw_value")
    )
    broken = F.filter(F.array(*findings), lambda f: f["check"].isNotNull())
    # Most rows are sound: their findings aren't put together only to be left out again.
    broken = F.when(F.coalesce(*problems).isNotNull(), broken).otherwise(F.array().cast(_FINDINGS))
    rows = _with_variant(events, table).select(
        *outputs, F.when(_is_object(), broken).otherwise(F.array(no_object)).alias("_findings")
    )
    return fence(rows)


def staged_invoice_ids(invoices: DataFrame) -> DataFrame:
    return invoices.select("invoice_id").where(F.col("invoice_id").isNotNull())


def keep_invoiced_payments(payments: DataFrame, invoice_ids: DataFrame) -> DataFrame:
    """Payments whose invoice is staged; the others wait for their invoice."""
    return payments.join(invoice_ids.distinct(), "invoice_id", "left_semi")


def stage_table(events: DataFrame, name: str, invoices: DataFrame | None = None) -> DataFrame:
    """The staging rows of table ``name`` from an event log (strict)."""
    table = S.STAGING_BY_NAME[name]
    rows = unpack(events, table)
    if name == "stg_payments":
        if invoices is None:
            invoices = unpack(events, S.STAGING_BY_NAME["stg_invoices"])
        rows = keep_invoiced_payments(rows, staged_invoice_ids(invoices)).select(
            *table.column_names
        )
    return rows


def target_table(event_type: Column) -> Column:
    """The staging table that an exact event type feeds, or NULL."""
    mapping = F.create_map(
        *[x for t in S.STAGING for x in (F.lit(t.event_type), F.lit(t.name))]
    )
    return F.element_at(mapping, event_type)


def route_events(log: DataFrame) -> DataFrame:
    """Each logged event with the staging table its exact type feeds, or NULL."""
    return log.select("event_id", "event_type", target_table(F.col("event_type")).alias("target_table"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of frames with the same columns in the same order.

    Frames are combined pairwise as a balanced tree, so building a union of
    n frames analyses O(n log n) plan nodes instead of O(n^2).
    """
    frames = list(frames)
    while len(frames) > 1:
        paired = [a.union(b) for a, b in zip(frames[0::2], frames[1::2])]
        if len(frames) % 2:
            paired.append(frames[-1])
        frames = paired
    return frames[0]


# One function per staging table, named as the table.
def stg_orders(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_orders")


def stg_backorders(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_backorders")


def stg_loads(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_loads")


def stg_delivery_events(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_delivery_events")


def stg_invoices(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_invoices")


def stg_demand_forecasts(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_demand_forecasts")


def stg_production_jobs(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_production_jobs")


def stg_purchase_orders(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_purchase_orders")


def stg_po_receipts(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_po_receipts")


def stg_backorder_fulfillments(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_backorder_fulfillments")


def stg_shipments(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_shipments")


def stg_material_requirements(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_material_requirements")


def stg_production_starts(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_production_starts")


def stg_production_completions(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_production_completions")


def stg_sop_snapshots(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_sop_snapshots")


def stg_payments(events: DataFrame, invoices: DataFrame | None = None) -> DataFrame:
    """Payments whose invoice (compared lower-cased) is staged from the same log."""
    return stage_table(events, "stg_payments", invoices)


def stg_reorders(events: DataFrame) -> DataFrame:
    return stage_table(events, "stg_reorders")


def staged_keys(events: DataFrame):
    """Key columns of the staging tables over a log, read without a full unpack.

    Returns ``get(name)``: a one-column DataFrame of the table's key values
    (valid UUIDs, lower-cased), which is all the key and reference checks
    read of stored rows. Payments are not keyed and not served here.
    """
    parsed = events.select("event_type", F.try_parse_json("payload").alias("_v"))

    def get(name: str) -> DataFrame:
        table = S.STAGING_BY_NAME[name]
        key = F.try_variant_get(F.col("_v"), f"$['{table.key}']", "string")
        return (
            parsed.filter(F.col("event_type") == table.event_type)
            .select(F.when(key.rlike(UUID_PATTERN), F.lower(key)).alias(table.key))
            .where(F.col(table.key).isNotNull())
        )

    return get
