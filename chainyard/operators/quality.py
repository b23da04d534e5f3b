"""Data-quality checks of a batch of log events before it is staged.

Each check returns the violations as rows rather than failing, so a staging
run can test all of them with one action and report them when it refuses to
write. The batch is unpacked leniently: unfit values become NULL and are
reported by :func:`check_types` instead of failing the unpack.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainyard import schemas as S
from chainyard.operators.staging import (
    REQUIRED,
    TYPES,
    drop_part_plans,
    keep_invoiced_payments,
    staged_invoice_ids,
    target_table,
    union_all,
    unpack_lenient,
)
from chainyard.session import written

TableGetter = Callable[[str], DataFrame]
#: Tables of a batch that are unpacked or appended at the same time.
AT_ONCE = 8


class LenientBatch:
    """Staging rows of one batch of log events, unfit values set to NULL.

    Each table is unpacked once and written under ``folder``, so the checks
    and the appends read plain columns. ``events`` must read the same on
    every use, as a written batch does. Tables are written side by side:
    most of a small batch's time is planning.
    """

    def __init__(self, events: DataFrame, folder: str, stored: TableGetter, names: list[str] | None = None):
        self.stored = stored
        self.folder = folder
        self.names: list[str] = []
        self._schemas: dict[str, T.StructType] = {}
        self.add(events, events, names)

    def add(self, new: DataFrame, events: DataFrame, names: list[str] | None = None) -> None:
        """Unpack ``new`` events too; ``events`` are then all those of the batch.

        ``names`` are the tables whose event type occurs among the new ones; the others get no rows.
        """
        self.events = events
        names = [t.name for t in S.STAGING if names is None or t.name in names]
        with ThreadPoolExecutor(AT_ONCE) as pool:
            self._schemas |= dict(zip(names, pool.map(lambda name: self._write(new, name), names)))
        self.names = [t.name for t in S.STAGING if t.name in self._schemas]

    def _write(self, events: DataFrame, name: str) -> T.StructType:
        rows = unpack_lenient(events, S.STAGING_BY_NAME[name])
        rows.write.mode("append").parquet(f"{self.folder}/{name}")
        return rows.schema

    @property
    def tables(self) -> list[S.StagingTable]:
        return [t for t in S.STAGING if t.name in self.names]

    def every(self, name: str) -> DataFrame:
        """All unpacked rows of a table, those that can't be staged yet included."""
        return self.events.sparkSession.read.schema(self._schemas[name]).parquet(f"{self.folder}/{name}")

    def get(self, name: str) -> DataFrame:
        """The rows of a table that can be staged: no plans for parts, and payments once their invoice is."""
        rows = drop_part_plans(self.every(name), S.STAGING_BY_NAME[name])
        if name != "stg_payments":
            return rows
        invoices = [self.stored("stg_invoices").select("invoice_id")]
        if "stg_invoices" in self.names:
            invoices.append(self.every("stg_invoices").select("invoice_id"))
        return keep_invoiced_payments(rows, staged_invoice_ids(union_all(invoices)))

    def staged(self, name: str) -> DataFrame:
        """Rows with the staging columns only."""
        return self.get(name).select(*S.STAGING_BY_NAME[name].column_names)


def check_primary_key(batch: LenientBatch, stored: TableGetter) -> DataFrame:
    """Staging keys repeated within the batch or already stored.

    One row per table and lower-cased key value, with its batch row count
    and whether stored rows hold it. The batch's keys are counted once and
    written. Stored keys are first narrowed to those (an inner join), so only
    matching keys leave the stored side.
    """
    keyed = [t for t in batch.tables if t.key]
    if not keyed:
        return _empty(batch, "table_name string, key_value string, batch_count bigint, already_stored boolean")
    batch_keys = union_all(
        [
            batch.get(t.name).select(
                F.lit(t.name).alias("table_name"), F.lower(F.col(t.key)).alias("key_value")
            )
            for t in keyed
        ]
    ).where(F.col("key_value").isNotNull())
    counts = written(
        batch_keys.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).cast("bigint").alias("batch_count")), "batch-keys"
    )
    stored_keys = union_all(
        [
            stored(t.name).select(
                F.lit(t.name).alias("table_name"), F.lower(F.col(t.key)).alias("key_value")
            )
            for t in keyed
        ]
    )
    hits = (
        stored_keys.join(counts.select("table_name", "key_value"), ["table_name", "key_value"], "inner")
        .distinct()
        .withColumn("already_stored", F.lit(True))
    )
    return (
        counts.join(hits, ["table_name", "key_value"], "left")
        .withColumn("already_stored", F.coalesce(F.col("already_stored"), F.lit(False)))
        .where((F.col("batch_count") > 1) | F.col("already_stored"))
        .select("table_name", "key_value", "batch_count", "already_stored")
    )


def check_foreign_key(batch: LenientBatch, stored: TableGetter, dims: TableGetter) -> DataFrame:
    """Batch references (non-NULL) with no parent in dimensions, stored staging or the batch.

    All references of all tables become one long table of (parent, value).
    One count over it and the keys of the batch and the dimensions leaves the
    values that neither has. Only those are looked up in stored staging, and
    only what is missing there too, little if anything, among the references.
    """
    frames = []
    for t in batch.tables:
        refs_of = S.references_of(t)
        if not refs_of:
            continue
        pairs = F.array(
            *[
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.col(column).alias("value"),
                    F.lit(parent).alias("parent"),
                )
                for column, parent, _ in refs_of
            ]
        )
        frames.append(
            batch.get(t.name).select(
                F.lit(t.name).alias("table_name"), "source_event_id", F.inline(pairs)
            )
        )
    if not frames:
        return _empty(batch, "table_name string, source_event_id bigint, column_name string, value string")
    refs = union_all(frames).where(F.col("value").isNotNull())
    asked = sorted({p for t in batch.tables for _, p, _ in S.references_of(t)})

    def keys(parent: str, rows: DataFrame) -> DataFrame:
        key = S.DIMENSION_KEYS.get(parent) or S.STAGING_BY_NAME[parent].key
        return rows.select(F.lit(parent).alias("parent"), F.col(key).alias("value"))

    near = [keys(p, dims(p) if p in S.DIMENSIONS else batch.get(p)) for p in asked if p in S.DIMENSIONS or p in batch.names]
    values = [refs.select("parent", "value", F.lit(False).alias("held"))] + [k.withColumn("held", F.lit(True)) for k in near]
    missing = union_all(values).groupBy("parent", "value").agg(F.bool_or("held").alias("held")).where("NOT held").drop("held")
    # Written, so that the joins know how little is left.
    missing = written(missing, "missing-parents")
    far = [keys(p, stored(p)) for p in asked if p not in S.DIMENSIONS]
    if far:
        # An inner join first: a small remainder is sent to the stored keys, which then stay where they are.
        found = union_all(far).join(missing, ["parent", "value"]).distinct()
        missing = written(missing.join(found, ["parent", "value"], "left_anti"), "missing-parents")
    return refs.join(missing, ["parent", "value"]).select("table_name", "source_event_id", "column_name", "value")


def _empty(batch: LenientBatch, ddl: str) -> DataFrame:
    return batch.events.sparkSession.createDataFrame([], ddl)


def _findings(batch: LenientBatch, check: str) -> DataFrame:
    if not batch.tables:
        return _empty(batch, "table_name string, source_event_id bigint, column_name string, raw_value string")
    found = union_all([
        batch.every(t.name).select(F.lit(t.name).alias("table_name"), "source_event_id", F.inline("_findings"))
        for t in batch.tables
    ])
    return found.where(F.col("check") == check).drop("check")


def check_required(batch: LenientBatch) -> DataFrame:
    """Required staging columns left NULL after defaults (absent, JSON null, unknown kind)."""
    return _findings(batch, REQUIRED).drop("raw_value")


def check_types(batch: LenientBatch) -> DataFrame:
    """Present payload values that do not fit their column type or length.

    A payload that is not a JSON object is reported once, as column
    'payload' with the payload text.
    """
    return _findings(batch, TYPES)


def unknown_payload_keys(events: DataFrame) -> DataFrame:
    """Each payload key that matches no staging column or known discard, with the event that has it."""
    allowed = F.create_map(
        *[
            x
            for t in S.STAGING
            for x in (F.lit(t.event_type), F.array(*[F.lit(k) for k in sorted(t.allowed_payload_keys)]))
        ]
    )
    keys = events.where(F.col("event_type").isin(*S.STAGED_EVENT_TYPES)).select(
        "event_id", "event_type", F.explode(F.json_object_keys("payload")).alias("payload_key")
    )
    return keys.where(~F.array_contains(F.element_at(allowed, F.col("event_type")), F.col("payload_key")))


def check_payload_keys(events: DataFrame) -> DataFrame:
    """Payload keys of staged event types matching no staging column or known discard."""
    return unknown_payload_keys(events).groupBy("event_type", "payload_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("event_count")
    )


def repeated_key_events(batch: LenientBatch, stored: TableGetter) -> DataFrame:
    """Every batch event that holds a key :func:`check_primary_key` reports.

    ``first`` marks the one that may be staged all the same: the lowest event
    id of a key that is not stored yet.
    """
    columns = "table_name string, column_name string, source_event_id bigint, key_value string, first boolean"
    keyed = [t for t in batch.tables if t.key]
    if not keyed:
        return _empty(batch, columns)
    reported = written(check_primary_key(batch, stored).select("table_name", "key_value", "already_stored"), "reported-keys")
    holders = union_all([
        batch.get(t.name).select(
            F.lit(t.name).alias("table_name"), F.lit(t.key).alias("column_name"), "source_event_id",
            F.lower(F.col(t.key)).alias("key_value"),
        )
        for t in keyed
    ]).join(reported, ["table_name", "key_value"])
    # Grouped and joined again: a window would hold all copies of a key in one task.
    lowest = holders.groupBy("table_name", "key_value").agg(F.min("source_event_id").alias("lowest"))
    first = ~F.col("already_stored") & (F.col("source_event_id") == F.col("lowest"))
    return holders.join(lowest, ["table_name", "key_value"]).select(
        "table_name", "column_name", "source_event_id", "key_value", first.alias("first")
    )


def event_findings(batch: LenientBatch, dims: TableGetter, folder: str) -> DataFrame:
    """The findings of all five checks for each single event, written under ``folder``.

    Columns: check, table_name, source_event_id, column_name, detail (the
    value at fault, if any) and ``spared`` (the first of the events that
    repeat a new key, which can be staged). Checks run side by side.
    """
    none = F.lit(None).cast("string")
    checks = {
        "primary_key": lambda: repeated_key_events(batch, batch.stored)
        .withColumnsRenamed({"key_value": "detail", "first": "spared"}),
        "foreign_key": lambda: check_foreign_key(batch, batch.stored, dims).withColumnRenamed("value", "detail"),
        "required": lambda: check_required(batch).withColumn("detail", none),
        "types": lambda: check_types(batch).withColumnRenamed("raw_value", "detail"),
        "payload_keys": lambda: unknown_payload_keys(batch.events).select(
            target_table(F.col("event_type")).alias("table_name"), F.col("event_id").alias("source_event_id"),
            F.col("payload_key").alias("column_name"), none.alias("detail"),
        ),
    }
    schema = "check string, table_name string, source_event_id bigint, column_name string, detail string, spared boolean"

    def write(name: str) -> None:
        found = checks[name]()
        spared = F.col("spared") if "spared" in found.columns else F.lit(False)
        found.select(
            F.lit(name).alias("check"), "table_name", "source_event_id", "column_name", "detail", spared.alias("spared")
        ).write.parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(write, checks))
    return batch.events.sparkSession.read.schema(schema).parquet(*(f"{folder}/{name}" for name in checks))


def findings_by_line(findings: DataFrame, records: DataFrame, feed: DataFrame) -> DataFrame:
    """Event findings traced back to the feed: the file, line number and raw line of each.

    ``records`` give the feed position of every event. An event at fault in
    one column is listed once for each check, and repeated lines are listed
    each. Findings are joined with the positions first, so the raw lines meet
    only those at fault.
    """
    at_fault = findings.select("check", "column_name", "table_name", F.col("source_event_id").alias("event_id")).distinct()
    placed = at_fault.join(records.select("event_id", "file_name", "line_no"), "event_id")
    return placed.join(feed.distinct(), ["file_name", "line_no"]).select(
        "file_name", "line_no", F.concat(F.lit("check_"), "check").alias("check_name"), "column_name", "table_name", "event_id", "line"
    )


def violations(batch: LenientBatch, dims: TableGetter, folder: str) -> DataFrame:
    """The findings of all five checks (check, table, event, column, detail), written under ``folder``.

    The checks are planned and run side by side.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    # Each check with its source_event_id, column_name and detail.
    checks = {
        "primary_key": (lambda: check_primary_key(batch, batch.stored), number, text, F.col("key_value")),
        "foreign_key": (
            lambda: check_foreign_key(batch, batch.stored, dims), F.col("source_event_id"), F.col("column_name"), F.col("value")
        ),
        "required": (lambda: check_required(batch), F.col("source_event_id"), F.col("column_name"), text),
        "types": (lambda: check_types(batch), F.col("source_event_id"), F.col("column_name"), F.col("raw_value")),
        "payload_keys": (
            lambda: check_payload_keys(batch.events).withColumn("table_name", target_table(F.col("event_type"))),
            number, F.col("payload_key"), F.col("event_count").cast("string"),
        ),
    }

    def write(name: str) -> None:
        found, event, column, detail = checks[name]
        found().select(
            F.lit(name).alias("check"), "table_name", event.alias("source_event_id"), column.alias("column_name"),
            detail.alias("detail"),
        ).write.parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(write, checks))
    schema = "check string, table_name string, source_event_id bigint, column_name string, detail string"
    return batch.events.sparkSession.read.schema(schema).parquet(*(f"{folder}/{name}" for name in checks))
