"""Warehouse jobs: load dimensions, backfill and ingest the log, stage, refresh marts.

Each job validates before it makes anything visible. Writes go through
:class:`chainyard.sources.warehouse.Warehouse`, which publishes a batch or a
version only when it is complete, so a stopped job leaves nothing partial
and a re-run completes it. Reports are small DataFrames of row counts.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainyard import schemas as S
from chainyard.operators import events as E
from chainyard.operators import marts as M
from chainyard.operators import quality as Q
from chainyard.operators.staging import union_all
from chainyard.plans.model import build_dimension, build_mart
from chainyard.session import fresh_folder
from chainyard.sources.warehouse import DIMENSIONS, MARTS, Warehouse

TableGetter = Callable[[str], DataFrame]

_log = logging.getLogger(__name__)


def _report(spark: SparkSession, rows: list[tuple[str, int]], names=("table_name", "row_count")) -> DataFrame:
    schema = T.StructType(
        [T.StructField(names[0], T.StringType(), False), T.StructField(names[1], T.LongType(), False)]
    )
    return spark.createDataFrame([(a, int(b)) for a, b in rows], schema)


@dataclass
class StagingRun:
    """What a staging run did: rows written per table, or the violations that kept it from writing.

    ``violations`` holds every finding (check, table_name, source_event_id,
    column_name, detail) as a written table; ``counts`` their number by check
    and table. ``refused`` are the events of such a run, for the next one.
    """

    rows: dict[str, int]
    violations: DataFrame
    counts: dict[tuple[str, str], int]
    refused: PendingBatch | None = None


class StagingRejected(Exception):
    """A batch broke a staging rule; nothing was written. ``run`` holds the violations."""

    def __init__(self, run: StagingRun):
        self.run = run
        self.sample = run.violations.limit(20).collect()
        lines = "; ".join(
            f"{r['check']} {r['table_name']} event={r['source_event_id']} "
            f"column={r['column_name']} detail={r['detail']}"
            for r in self.sample
        )
        super().__init__(f"{sum(run.counts.values())} staging violation(s), nothing written: {lines}")


class RefreshRejected(Exception):
    """A rebuilt mart failed its key check; no mart was replaced. ``violations`` holds every bad key."""

    def __init__(self, violations: DataFrame):
        self.violations = violations
        sample = "; ".join(f"{r['mart_name']} {r['key_value']} x{r['row_count']}" for r in violations.limit(20).collect())
        super().__init__(f"{violations.count()} mart key(s) repeat or are NULL, no mart replaced: {sample}")


# Dimensions.
def load_master_data(wh: Warehouse, master: TableGetter) -> DataFrame:
    """Write the six dimensions as new versions, all six or none.

    Each dimension query validates its keys, lengths and references while it
    is written; any failure stops the job before the first version is
    committed.
    """
    names = list(S.DIMENSIONS)
    version = wh.next_version()
    with ThreadPoolExecutor(Q.AT_ONCE) as pool:
        list(pool.map(lambda name: wh.write_version(name, build_dimension(name, master), version), names))
    counts = [(name, wh.read_version(name, version).count()) for name in names]
    wh.commit_version(DIMENSIONS, version)
    return _report(wh.spark, counts)


# Event log.
def backfill_events(wh: Warehouse, feed: DataFrame, history_file: str = "history.jsonl") -> DataFrame:
    """Load every parseable history record into an empty log; refuse a non-empty log."""
    mark = wh.mark()
    if mark.micros is not None or mark.max_event_id:
        raise RuntimeError("backfill refused: the event log already holds rows")
    rows, folder = wh.append_log(E.history_records(feed, history_file))
    return wh.read_batch("event_log", folder)


@dataclass
class IngestResult:
    appended: DataFrame
    kept_rows: int
    late_rows: int


def ingest_new_events(wh: Warehouse, feed: DataFrame, since: E.Mark | None = None) -> IngestResult:
    """Append feed records newer than the log's mark, from well-named daily files.

    Files are chosen by their date against ``since`` (default: the log's
    mark) before any line is parsed. The records to keep are written once to
    a scratch folder, late ones counted on the way, and numbered from there.
    Returns the appended rows and the kept and late counts.
    """
    mark = wh.mark()
    outcomes = E.line_outcomes(feed.where(E.is_selected(since or mark)), mark)
    seen = Observation()
    kept = outcomes.observe(seen, F.count(F.when(F.col("reason") == E.LATE, 1)).alias("late")).where("reason IS NULL")
    kept = kept.select("file_name", "line_no", "ts", "event_type", "payload")
    folder = fresh_folder(wh.spark, "feed-records")
    kept.write.parquet(folder)
    records = E.new_log_records(wh.spark.read.schema(kept.schema).parquet(folder), mark.max_event_id)
    rows, batch = wh.append_log(records.select("event_id", "timestamp", "event_type", "payload"))
    return IngestResult(wh.read_batch("event_log", batch), rows, seen.get.get("late", 0))


def recover_missed_events(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Append the records of all daily files that the log lacks, however late they came.

    The daily load drops records at or before the log's latest time for good;
    this job compares whole records instead of times. Returns the appended
    rows, numbered above the log's largest id in file and line order. Run
    again it finds nothing to append; a missed record without event type
    fails it before anything is visible.
    """
    folder = fresh_folder(wh.spark, "missed-records")
    missed = E.missed_records(feed, wh.event_log())
    missed.write.parquet(folder)
    records = E.new_log_records(wh.spark.read.schema(missed.schema).parquet(folder), wh.mark().max_event_id)
    _, batch = wh.append_log(records.select("event_id", "timestamp", "event_type", "payload"))
    return wh.read_batch("event_log", batch)


# Staging.
def pending_events(wh: Warehouse) -> DataFrame:
    """Log events of the staged types whose id is in no staging table.

    These are the log batches above the last successful staging run's mark
    and the events that run left pending; without a recorded run, the whole
    log. Only a run that stopped half way can have staged any of them, so
    only staging batches written after the record are compared.

    The match is a left join keeping unmatched rows: an anti join would be
    pushed into both branches of the candidate union and read the staged ids
    twice.
    """
    mark, run, carried = wh.staged_mark()
    candidates = wh.event_log(after=mark)
    if carried is not None:
        candidates = carried.unionByName(candidates)
    candidates = candidates.filter(F.col("event_type").isin(*S.STAGED_EVENT_TYPES))
    staged = wh.staged_after(run)
    if staged is None:
        return candidates
    staged = staged.select(F.col("source_event_id").alias("event_id"), F.lit(True).alias("_staged"))
    return candidates.join(staged, "event_id", "left").filter(F.col("_staged").isNull()).drop("_staged")


#: Tables whose events may have to wait for a later run, or for ever.
_MAY_WAIT = ("stg_payments", "stg_sop_snapshots")


class PendingBatch:
    """All pending events, unpacked once and numbered as a staging run.

    The pending set is written to a scratch folder partitioned by event type,
    so it cannot change while the tables it is compared with grow. After a
    refused run :meth:`grow` adds what was logged since, so that events which
    stay pending for many runs are unpacked only once.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.scratch = fresh_folder(wh.spark, "pending")
        self.parts, self.covered, self.run = 0, 0, wh.staged_mark()[1] + 1
        self.batch: Q.LenientBatch | None = None
        self._add(lambda: pending_events(wh))

    def grow(self) -> bool:
        """Add the events logged since; False if any run staged events since, which calls for a new batch."""
        if self.wh.staged_mark()[1] + 1 != self.run or self.wh.staged_after(self.run - 1) is not None:
            return False
        if self.wh.mark().max_event_id > self.covered:
            since = self.covered
            self._add(lambda: self.wh.event_log(after=since).filter(F.col("event_type").isin(*S.STAGED_EVENT_TYPES)))
        return True

    def _add(self, pending: Callable[[], DataFrame]) -> None:
        # Taken before the events are listed: those of a log batch appended in between are left to the next run.
        self.covered = self.wh.mark().max_event_id
        new = pending().filter(F.col("event_id") <= F.lit(self.covered))
        folder = f"{self.scratch}/events/part={self.parts}"
        new.write.partitionBy("event_type").parquet(folder)
        self.parts += 1
        # The schema is given since an empty pending set leaves no file to take it from.
        read = self.wh.spark.read.schema(new.schema)
        added, self.events = (read.parquet(f).select(*new.columns) for f in (folder, f"{self.scratch}/events"))
        present = {n.removeprefix("event_type=") for n in self.wh.fs.names(folder)}
        names = [t.name for t in S.STAGING if t.event_type in present]
        if self.batch is None:
            self.batch = Q.LenientBatch(added, f"{self.scratch}/unpacked", self.wh.read_append, names)
        else:
            self.batch.add(added, self.events, names)

    def record(self, waiting: DataFrame) -> None:
        """Record the run as complete, but for ``waiting`` events."""
        self.wh.record_staged(self.covered, self.run, waiting.filter(F.col("event_id") <= F.lit(self.covered)))


def try_staging(wh: Warehouse, dims: TableGetter | None = None, refused: PendingBatch | None = None) -> StagingRun:
    """Stage all pending events, or none if any breaks a rule.

    All five checks read the batch's files. Without findings the rows are
    written beside their tables and then published, parents first. With the
    ``refused`` events of an earlier run only later ones are unpacked; all
    are checked again.
    """
    pending = refused if refused is not None and refused.grow() else PendingBatch(wh)
    batch, names = pending.batch, pending.batch.names
    found = Q.violations(batch, dims or wh.table, fresh_folder(wh.spark, "violations"))
    counts = {(r["check"], r["table_name"]): r["count"] for r in found.groupBy("check", "table_name").count().collect()}
    if counts:
        return StagingRun({}, found, counts, pending)

    with ThreadPoolExecutor(Q.AT_ONCE) as pool:
        written = dict(zip(names, pool.map(lambda name: wh.write_hidden(name, batch.staged(name)), names)))
    for name in S.STAGING_WRITE_ORDER:
        folder, rows = written.get(name, ("", 0))
        if rows:
            wh.publish(name, folder, pending.run)
    events, run = pending.events, pending.run
    waiting = events.filter(F.col("event_type").isin(*[S.STAGING_BY_NAME[n].event_type for n in _MAY_WAIT]))
    staged = wh.staged_after(run - 1, _MAY_WAIT)
    if staged is not None:
        waiting = waiting.join(staged.withColumnRenamed("source_event_id", "event_id"), "event_id", "left_anti")
    pending.record(waiting)
    return StagingRun({name: rows for name, (_, rows) in written.items()}, found, {})


def stage_events(wh: Warehouse, dims: TableGetter | None = None) -> DataFrame:
    """Stage all pending events and report the rows inserted per table.

    Any violation raises :class:`StagingRejected` with nothing written.
    """
    run = try_staging(wh, dims)
    if run.counts:
        raise StagingRejected(run)
    return _report(wh.spark, [(t.name, run.rows.get(t.name, 0)) for t in S.STAGING], ("table_name", "rows_inserted"))


def staging_report(spark: SparkSession, run: StagingRun) -> DataFrame:
    """Rows inserted and the number of findings of each check, one row per staging table."""
    checks = {
        "primary_key": "primary_key_violations", "foreign_key": "foreign_key_violations",
        "required": "required_violations", "types": "type_violations", "payload_keys": "payload_key_violations",
    }
    rows = [(t.name, run.rows.get(t.name, 0), *(run.counts.get((c, t.name), 0) for c in checks)) for t in S.STAGING]
    columns = ["table_name string", *(f"{c} bigint" for c in ("rows_inserted", *checks.values()))]
    return spark.createDataFrame(rows, ", ".join(columns))


# Marts.
def mart_key_violations(marts: dict[str, DataFrame]) -> DataFrame:
    """Mart rows whose key repeats or has a NULL part, one row per mart and key value.

    A grouped count per mart (partial aggregation first), unioned into one
    result so every mart is checked by one action.
    """
    frames = []
    for name, df in marts.items():
        keys = list(S.MART_KEYS[name])
        null_part = F.lit(False)
        for k in keys:
            null_part = null_part | F.col(k).isNull()
        text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
        frames.append(
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .where((F.col("row_count") > 1) | null_part)
            .select(F.lit(name).alias("mart_name"), text.alias("key_value"), "row_count")
        )
    return union_all(frames)


def refresh_marts(wh: Warehouse, get: TableGetter | None = None) -> DataFrame:
    """Rebuild the nine marts as new versions; replace all nine or none.

    Every mart is written (not yet visible), its key is checked on the
    written files, and only if all keys hold are the nine versions committed.
    """
    get = get or wh.table
    version, run = wh.next_version(), wh.staged_mark()[1]
    with ThreadPoolExecutor(Q.AT_ONCE) as pool:
        list(pool.map(lambda name: wh.write_version(name, build_mart(name, get, check_key=False), version), S.MART_NAMES))
    written = {name: wh.read_version(name, version) for name in S.MART_NAMES}
    bad = mart_key_violations(written)
    if not bad.isEmpty():
        raise RefreshRejected(bad)
    counts = [(name, df.count()) for name, df in written.items()]
    wh.commit_version(MARTS, version, run)
    return _report(wh.spark, counts, ("mart_name", "row_count"))


def remove_repeated_events(wh: Warehouse, root: str) -> tuple[Warehouse, DataFrame]:
    """Build a warehouse under ``root`` from the log without its repeated events; returns it and those events.

    The old warehouse stays as it is. The cleaned log and the removed events
    are written first, dimensions are copied, staging and marts are built
    anew. If the log breaks a staging rule, the findings are logged and the
    marts are built from empty staging.
    """
    root = root.rstrip("/")
    folder, log = f"{root}/_cleaned", wh.event_log()
    found = E.repeated_events(log)
    found.write.parquet(f"{folder}/removed_events")
    removed = wh.spark.read.schema(found.schema).parquet(f"{folder}/removed_events")
    log.join(removed.select("event_id"), "event_id", "left_anti").select(*log.columns).write.parquet(f"{folder}/event_log")

    cleaned = Warehouse(wh.spark, root, seed_log=f"{folder}/event_log")
    cleaned.create_tables()
    version = cleaned.next_version()
    for name in S.DIMENSIONS:
        cleaned.write_version(name, wh.table(name), version)
    cleaned.commit_version(DIMENSIONS, version)
    staged = try_staging(cleaned)
    if staged.counts:
        _log.warning("%s", StagingRejected(staged))
    refresh_marts(cleaned)
    return cleaned, removed


# Scheduled runs.
def daily_incremental_run(wh: Warehouse, feed: DataFrame, dims: TableGetter | None = None) -> DataFrame:
    """Ingest new feed records, stage the pending events, rebuild the marts.

    Reports rows written per table by this run. If the new batch breaks a
    staging rule, the violations are logged, every staging table reports 0
    and the marts are rebuilt from the earlier staging; the appended log rows
    stay.
    """
    dims = dims or wh.table
    ingest = ingest_new_events(wh, feed)
    rows = [("event_log", ingest.kept_rows)]
    staged = try_staging(wh, dims)
    if staged.counts:
        _log.warning("%s", StagingRejected(staged))
    rows += [(t.name, staged.rows.get(t.name, 0)) for t in S.STAGING]

    def get(name: str) -> DataFrame:
        return dims(name) if name in S.DIMENSIONS else wh.table(name)

    marts = {r["mart_name"]: r["row_count"] for r in refresh_marts(wh, get).collect()}
    rows += [(m, marts[m]) for m in S.MART_NAMES]
    return _report(wh.spark, rows, ("table_name", "rows_written"))


def initial_build(wh: Warehouse, master: TableGetter, feed: DataFrame) -> DataFrame:
    """Build a warehouse from nothing: tables, dimensions, history backfill, staging, marts.

    Reports each table's row count after the build and the violations found
    in it. With any violation staging writes nothing, and the marts are built
    from empty staging tables.
    """
    wh.create_tables()
    load_master_data(wh, master)
    backfill_events(wh, feed)
    staged = try_staging(wh)
    refresh_marts(wh)
    rows = [(name, wh.table(name).count()) for name in S.DIMENSIONS]
    rows.append(("event_log", wh.event_log().count()))
    rows += [(t.name, wh.table(t.name).count()) for t in S.STAGING]
    rows += [(m, wh.table(m).count()) for m in S.MART_NAMES]
    violations = Counter()
    for (_, name), n in staged.counts.items():
        violations[name] += n
    return wh.spark.createDataFrame(
        [(name, n, violations[name]) for name, n in rows], "table_name string, row_count bigint, violations bigint"
    )


def upsert_sales_revenue(wh: Warehouse, existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Store ``existing`` as the current sales-revenue mart, then merge ``fresh`` as a new version."""
    table = "mart_sales_revenue"
    first = wh.next_version()
    wh.write_version(table, existing, first)
    wh.commit_version(table, first)
    merged = M.upsert_sales_revenue(wh.read_replace(table), fresh)
    second = wh.next_version()
    wh.write_version(table, merged, second)
    wh.commit_version(table, second)
    return wh.read_replace(table)


def table_listing(wh: Warehouse) -> DataFrame:
    """Every warehouse table with its kind and typed columns."""
    rows = []
    for name in S.DIMENSIONS:
        rows.append((name, "dimension", S.dimension_schema(name).simpleString()))
    rows.append(("event_log", "log", S.EVENT_LOG_SCHEMA.simpleString()))
    for t in S.STAGING:
        rows.append((t.name, "staging", t.schema().simpleString()))
    for m in S.MART_NAMES:
        rows.append((m, "mart", wh.read_replace(m).schema.simpleString()))
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("kind", T.StringType()),
         T.StructField("columns", T.StringType())]
    )
    return wh.spark.createDataFrame(rows, schema)
