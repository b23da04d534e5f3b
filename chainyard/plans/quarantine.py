"""Staging that sets faulty events aside instead of refusing the whole batch.

An event is set aside if a check finds fault with it, or if something it
refers to was set aside: a load of a faulty order takes its delivery events
along. Everything else is staged, so one bad record never blocks later runs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainyard import schemas as S
from chainyard.operators import quality as Q
from chainyard.operators.staging import is_part_plan, union_all
from chainyard.plans.jobs import PendingBatch, TableGetter
from chainyard.sources.warehouse import Warehouse

STAGED, PENDING, QUARANTINED = "staged", "pending", "quarantined"


def _references(table: S.StagingTable) -> Column:
    """References of a row to other staging tables; ``waits`` marks those whose parent may still come."""
    found = [(c, parent, False) for c, parent, _ in S.references_of(table) if parent in S.STAGING_BY_NAME]
    if table.name == "stg_payments":
        found.append(("invoice_id", "stg_invoices", True))
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(parent).alias("parent"), F.col(c).alias("value"), F.lit(waits).alias("waits"))
        for c, parent, waits in found
    ]
    kind = "array<struct<column_name:string,parent:string,value:string,waits:boolean>>"
    return (F.array(*structs) if structs else F.array()).cast(kind).alias("refs")


class Sorting:
    """Which events of a batch are staged, wait, or are set aside.

    The stored tables are read once, for the parents they have. The rest
    works on the batch alone: whatever has lost its parent is taken out, then
    what referred to that, until nothing more is lost.
    """

    def __init__(self, pending: PendingBatch, dims: TableGetter):
        self.spark, self.scratch, batch = pending.wh.spark, pending.scratch, pending.batch
        found = Q.event_findings(batch, dims, f"{self.scratch}/findings").where("NOT spared")
        faulty = self._keep(found.select("source_event_id").distinct(), "faulty")
        members = self._keep(
            union_all([
                batch.every(t.name).select(
                    F.lit(t.name).alias("table_name"), "source_event_id", _references(t),
                    (F.lower(F.col(t.key)) if t.key else F.lit(None).cast("string")).alias("key"),
                    (is_part_plan() if t.name == "stg_sop_snapshots" else F.lit(False)).alias("part_plan"),
                )
                for t in batch.tables
            ]),
            "members",
        )
        refs = self._unstored(members.join(faulty, "source_event_id", "left_anti").where("NOT part_plan"), pending.wh)
        lost, waiting = self._follow(members, refs, faulty)

        def marked(events: DataFrame, mark: str) -> DataFrame:
            return events.select("source_event_id").distinct().withColumn(mark, F.lit(True))

        outcome = (
            F.when(F.col("faulty"), QUARANTINED).when(F.col("part_plan") | F.col("waiting"), PENDING)
            .when(F.col("lost"), QUARANTINED).otherwise(STAGED)
        )
        flagged = members.select("source_event_id", "table_name", "part_plan")
        for events, mark in ((faulty, "faulty"), (waiting, "waiting"), (lost, "lost")):
            flagged = flagged.join(marked(events, mark), "source_event_id", "left")
        self.outcomes = self._keep(flagged.select("source_event_id", "table_name", outcome.alias("outcome")), "outcomes")
        missing = lost.select("source_event_id", F.lit("foreign_key").alias("check"), "column_name", F.col("value").alias("detail"))
        self.reasons = (
            found.select("source_event_id", "check", "column_name", "detail").unionByName(missing)
            .groupBy("source_event_id").agg(F.array_sort(F.collect_set(F.struct("check", "column_name", "detail"))).alias("reasons"))
        )

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.scratch}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.scratch}/{name}")

    def _unstored(self, members: DataFrame, wh: Warehouse) -> DataFrame:
        """References of the batch whose parent no stored row holds."""
        refs = members.select("source_event_id", F.inline("refs")).where("value IS NOT NULL")
        wanted = refs.select("parent", "value").distinct()
        parents = {p for t in S.STAGING for _, p, _ in S.references_of(t) if p in S.STAGING_BY_NAME} | {"stg_invoices"}
        keys = union_all([
            wh.read_append(p).select(F.lit(p).alias("parent"), F.col(S.STAGING_BY_NAME[p].key).alias("value")) for p in sorted(parents)
        ])
        # Written as inner and left joins: a semi or anti join would be copied into every branch of the union.
        stored = keys.join(wanted, ["parent", "value"]).distinct().withColumn("stored", F.lit(True))
        return self._keep(refs.join(stored, ["parent", "value"], "left").where("stored IS NULL").drop("stored"), "references")

    def _follow(self, members: DataFrame, refs: DataFrame, faulty: DataFrame) -> tuple[DataFrame, DataFrame]:
        """References that lost their parent, and those that wait for one."""
        keys = members.where("key IS NOT NULL").select("source_event_id", F.col("table_name").alias("parent"), F.col("key").alias("value"))
        keys = self._keep(keys.join(faulty, "source_event_id", "left_anti"), "keys")
        lost, known, depth = refs.limit(0), -1, 0
        while True:
            alive = keys.join(lost.select("source_event_id").distinct(), "source_event_id", "left_anti")
            orphans = refs.join(alive.select("parent", "value").distinct(), ["parent", "value"], "left_anti")
            orphans = self._keep(orphans, f"orphans-{depth}")
            lost, waiting = orphans.where("NOT waits"), orphans.where("waits")
            count = lost.count()
            if count == known or not count:
                return lost, waiting
            known, depth = count, depth + 1


def stage_with_quarantine(wh: Warehouse, dims: TableGetter | None = None) -> DataFrame:
    """Stage every sound pending event and set the faulty ones aside.

    Returns ``event_id``, ``table_name`` and ``outcome`` for each pending
    event: 'quarantined' if a check finds fault with it, or its key is taken
    (by a stored row, or an earlier event of the batch); else 'pending' for
    plans for parts and payments without staged invoice; else 'quarantined'
    if it refers to a row that isn't staged in the end; else 'staged'.

    Events set aside go to the table ``quarantined_events`` with all reasons
    and are not pending any more, so a second run does nothing. A run that
    was stopped is completed by the next one.
    """
    pending = PendingBatch(wh)
    if not pending.batch.names:
        pending.record(pending.events)
        return wh.spark.createDataFrame([], "event_id bigint, table_name string, outcome string")
    sorting = Sorting(pending, dims or wh.table)
    outcomes = sorting.outcomes

    def write(name: str) -> tuple[str, int]:
        chosen = outcomes.where((F.col("table_name") == name) & (F.col("outcome") == STAGED)).select("source_event_id")
        return wh.write_hidden(name, pending.batch.every(name).join(chosen, "source_event_id", "left_semi"))

    names = pending.batch.names
    with ThreadPoolExecutor(Q.AT_ONCE) as pool:
        written = dict(zip(names, pool.map(write, names)))
    events = pending.events.withColumnRenamed("event_id", "source_event_id")
    aside = events.join(outcomes.where(F.col("outcome") == QUARANTINED), "source_event_id").join(sorting.reasons, "source_event_id")
    written[S.QUARANTINE] = wh.write_hidden(S.QUARANTINE, aside)
    for name in (*S.STAGING_WRITE_ORDER, S.QUARANTINE):
        folder, rows = written.get(name, ("", 0))
        if rows:
            wh.publish(name, folder, pending.run)
    waiting = outcomes.where(F.col("outcome") == PENDING).select(F.col("source_event_id").alias("event_id"))
    pending.record(pending.events.join(waiting, "event_id", "left_semi"))
    return outcomes.withColumnRenamed("source_event_id", "event_id")
