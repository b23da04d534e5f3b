"""Structured Streaming form of the daily load.

Daily JSON Lines files landing in a folder are read as a stream. The files of
a micro-batch are taken one by one in the order of their names, whatever the
order they were written in: each is ingested against the mark as it stands
(the stored log plus every earlier file), appended to the event log, and
staged all-or-nothing.

The stream's checkpoint records which files were processed, and beside it
lies the mark of the first start, which chooses the files. A restart thus
takes up the files of a stopped batch again. Both steps can be repeated:
records at or before the mark are dropped, and staged events are no longer
pending.

Files must be closed when they land, and files of one day must land before
later ones are loaded: the file source does not re-read a file that grows, and
records not later than an already loaded time are dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard.operators import events as E
from chainyard.plans import jobs as J
from chainyard.session import fresh_folder
from chainyard.sources.files import lines_with_positions
from chainyard.sources.warehouse import Warehouse

TableGetter = Callable[[str], DataFrame]


@dataclass
class StreamReport:
    """What the stream did, batch by batch."""

    files: list[str] = field(default_factory=list)
    appended: list[int] = field(default_factory=list)
    late: list[int] = field(default_factory=list)
    rejected_batches: list[str] = field(default_factory=list)


def _first_mark(wh: Warehouse, path: str, initial: E.Mark | None) -> E.Mark:
    """The mark stored under ``path``; the first call stores it."""
    schema = "micros long, max_event_id long"
    if not wh.fs.exists(f"{path}/_SUCCESS"):
        mark = initial or wh.mark()
        wh.spark.createDataFrame([(mark.micros, mark.max_event_id)], schema).write.mode("append").parquet(path)
    row = wh.spark.read.schema(schema).parquet(path).orderBy("max_event_id").first()
    return E.Mark(row["micros"], row["max_event_id"])


def stream_events(
    wh: Warehouse,
    landing: str,
    checkpoint: str,
    dims: TableGetter | None = None,
    initial_mark: E.Mark | None = None,
) -> StreamReport:
    """Ingest and stage every daily file under ``landing`` that is not yet processed.

    Runs with ``trigger(availableNow=True)``: it processes what has landed,
    then stops. Files are chosen by name against the mark at the very first
    start with this checkpoint (``initial_mark``, default the warehouse's
    mark then).
    """
    spark = wh.spark
    start = _first_mark(wh, f"{checkpoint}/first-mark", initial_mark)
    report = StreamReport()

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Written by file once, so that taking the files in turn reads each only once.
        folder = fresh_folder(spark, "landed")
        lines = lines_with_positions(batch)
        lines.write.partitionBy("file_name").parquet(folder)
        landed = spark.read.schema(lines.schema).parquet(folder)
        names = sorted(r["file_name"] for r in E.select_daily_files(landed, start).collect())
        for name in names:
            report.files.append(name)
            result = J.ingest_new_events(wh, landed.where(F.col("file_name") == name), since=start)
            report.appended.append(result.kept_rows)
            report.late.append(result.late_rows)
            stage(name)
        # A run that stopped may have left logged events unstaged.
        if not names and wh.mark().max_event_id > wh.staged_mark()[0]:
            stage("no daily file")

    refused: J.PendingBatch | None = None

    def stage(label: str) -> None:
        nonlocal refused
        staged = J.try_staging(wh, dims, refused)
        refused = staged.refused
        if staged.counts:
            report.rejected_batches.append(f"{label}: {J.StagingRejected(staged)}")

    raw = (
        spark.readStream.format("text")
        .option("pathGlobFilter", "*.jsonl")
        .option("lineSep", "\n")
        .load(landing)
        .select("value", "_metadata.file_name", "_metadata.file_block_start")
    )
    query = (
        raw.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return report
