"""Event feed operators: parse lines, pick daily files, apply the mark, number records.

A feed row is ``(file_name, line_no, line)``: one raw line of a JSON Lines
file and its position (rising with the position in the file; gaps allowed).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainyard.functions.canonical_json import canonical_json
from chainyard.functions.guards import fail_when, fence
from chainyard.functions.text import (
    DAILY_FILE_PATTERN,
    parse_iso_timestamp,
    single_json_value,
    strip_ws,
)

BLANK, MALFORMED, BAD_TIME, LATE = "blank", "malformed", "bad_time", "late"

# Feed records are numbered within blocks of consecutive line numbers; block
# offsets come from one small table with a row per (file, block).
_BLOCK_BITS = 16
# Identical copies of one line are expanded in chunks of at most this many ids,
# so a line repeated a huge number of times is spread over many tasks.
_COPY_CHUNK = 1 << 20


@dataclass(frozen=True)
class Mark:
    """The log's latest event time (UTC microseconds) and largest event id."""

    micros: int | None
    max_event_id: int

    def timestamp(self) -> Column:
        if self.micros is None:
            return F.lit(None).cast("timestamp")
        return F.timestamp_micros(F.lit(self.micros))

    def date(self) -> Column:
        return F.to_date(self.timestamp())


def read_mark(log: DataFrame) -> Mark:
    """Latest time and largest id of the log: two numbers reach the driver."""
    row = log.agg(
        F.max(F.unix_micros("timestamp")).alias("micros"),
        F.max("event_id").alias("max_id"),
    ).first()
    return Mark(row["micros"], row["max_id"] or 0)


def high_water_mark(log: DataFrame) -> DataFrame:
    """One row: the latest event time and its UTC date; both NULL for an empty log."""
    return log.agg(F.max("timestamp").alias("mark")).select(
        "mark", F.to_date("mark").alias("mark_date")
    )


def _member_text(v: Column, key: str) -> Column:
    m = F.try_variant_get(v, f"$['{key}']", "variant")
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def _member_json(v: Column, key: str) -> Column:
    m = F.try_variant_get(v, f"$['{key}']", "variant")
    return F.when(m.isNotNull() & ~F.is_variant_null(m), F.to_json(m))


def classify_lines(feed: DataFrame) -> DataFrame:
    """Every feed row with its parsed envelope, or why it could not be parsed.

    A line is stripped of white space at both ends; it is parsed only if it
    then holds exactly one JSON object (no trailing text, repeated member
    names, NaN or Infinity). Adds ``parse_status`` (NULL when parsed, else
    'blank' or 'malformed'), ``ts_text``, ``event_type``, ``payload`` (JSON
    text of the payload member) and ``ts`` (the parsed instant or NULL).
    """
    stripped = feed.withColumn("_text", strip_ws(F.col("line")))
    parsed = stripped.withColumn(
        "_v",
        F.when(
            F.col("_text").startswith("{") & single_json_value(F.col("_text")),
            F.try_parse_json(F.col("_text")),
        ),
    )
    v = F.col("_v")
    status = (
        F.when(F.col("_text") == "", F.lit(BLANK))
        .when(v.isNull(), F.lit(MALFORMED))
    )
    out = parsed.select(
        *feed.columns,
        status.alias("parse_status"),
        _member_text(v, "timestamp").alias("ts_text"),
        _member_text(v, "event_type").alias("event_type"),
        _member_json(v, "payload").alias("payload"),
    )
    out = fence(out)
    return out.withColumn("ts", parse_iso_timestamp(F.col("ts_text")))


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Envelope fields of every parseable feed line, repeats included."""
    return classify_lines(feed).filter(F.col("parse_status").isNull()).select(
        "file_name", "line_no", "ts_text", "event_type", "payload"
    )


def daily_file_date(file_name: Column) -> Column:
    """Date of a well-named daily file (YYYY-MM-DD.jsonl, a real date), else NULL."""
    return F.when(
        file_name.rlike(DAILY_FILE_PATTERN),
        F.try_to_date(F.substring(file_name, 1, 10), "yyyy-MM-dd"),
    )


def is_selected(mark: Mark) -> Column:
    """Whether ``file_name`` is a daily file dated on or after the mark's UTC date.

    Names sort as their dates, so the plain comparison with the first date
    reaches the Parquet scan and skips older files before any line is read.
    """
    dated = daily_file_date(F.col("file_name"))
    if mark.micros is None:
        return dated.isNotNull()
    first = dt.datetime.fromtimestamp(mark.micros // 1_000_000, dt.timezone.utc).date().isoformat()
    return (F.col("file_name") >= F.lit(first)) & F.coalesce(dated >= mark.date(), F.lit(False))


def select_daily_files(file_names: DataFrame, mark: Mark) -> DataFrame:
    """Daily files dated on or after the mark's UTC date; all of them for an empty log."""
    return file_names.where(is_selected(mark)).select("file_name").distinct().withColumn(
        "file_date", daily_file_date(F.col("file_name"))
    )


def line_outcomes(feed: DataFrame, mark: Mark) -> DataFrame:
    """Every feed row with ``selected`` and ``reason`` (NULL when the daily load keeps it).

    Reasons in order: blank, malformed, bad_time (no readable time), late
    (at or before the mark).
    """
    rows = classify_lines(feed)
    late = F.lit(False) if mark.micros is None else F.col("ts") <= mark.timestamp()
    reason = (
        F.when(F.col("parse_status").isNotNull(), F.col("parse_status"))
        .when(F.col("ts").isNull(), F.lit(BAD_TIME))
        .when(late, F.lit(LATE))
    )
    return rows.withColumns(
        {"selected": F.coalesce(is_selected(mark), F.lit(False)), "reason": reason}
    )


def kept_records(outcomes: DataFrame) -> DataFrame:
    """Rows of selected files the daily load keeps."""
    return outcomes.filter(F.col("selected") & F.col("reason").isNull())


def assign_event_ids(records: DataFrame, last_id: int, order: tuple[str, str] = ("file_name", "line_no")) -> DataFrame:
    """Number records ``last_id + 1, last_id + 2, ...`` in (file_name, line_no) order.

    Identical copies are counted first (a partial aggregate), so each
    distinct line is one row however often it repeats. Lines are grouped in
    blocks of 2**16 consecutive line numbers; a window over the small table
    of block sizes gives each block its first id, and a window partitioned by
    block numbers the lines inside it. No step sorts the whole input in one
    task, and ids do not depend on partitioning, so a recomputed task
    reproduces them.
    """
    file_col, line_col = order
    cols = records.columns
    distinct = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn(
        "_block", F.shiftright(F.col(line_col), _BLOCK_BITS)
    )
    blocks = distinct.groupBy(file_col, "_block").agg(F.sum("_copies").alias("_block_rows"))
    blocks = blocks.withColumn(
        "_block_start",
        F.sum("_block_rows").over(
            Window.orderBy(file_col, "_block").rowsBetween(Window.unboundedPreceding, 0)
        )
        - F.col("_block_rows"),
    ).drop("_block_rows")
    in_block = Window.partitionBy(file_col, "_block").orderBy(line_col, *[c for c in cols if c not in order]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    numbered = (
        distinct.join(blocks, [file_col, "_block"])
        .withColumn("_first", F.lit(last_id) + F.col("_block_start") + F.sum("_copies").over(in_block) - F.col("_copies") + 1)
    )
    chunks = numbered.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / _COPY_CHUNK).cast("bigint"))),
    )
    ids = chunks.withColumn(
        "_i",
        F.explode(
            F.sequence(
                F.col("_chunk") * _COPY_CHUNK,
                F.least(F.col("_copies"), (F.col("_chunk") + 1) * _COPY_CHUNK) - 1,
            )
        ),
    )
    return ids.select(*cols, (F.col("_first") + F.col("_i")).alias("event_id"))


def new_log_records(kept: DataFrame, last_id: int) -> DataFrame:
    """Kept feed rows as event log rows with new ids; fails on a NULL event_type."""
    guarded = fail_when(
        kept,
        F.col("event_type").isNull(),
        F.concat(F.lit("feed record without event_type: "), F.col("file_name"), F.lit(" line "),
                 F.col("line_no").cast("string")),
    )
    numbered = assign_event_ids(
        guarded.select("file_name", "line_no", "ts", "event_type", "payload"), last_id
    )
    return numbered.select(
        "event_id", F.col("ts").alias("timestamp"), "event_type", "payload", "file_name", "line_no"
    )


def missed_records(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Readable records of all well-named daily files that the log doesn't hold.

    A record is in the log if a row there has its instant, event type and
    payload value (see :func:`canonical_json`). Log rows outside the records'
    time span are skipped by the scan, and only rows that share an instant
    and type with a record have their payload parsed. Repeated lines stay.
    """
    # A plain comparison of the names reaches the scan; the date is checked after it.
    daily = feed.where(F.col("file_name").endswith(".jsonl") & daily_file_date(F.col("file_name")).isNotNull())
    records = classify_lines(daily).where("parse_status IS NULL AND ts IS NOT NULL")
    records = records.select("file_name", "line_no", "ts", "event_type", "payload").withColumn("_value", canonical_json(F.col("payload")))
    ends = records.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    if ends[0] is None:
        return records.drop("_value")
    nearby = log.where(F.col("timestamp").between(*[F.timestamp_micros(F.lit(t)) for t in ends]))
    times = records.select(F.col("ts").alias("timestamp"), "event_type").distinct()
    held = (
        nearby.join(times, ["timestamp", "event_type"], "left_semi")
        .select("timestamp", F.col("event_type").alias("_type"), canonical_json(F.col("payload")).alias("_held"))
        .distinct()
    )
    same = (F.col("ts") == F.col("timestamp")) & (F.col("event_type") == F.col("_type")) & F.col("_value").eqNullSafe(F.col("_held"))
    return records.join(held, same, "left_anti").drop("_value")


def repeated_events(log: DataFrame) -> DataFrame:
    """Events that the log holds already under a lower id: ``event_id``, ``kept_event_id``, time and type.

    Events are the same if their instant, type and payload value (see
    :func:`canonical_json`) are. Payloads are read and parsed only for events
    that share instant and type with another one.
    """
    same_time = ["timestamp", "event_type"]
    crowded = log.groupBy(*same_time).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    # A digest stands for the value in the shuffles; a NULL payload has none.
    value = F.coalesce(F.sha2(canonical_json(F.col("payload")), 256), F.lit("")).alias("_value")
    events = log.join(crowded, same_time, "left_semi").select("event_id", *same_time, value)
    kept = events.groupBy(*same_time, "_value").agg(F.min("event_id").alias("kept_event_id"), F.count("*").alias("_n"))
    found = events.join(kept.where("_n > 1"), [*same_time, "_value"]).where("event_id <> kept_event_id")
    return found.select("event_id", "kept_event_id", *same_time)


def feed_quality_report(outcomes: DataFrame) -> DataFrame:
    """Per feed file: lines read, blank, malformed, bad times, late and kept.

    One grouped aggregate with partial aggregation, so a file holding most
    lines is counted across all tasks before the shuffle.
    """
    r = F.col("reason")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return outcomes.groupBy("file_name").agg(
        F.max("selected").alias("selected"),
        F.count(F.lit(1)).cast("bigint").alias("total_lines"),
        n(r == BLANK).alias("blank_lines"),
        n(r == MALFORMED).alias("rejected_lines"),
        n(r == BAD_TIME).alias("bad_time_rows"),
        n(r == LATE).alias("late_rows"),
        n(r.isNull() & F.col("selected")).alias("kept_rows"),
    )


def rejected_feed_lines(outcomes: DataFrame) -> DataFrame:
    """Lines of the selected files that the daily load does not store, with the reason."""
    return outcomes.filter(F.col("selected") & F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line"
    )


def history_records(feed: DataFrame, history_file: str = "history.jsonl") -> DataFrame:
    """Every parseable record of the history file as log rows numbered from 1.

    No time filter and no deduplication; the query fails if a record's time
    is unreadable or its event_type is NULL.
    """
    rows = classify_lines(feed.filter(F.col("file_name") == history_file)).filter(
        F.col("parse_status").isNull()
    )
    rows = fail_when(
        rows,
        F.col("ts").isNull(),
        F.concat(F.lit("history record with unreadable time at line "), F.col("line_no").cast("string")),
    )
    return new_log_records(rows, 0).select("event_id", "timestamp", "event_type", "payload")
