"""Warehouse tables stored as Parquet folders under one root.

Layout, per table folder under ``root``:

* append tables (the event log and the staging tables) hold one sub-folder
  per written batch, ``batch=<id>``. A batch is written to a hidden
  ``_tmp-`` folder first and renamed into place when complete, so readers
  never see part of a batch. Readers skip names starting with ``_``.
* replace tables (dimensions and marts) hold one sub-folder per version,
  ``version=<n>``. An empty marker ``_commits/<n>_<group>`` makes that version
  of every table of a group current at once; a group is ``dimensions``,
  ``marts`` or a single table.

Event log batches carry their largest event id and latest event time in the
folder name (``batch=<first>_<last>_<max time micros>``), so the log's mark
comes from a listing of folder names instead of a scan of the log. An
existing log can be adopted in place as the seed; its mark is read once.

A successful staging run records, under ``_staged/``, the largest log id it
covered, its number and the events of that range it left pending
(``mark=<id>_<run>``), so the next run reads only newer log batches and that
small remainder instead of the whole log. Staging batches carry the number of
their run; those above the last recorded one come from a stopped run.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainyard import schemas as S
from chainyard.operators.events import Mark, read_mark
from chainyard.plans.model import build_mart
from chainyard.session import configure_session

_BATCH = re.compile(r"^batch=(.+)$")
_LOG_BATCH = re.compile(r"^batch=(\d+)_(\d+)_(-?\d+)$")
_RUN_BATCH = re.compile(r"^batch=(\d+)-")
_COMMITTED = re.compile(r"^(\d+)_(\w+)$")
_VERSION = re.compile(r"^version=(\d+)$")
_SEED = re.compile(r"^_seed-(\d+)_(-?\d+|none)$")
_STAGED = re.compile(r"^mark=(\d+)_(\d+)$")


class FileSystem:
    """The Hadoop file system of the session, for listing and renaming folders."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path))]


def _schema_of(name: str) -> T.StructType:
    if name == "event_log":
        return S.EVENT_LOG_SCHEMA
    if name in S.STAGING_BY_NAME:
        return S.STAGING_BY_NAME[name].schema()
    if name == S.QUARANTINE:
        return S.QUARANTINE_SCHEMA
    if name in S.DIMENSIONS:
        return S.dimension_schema(name)
    raise KeyError(name)


APPEND_TABLES = ("event_log",) + tuple(t.name for t in S.STAGING) + (S.QUARANTINE,)
REPLACE_TABLES = tuple(S.DIMENSIONS) + S.MART_NAMES
DIMENSIONS, MARTS = "dimensions", "marts"


class Warehouse:
    """Reads and writes the warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed_log: str | None = None):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self.seed_log = seed_log

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # Creation.
    def create_tables(self) -> list[str]:
        """Create the folder of every table that is missing; safe to repeat."""
        created = []
        for name in APPEND_TABLES + REPLACE_TABLES:
            if not self.fs.exists(self.path(name)):
                self.fs.mkdirs(self.path(name))
                created.append(name)
        return created

    # Append tables.
    def _batch_folders(self, table: str) -> list[str]:
        return sorted(n for n in self.fs.names(self.path(table)) if _BATCH.match(n))

    def read_append(self, table: str, after_run: int = 0) -> DataFrame:
        """An append table, or only the rows of staging runs after ``after_run``."""
        schema = _schema_of(table)
        folders = self._batch_folders(table)
        if after_run:
            folders = [n for n in folders if int(_RUN_BATCH.match(n).group(1)) > after_run]
        if folders:
            df = self.spark.read.schema(schema).parquet(*[f"{self.path(table)}/{f}" for f in folders])
        else:
            # The limit tells the optimizer that nothing comes from here.
            df = self.spark.createDataFrame([], schema).limit(0)
        return df.select(*schema.fieldNames())

    def write_hidden(self, table: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` beside the batches of ``table``, not yet visible; returns the folder and its rows."""
        schema = _schema_of(table)
        tmp = f"{self.path(table)}/_tmp-{uuid.uuid4().hex}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(tmp)
        return tmp, self.spark.read.schema(schema).parquet(tmp).count()

    def publish(self, table: str, hidden: str, run: int) -> None:
        """Make a written folder a batch of ``table`` that belongs to a staging run."""
        self.fs.rename(hidden, f"{self.path(table)}/batch={run}-{uuid.uuid4().hex[:16]}")

    # Event log.
    def event_log(self, after: int = 0) -> DataFrame:
        """The log, or only its events with ids above ``after``.

        With ``after`` set, batch folders (and the seed) whose largest id is
        not above it are not read at all.
        """
        if not after:
            stored = self.read_append("event_log")
            if self.seed_log:
                seed = self.spark.read.parquet(self.seed_log).select(*S.EVENT_LOG_SCHEMA.fieldNames())
                return seed.unionByName(stored)
            return stored
        schema = S.EVENT_LOG_SCHEMA
        paths = [
            f"{self.path('event_log')}/{name}"
            for name in self._batch_folders("event_log")
            if not (m := _LOG_BATCH.match(name)) or int(m.group(2)) > after
        ]
        seed = self._seed_mark()
        if seed is not None and seed.max_event_id > after:
            paths.append(self.seed_log)
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())
        return df.filter(F.col("event_id") > F.lit(after))

    def _staged_path(self) -> str:
        return f"{self.root}/_staged"

    def staged_mark(self) -> tuple[int, int, DataFrame | None]:
        """The latest staging record: (largest covered log id, number of the run, events it left pending).

        ``(0, 0, None)`` when no staging run has succeeded yet.
        """
        found = [
            (int(m.group(2)), int(m.group(1)), name)
            for name in self.fs.names(self._staged_path())
            if (m := _STAGED.match(name))
        ]
        if not found:
            return 0, 0, None
        run, mark, name = max(found)
        rows = self.spark.read.schema(S.EVENT_LOG_SCHEMA).parquet(f"{self._staged_path()}/{name}")
        return mark, run, rows.select(*S.EVENT_LOG_SCHEMA.fieldNames())

    def staged_after(self, run: int, tables: Iterable[str] = (*S.STAGING_BY_NAME, S.QUARANTINE)) -> DataFrame | None:
        """Log ids in the staging batches that runs after ``run`` wrote; None without such batches."""
        schema = T.StructType([T.StructField("source_event_id", T.LongType())])
        paths = [
            f"{self.path(table)}/{name}"
            for table in tables
            for name in self._batch_folders(table)
            if (m := _RUN_BATCH.match(name)) and int(m.group(1)) > run
        ]
        return self.spark.read.schema(schema).parquet(*paths) if paths else None

    def record_staged(self, mark: int, run: int, pending: DataFrame) -> None:
        """Record that run ``run`` staged every log event up to ``mark`` except ``pending``."""
        schema = S.EVENT_LOG_SCHEMA
        tmp = f"{self._staged_path()}/_tmp-{uuid.uuid4().hex}"
        pending.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(tmp)
        self.fs.rename(tmp, f"{self._staged_path()}/mark={mark}_{run}")

    def _seed_mark(self) -> Mark | None:
        if not self.seed_log:
            return None
        for name in self.fs.names(self.root):
            m = _SEED.match(name)
            if m:
                micros = None if m.group(2) == "none" else int(m.group(2))
                return Mark(micros, int(m.group(1)))
        mark = read_mark(self.spark.read.parquet(self.seed_log))
        self.fs.mkdirs(f"{self.root}/_seed-{mark.max_event_id}_{'none' if mark.micros is None else mark.micros}")
        return mark

    def mark(self) -> Mark:
        """Latest event time and largest id over the seed and every appended batch."""
        micros, max_id = None, 0
        seed = self._seed_mark()
        if seed is not None:
            micros, max_id = seed.micros, seed.max_event_id
        for name in self._batch_folders("event_log"):
            m = _LOG_BATCH.match(name)
            if m:
                max_id = max(max_id, int(m.group(2)))
                t = int(m.group(3))
                micros = t if micros is None else max(micros, t)
        return Mark(micros, max_id)

    def append_log(self, records: DataFrame) -> tuple[int, str | None]:
        """Append log records (ids already assigned) as one batch; returns rows and batch folder."""
        schema = S.EVENT_LOG_SCHEMA
        tmp = f"{self.path('event_log')}/_tmp-{uuid.uuid4().hex}"
        records.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(tmp)
        written = self.spark.read.parquet(tmp)
        row = written.agg(
            F.count(F.lit(1)).alias("n"),
            F.min("event_id").alias("lo"),
            F.max("event_id").alias("hi"),
            F.max(F.unix_micros("timestamp")).alias("t"),
        ).first()
        if not row["n"]:
            return 0, None
        folder = f"batch={row['lo']}_{row['hi']}_{row['t']}"
        self.fs.rename(tmp, f"{self.path('event_log')}/{folder}")
        return row["n"], folder

    def read_batch(self, table: str, folder: str | None) -> DataFrame:
        """One batch of an append table; empty when ``folder`` is None."""
        schema = _schema_of(table)
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/{folder}")

    # Replace tables.
    def _commits(self) -> list[tuple[int, str]]:
        names = self.fs.names(f"{self.root}/_commits")
        return [(int(m.group(1)), m.group(2)) for n in names if (m := _COMMITTED.match(n))]

    def current_version(self, table: str) -> int | None:
        groups = (table, DIMENSIONS if table in S.DIMENSIONS else MARTS)
        return max((version for version, group in self._commits() if group in groups), default=None)

    def next_version(self) -> int:
        """A version number that no replace table has used."""
        written = [int(m.group(1)) for t in REPLACE_TABLES for n in self.fs.names(self.path(t)) if (m := _VERSION.match(n))]
        return max([0, *written]) + 1

    def write_version(self, table: str, df: DataFrame, version: int) -> str:
        """Write a new, not yet visible version of a replace table."""
        tmp = f"{self.path(table)}/_tmp-{uuid.uuid4().hex}"
        df.write.parquet(tmp)
        final = f"{self.path(table)}/version={version}"
        self.fs.rename(tmp, final)
        return final

    def commit_version(self, group: str, version: int, run: int = 0) -> None:
        """Make a version current in every table of ``group`` (or the one table named) in one step.

        ``run`` is the last staging run that the version takes in.
        """
        self.fs.mkdirs(f"{self.root}/_commits/{version}_{group}/run={run}")

    def refreshed_run(self) -> int:
        """The last staging run that the marts take in; 0 if unknown, or if a dimension is newer than they are."""
        commits = self._commits()
        marts = max((version for version, group in commits if group == MARTS), default=0)
        if any(version > marts for version, _ in commits):
            return 0
        runs = self.fs.names(f"{self.root}/_commits/{marts}_{MARTS}")
        return max((int(name.removeprefix("run=")) for name in runs), default=0)

    def read_version(self, table: str, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(table)}/version={version}")

    def read_replace(self, table: str) -> DataFrame:
        version = self.current_version(table)
        if version is not None:
            return self.read_version(table, version)
        if table in S.DIMENSIONS:
            return self.spark.createDataFrame([], _schema_of(table))
        # A mart's columns are those of its query.
        empty = build_mart(table, lambda name: self.spark.createDataFrame([], _schema_of(name)), check_key=False)
        return self.spark.createDataFrame([], empty.schema)

    # Any table.
    def table(self, name: str) -> DataFrame:
        if name == "event_log":
            return self.event_log()
        if name in APPEND_TABLES:
            return self.read_append(name)
        return self.read_replace(name)

    def register_views(self) -> list[str]:
        """Register every table as a temporary view named as the table."""
        names = [*APPEND_TABLES, *REPLACE_TABLES]
        for name in names:
            self.table(name).createOrReplaceTempView(name)
        return names
