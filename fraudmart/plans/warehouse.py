"""Warehouse storage: write-once versions and a commit ledger.

Every write goes to a new directory and is never modified afterwards.  A
table is a set of versions per partition (a batch date, or one partition for
a whole-table dimension); a small commit record names the live version.
Readers follow the latest commit per partition, so:

* a rerun of a day replaces that day's rows, even with an empty result,
  without deleting anything first;
* a job stopped between two writes leaves only uncommitted directories,
  which no reader sees; the restart writes fresh versions;
* nothing is updated in place, so a table can be read while a new version
  of it is being written.

Commit records are tiny JSON files written through the Hadoop file system
(one per write, renamed into place); reading them lists one folder, which
stays small (one record per day and table).
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.operators import scd2

WHOLE = "all"


def new_write_id() -> str:
    """Sortable by creation time, unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the cluster's ``spark.checkpoint.dir``.

    The checkpoint folder is shared by all executors.  When it is unset and
    Spark runs in local mode (tests, a laptop), a new local temporary folder
    is set as the checkpoint folder; on a cluster an unset folder is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="fraudmart-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{new_write_id()}"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as committed, write-once versions per partition."""

    spark: SparkSession
    root: str
    schema: T.StructType

    def _commits_dir(self) -> str:
        return f"{self.root}/_commits"

    def write(self, df: DataFrame, part: str | dt.date = WHOLE) -> str:
        """Write ``df`` as the new version of ``part`` and commit it; returns its path.

        The data is written by Spark; the commit is one small JSON record
        written afterwards, so a failed write is never visible.
        """
        write_id = new_write_id()
        part_s = str(part)
        path = f"{self.root}/part={part_s}/v={write_id}"
        self._save(df.select(*[f.name for f in self.schema.fields]), path)
        self.commit(path, part)
        return path

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.mode("errorifexists").parquet(path)

    def write_days(self, df: DataFrame) -> dict[dt.date, str]:
        """Write the rows of many batch dates in one pass; returns each date's path, yet to be committed.

        A task keeps a file open for each date it meets, so rows need no sorting.
        """
        path = f"{self.root}/days/v={new_write_id()}"
        rows = df.select(*[f.name for f in self.schema.fields], F.col("batch_date").alias("day"))
        writers = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(writers, "0")
        self.spark.conf.set(writers, "40")
        try:
            rows.write.mode("errorifexists").partitionBy("day").parquet(path)
        finally:
            self.spark.conf.set(writers, before)
        fs, folder = _fs(self.spark, path)
        names = [status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()]
        return {dt.date.fromisoformat(n.removeprefix("day=")): f"{path}/{n}" for n in names if n.startswith("day=")}

    def commit(self, path: str, part: str | dt.date = WHOLE) -> None:
        """Make the files under ``path`` the live version of ``part``."""
        write_id = new_write_id()
        record = {"part": str(part), "path": path, "write_id": write_id}
        write_record(self.spark, f"{self._commits_dir()}/{write_id}.json", record)

    def commits(self) -> list[dict]:
        """Latest commit per partition, ordered by partition (one record per partition)."""
        latest: dict[str, dict] = {}
        for r in read_records(self.spark, self._commits_dir()):
            if r["part"] not in latest or r["write_id"] > latest[r["part"]]["write_id"]:
                latest[r["part"]] = r
        return [latest[k] for k in sorted(latest)]

    def read(self, paths: list[str] | None = None) -> DataFrame:
        """The live version of every partition (or exactly the given version paths)."""
        if paths is None:
            paths = [r["path"] for r in self.commits()]
        return read_paths(self.spark, paths, self.schema)


@dataclass(frozen=True)
class HistoryTable(VersionedTable):
    """Type-2 versions by batch date: those the date's merge closed, and those open after it.

    Closed versions are written once, on the date that closed them, so a day's
    write does not grow with the age of the history.
    """

    def _save(self, df: DataFrame, path: str) -> None:
        df.withColumn("is_open", scd2.is_open()).write.mode("errorifexists").partitionBy("is_open").parquet(path)

    def after(self, paths: list[str]) -> DataFrame:
        """The whole history after the last of the given dates' merges; open versions of earlier dates are not read."""
        schema = T.StructType([*self.schema.fields, T.StructField("is_open", T.BooleanType())])
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        history = reader.parquet(paths[-1])
        if len(paths) > 1:
            history = history.unionByName(reader.parquet(*paths[:-1]).filter("not is_open"))
        return history.select(*self.schema.fieldNames())


def read_paths(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def file_states(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of change of every file under a path; no file is opened."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write one small JSON record atomically: to a hidden name, then rename."""
    text = json.dumps(record, default=str)
    fs, target = _fs(spark, path)
    _, tmp = _fs(spark, f"{path.rsplit('/', 1)[0]}/.{path.rsplit('/', 1)[1]}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not commit {path}")


def read_records(spark: SparkSession, folder: str) -> list[dict]:
    """All committed JSON records of a folder (hidden and temporary files skipped)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(".") or not name.endswith(".json"):
            continue
        stream = fs.open(status.getPath())
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        out.append(json.loads("\n".join(lines)))
    return out


@dataclass(frozen=True)
class LedgerEntry:
    batch_date: dt.date
    load_ts: dt.datetime
    report_ts: dt.datetime
    write_id: str
    paths: dict


@dataclass(frozen=True)
class Ledger:
    """One committed record per processed batch date; written last by a daily batch."""

    spark: SparkSession
    root: str

    def record(self, batch_date: dt.date, load_ts: dt.datetime, report_ts: dt.datetime,
               paths: dict[str, str]) -> None:
        write_id = new_write_id()
        write_record(self.spark, f"{self.root}/{write_id}.json",
                     {"batch_date": batch_date.isoformat(), "load_ts": load_ts.isoformat(),
                      "report_ts": report_ts.isoformat(), "write_id": write_id,
                      "paths": paths})

    def entries(self) -> list[LedgerEntry]:
        """Latest entry per batch date, in calendar order."""
        latest: dict[dt.date, LedgerEntry] = {}
        for r in read_records(self.spark, self.root):
            e = LedgerEntry(dt.date.fromisoformat(r["batch_date"]),
                            dt.datetime.fromisoformat(r["load_ts"]),
                            dt.datetime.fromisoformat(r["report_ts"]), r["write_id"], r["paths"])
            if e.batch_date not in latest or e.write_id > latest[e.batch_date].write_id:
                latest[e.batch_date] = e
        return [latest[d] for d in sorted(latest)]

    def processed(self) -> DataFrame:
        dates = [(e.batch_date,) for e in self.entries()]
        return self.spark.createDataFrame(dates, "batch_date date")


class Warehouse:
    """Folder layout of the warehouse: dimensions, facts, history, report, ledger."""

    def __init__(self, spark: SparkSession, root: str):
        from fraudmart import schemas as S
        self.spark = spark
        self.root = root.rstrip("/")
        self.clients = VersionedTable(spark, f"{self.root}/clients", S.CLIENTS)
        self.accounts = VersionedTable(spark, f"{self.root}/accounts", S.ACCOUNTS)
        self.cards = VersionedTable(spark, f"{self.root}/cards", S.CARDS)
        self.card_owners = VersionedTable(spark, f"{self.root}/card_owners", S.CARD_OWNERS)
        self.transactions = VersionedTable(spark, f"{self.root}/transactions", S.TRANSACTIONS)
        self.blacklist = VersionedTable(spark, f"{self.root}/blacklist", S.BLACKLIST)
        self.terminal_snapshots = VersionedTable(spark, f"{self.root}/terminal_snapshots",
                                                 S.TERMINAL_SNAPSHOT)
        self.terminal_history = HistoryTable(spark, f"{self.root}/terminal_history",
                                             S.TERMINAL_HISTORY)
        self.fraud_report = VersionedTable(spark, f"{self.root}/fraud_report", S.STORED_REPORT)
        self.quarantine_amounts = VersionedTable(
            spark, f"{self.root}/quarantine_amounts",
            T.StructType([T.StructField(n, T.StringType())
                          for n in ("file_name", "transaction_id", "amount")]))
        self.quarantine_times = VersionedTable(
            spark, f"{self.root}/quarantine_times",
            T.StructType([T.StructField(n, T.StringType())
                          for n in ("file_name", "transaction_id", "transaction_date")]))
        self.ledger = Ledger(spark, f"{self.root}/ledger")

    def committed_report(self) -> DataFrame:
        """The cumulative report: the version each ledger entry committed."""
        paths = [e.paths["fraud_report"] for e in self.ledger.entries()]
        return self.fraud_report.read(paths)

    def history_after(self, batch_date: dt.date | None = None) -> DataFrame | None:
        """Terminal history committed by the ledger entries up to ``batch_date``."""
        entries = [e for e in self.ledger.entries()
                   if batch_date is None or e.batch_date <= batch_date]
        if not entries:
            return None
        return self.terminal_history.after([e.paths["terminal_history"] for e in entries])
