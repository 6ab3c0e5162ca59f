"""Terminal history built from all daily snapshots in one pass.

Every version is written once.  Each batch date gets a commit of its own; the
history as it was after that date's merge is read from the same files, by
leaving out later versions and reopening those closed later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions import batch_date_of, day_start
from fraudmart.operators import scd2
from fraudmart.plans.warehouse import VersionedTable, file_states, shared_folder
from fraudmart.schemas import TERMINAL_HISTORY, TERMINAL_TRACKED
from fraudmart.sources.tables import Inputs, file_names_of

# Built histories of this process, by application, input folder, null-safe and the snapshots merged.
_BUILT: dict[tuple, dict[dt.date, str]] = {}


def _built_key(src: Inputs, null_safe: bool) -> tuple:
    """Changes when a snapshot arrives, goes or is sent anew, so an outdated history is never reused."""
    return (src.spark.sparkContext.applicationId, src.folder, src.terminal_table, null_safe,
            file_states(src.spark, src.path(src.terminal_table)))


def snapshot_key_check(terminal_feed: DataFrame) -> DataFrame:
    """Per terminal file: rows, NULL keys, repeated keys and whether it may be merged."""
    per_key = (terminal_feed.groupBy("file_name", "terminal_id")
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_key.groupBy("file_name")
            .agg(F.sum("n").alias("row_count"),
                 F.coalesce(F.sum(F.when(F.col("terminal_id").isNull(), F.col("n"))),
                            F.lit(0)).alias("null_keys"),
                 F.count(F.when(F.col("terminal_id").isNotNull() & (F.col("n") > 1), 1))
                 .alias("repeated_keys"))
            .select("file_name", batch_date_of("file_name").alias("batch_date"),
                    F.col("row_count").cast("long"), F.col("null_keys").cast("long"),
                    F.col("repeated_keys").cast("long"),
                    ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("valid")))


def snapshot_dates(terminal_feed: DataFrame, up_to: dt.date | None = None,
                   before: dt.date | None = None) -> list[tuple[dt.date, str]]:
    """(batch date, file name) of each terminal snapshot in calendar order."""
    files = (file_names_of(terminal_feed)
             .select("file_name", batch_date_of("file_name").alias("d"))
             .filter(F.col("d").isNotNull()))
    if up_to is not None:
        files = files.filter(F.col("d") <= F.lit(up_to))
    if before is not None:
        files = files.filter(F.col("d") < F.lit(before))
    rows = files.orderBy("d", "file_name").collect()
    return [(r.d, r.file_name) for r in rows]


def build_history(spark: SparkSession, terminal_feed: DataFrame, store: VersionedTable,
                  up_to: dt.date | None = None, before: dt.date | None = None,
                  null_safe: bool = False) -> DataFrame:
    """Merge every snapshot (up to / before a date) in calendar order into ``store``.

    All snapshots are checked for NULL or repeated keys in one pass before
    anything is written.  Returns the final history (empty if no snapshot);
    :func:`history_after` gives that of any earlier date.
    """
    days = snapshot_dates(terminal_feed, up_to, before)
    if not days:
        return scd2.empty_history(spark)
    names = [n for _, n in days]
    bad = (snapshot_key_check(terminal_feed.filter(F.col("file_name").isin(names)))
           .filter(~F.col("valid")).collect())
    if bad:
        detail = ", ".join(f"{r.file_name}: {r.null_keys} NULL, {r.repeated_keys} repeated"
                           for r in bad)
        raise scd2.SnapshotKeyError(f"terminal snapshots with bad keys: {detail}")
    load_no = F.array_position(F.array(*map(F.lit, names)), F.col("file_name")).cast("int") - 1
    rows = terminal_feed.filter(F.col("file_name").isin(names)).select(scd2.KEY, *TERMINAL_TRACKED, load_no.alias("load_no"))
    path = store.write(scd2.fold_snapshots(rows, [day_start(d) for d, _ in days], null_safe), days[-1][0])
    for day, _ in days[:-1]:
        store.commit(path, day)
    return store.read([path])


def history_after(store: VersionedTable, day: dt.date) -> DataFrame:
    """The history after the last merge on or before ``day``, as :func:`build_history` stored it."""
    merged = {dt.date.fromisoformat(c["part"]): c["path"] for c in store.commits()}
    return _cut(store.spark, merged, day)


def _cut(spark: SparkSession, merged: dict[dt.date, str], day: dt.date | None) -> DataFrame:
    days = [d for d in merged if day is None or d <= day]
    if not days:
        return scd2.empty_history(spark)
    history = spark.read.schema(TERMINAL_HISTORY).parquet(merged[max(days)])
    return history if max(days) == max(merged) else scd2.after_merge(history, day_start(max(days)))


def remember(src: Inputs, store: VersionedTable, null_safe: bool = False) -> None:
    """Offer a complete build of an input folder's history to later calls of this process."""
    _BUILT[_built_key(src, null_safe)] = {dt.date.fromisoformat(c["part"]): c["path"] for c in store.commits()}


def history_for(src: Inputs, up_to: dt.date | None = None, before: dt.date | None = None,
                null_safe: bool = False) -> DataFrame:
    """Terminal history of an input folder after the merges up to (or before) a date.

    All snapshots are merged once per process and input folder, and again only
    if the folder's files change.
    """
    spark = src.spark
    cut = (before - dt.timedelta(days=1)) if before is not None else up_to
    key = _built_key(src, null_safe)
    if key not in _BUILT:
        store = VersionedTable(spark, shared_folder(spark, "terminal-history"),
                               TERMINAL_HISTORY)
        try:
            build_history(spark, src.terminal_feed, store, null_safe=null_safe)
        except scd2.SnapshotKeyError:
            if cut is None:
                raise
            # a later snapshot is invalid; merge only what this cut-off needs
            store = VersionedTable(spark, shared_folder(spark, "terminal-history"),
                                   TERMINAL_HISTORY)
            build_history(spark, src.terminal_feed, store, up_to=cut, null_safe=null_safe)
            return history_after(store, cut)
        remember(src, store, null_safe)
    return _cut(spark, _BUILT[key], cut)
