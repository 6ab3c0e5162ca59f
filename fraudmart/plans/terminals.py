"""Jobs on the terminal history: build, merge, views and checks.

The history is built from the input folder's daily snapshots (see
:mod:`fraudmart.plans.history`); ``day`` defaults to the latest complete
batch.  Functions ending in ``_of`` work on a given history DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions import day_start
from fraudmart.operators import conform, scd2
from fraudmart.plans import history as hist
from fraudmart.plans.common import inputs, resolve_day
from fraudmart.plans.warehouse import VersionedTable, shared_folder
from fraudmart.schemas import TERMINAL_HISTORY, TERMINAL_TRACKED


def _snapshot(src, d: dt.date) -> DataFrame:
    return conform.terminal_snapshot(src.feed_of_day("terminals", d))


def terminal_snapshot_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal file: rows, NULL keys, repeated keys; only valid files may be merged."""
    return hist.snapshot_key_check(inputs(spark, folder).terminal_feed)


def terminal_history_build(spark: SparkSession, folder: str, up_to=None,
                           store_root: str | None = None) -> DataFrame:
    """Merge every daily snapshot in calendar order into an empty history.

    Each merged date is written as its own history snapshot under
    ``store_root`` (default: a new folder under the shared checkpoint folder).
    """
    src = inputs(spark, folder)
    root = store_root or shared_folder(spark, "terminal-history")
    store = VersionedTable(spark, root, TERMINAL_HISTORY)
    history = hist.build_history(spark, src.terminal_feed, store,
                                 up_to=None if up_to is None else resolve_day(src, up_to))
    if up_to is None:
        hist.remember(src, store)
    return history


def terminal_snapshot_merge(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Merge the day's snapshot at 00:00:00 into the earlier history, written as a new snapshot."""
    src = inputs(spark, folder)
    d = resolve_day(src, day)
    before = hist.history_for(src, before=d)
    snapshot = _snapshot(src, d)
    scd2.require_valid_snapshot(snapshot, what=f"terminal snapshot of {d}")
    store = VersionedTable(spark, shared_folder(spark, "terminal-history"), TERMINAL_HISTORY)
    return store.read([store.write(scd2.merge_snapshot(before, snapshot, day_start(d)), d)])


def terminal_as_of(spark: SparkSession, folder: str, instant: dt.datetime | None = None
                   ) -> DataFrame:
    """Every terminal's version valid at ``instant`` (default: the last batch's load time)."""
    src = inputs(spark, folder)
    d = resolve_day(src, None)
    t = instant or day_start(d)
    history = hist.history_for(src, up_to=d)
    return scd2.as_of(history, t).select(
        "terminal_id", *TERMINAL_TRACKED, "effective_from", "deleted_flg")


def terminal_current_versions(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """The open version of every terminal: the current terminal dimension."""
    src = inputs(spark, folder)
    history = hist.history_for(src, up_to=resolve_day(src, day))
    return scd2.open_versions(history).select("terminal_id", *TERMINAL_TRACKED, "effective_from")


def terminal_new_keys(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Snapshot terminals with no open version in the history before the day."""
    src = inputs(spark, folder)
    d = resolve_day(src, day)
    return scd2.new_keys(hist.history_for(src, before=d), _snapshot(src, d))


def terminal_deleted_keys(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Open versions before the day whose terminal is missing from the day's snapshot."""
    src = inputs(spark, folder)
    d = resolve_day(src, day)
    return scd2.deleted_keys(hist.history_for(src, before=d), _snapshot(src, d))


def terminal_changed_keys(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Snapshot terminals whose type, city or address differ from the open version."""
    src = inputs(spark, folder)
    d = resolve_day(src, day)
    return scd2.changed_keys(hist.history_for(src, before=d), _snapshot(src, d)).select(
        "terminal_id", *TERMINAL_TRACKED, "old_type", "old_city", "old_address")


def terminal_changes_null_safe(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Changed terminals when a change to or from NULL also counts."""
    src = inputs(spark, folder)
    d = resolve_day(src, day)
    history = hist.history_for(src, before=d)
    snapshot = _snapshot(src, d)
    safe = scd2.changed_keys(history, snapshot, null_safe=True)
    plain = scd2.changed_keys(history, snapshot).select("terminal_id").withColumn(
        "_plain", F.lit(True))
    return (safe.join(plain, "terminal_id", "left")
            .select("terminal_id", "type_changed", "city_changed", "address_changed",
                    F.col("_plain").isNull().alias("only_null_change")))


def terminal_change_log(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Each version after a terminal's first, with what changed from the one before."""
    src = inputs(spark, folder)
    return scd2.change_log(hist.history_for(src, up_to=resolve_day(src, day)))


def terminal_history_invariants(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Broken type-2 rules in the built history; a correct history gives no rows."""
    src = inputs(spark, folder)
    return scd2.invariant_violations(hist.history_for(src, up_to=resolve_day(src, day)))


def formatted_history(history: DataFrame) -> DataFrame:
    """History with ``effective_to`` also as text (the open end overflows some clients)."""
    return history.withColumn("effective_to_text",
                              F.date_format("effective_to", "yyyy-MM-dd HH:mm:ss"))


