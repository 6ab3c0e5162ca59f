"""Type-2 history of terminals (or any keyed snapshot).

A version is open while ``effective_to`` is 2999-12-31 23:59:59.  Merging a
full snapshot at load time ``T``:

* a snapshot key with no open version gets a new version ``[T, open]``;
* an open version whose tracked columns differ by plain inequality is closed
  at ``T - 1 s`` and a new version opens at ``T`` (a change to or from NULL
  alone is not a change, as plain inequality never holds with a NULL);
* an open version whose key is absent from the snapshot is closed at
  ``T - 1 s`` with ``deleted_flg = 1``;
* closed versions never change.

The merge is one full outer join of the open versions with the snapshot,
followed by a generator that emits the old and/or the new version of each
key.  Closed versions take no part in it.

A whole series of snapshots needs no merge per snapshot: :func:`fold_snapshots`
brings each key's rows together once and carries the open version along.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.functions import ntz, open_end
from fraudmart.schemas import TERMINAL_HISTORY, TERMINAL_TRACKED

KEY = "terminal_id"
HISTORY_COLUMNS = [f.name for f in TERMINAL_HISTORY.fields]


class SnapshotKeyError(ValueError):
    """A snapshot holds a NULL or repeated key and must not be merged."""


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], TERMINAL_HISTORY)


def is_open(col: str = "effective_to") -> Column:
    return F.col(col) == open_end()


def version_id(key: Column, effective_from: Column) -> Column:
    """Identifier of a version: a 64-bit hash of its key and start time."""
    return F.xxhash64(key, effective_from)


def differs(a: Column, b: Column, null_safe: bool = False) -> Column:
    """Plain inequality (NULL on either side never differs) or NULL-safe inequality."""
    if null_safe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(False))


def any_differs(left: DataFrame, right: DataFrame, tracked=TERMINAL_TRACKED,
                null_safe: bool = False) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | differs(left[c], right[c], null_safe)
    return cond


def snapshot_key_problems(snapshot: DataFrame, key: str = KEY) -> tuple[int, int]:
    """(rows with NULL key, distinct keys occurring more than once) of one snapshot."""
    per_key = snapshot.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)).alias("repeated"),
    ).collect()[0]
    return int(row.nulls), int(row.repeated)


def require_valid_snapshot(snapshot: DataFrame, key: str = KEY, what: str = "snapshot") -> None:
    nulls, repeated = snapshot_key_problems(snapshot, key)
    if nulls or repeated:
        raise SnapshotKeyError(
            f"{what}: {nulls} rows with NULL {key}, {repeated} repeated {key} values")


def open_versions(history: DataFrame) -> DataFrame:
    return history.filter(is_open())


def as_of(history: DataFrame, instant: dt.datetime | Column) -> DataFrame:
    """Versions valid at ``instant``, both ends inclusive; ``deleted_flg`` is not used."""
    t = instant if isinstance(instant, Column) else ntz(instant)
    return history.filter((F.col("effective_from") <= t) & (t <= F.col("effective_to")))


def new_keys(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Snapshot rows whose key has no open version; ``reopened`` if it had any version."""
    opened = open_versions(history).select(KEY)
    seen = history.select(KEY).distinct().withColumn("reopened", F.lit(True))
    return (snapshot.join(opened, KEY, "left_anti")
            .join(seen, KEY, "left")
            .select(KEY, *TERMINAL_TRACKED,
                    F.coalesce(F.col("reopened"), F.lit(False)).alias("reopened")))


def deleted_keys(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Open versions whose key is missing from the snapshot."""
    return (open_versions(history).join(snapshot.select(KEY), KEY, "left_anti")
            .select(KEY, *TERMINAL_TRACKED))


def changed_keys(history: DataFrame, snapshot: DataFrame, null_safe: bool = False) -> DataFrame:
    """Snapshot rows whose open version differs in a tracked column.

    Columns: the key, the snapshot's tracked values, the open version's as
    ``old_*``, and per column ``*_changed`` flags (by the chosen comparison).
    """
    s = snapshot.alias("s")
    o = open_versions(history).alias("o")
    cond = (F.col(f"s.{KEY}") == F.col(f"o.{KEY}")) & any_differs(s, o, null_safe=null_safe)
    short = {"terminal_type": "type", "terminal_city": "city", "terminal_address": "address"}
    return s.join(o, cond).select(
        F.col(f"s.{KEY}").alias(KEY),
        *[F.col(f"s.{c}").alias(c) for c in TERMINAL_TRACKED],
        *[F.col(f"o.{c}").alias(f"old_{short[c]}") for c in TERMINAL_TRACKED],
        *[differs(F.col(f"s.{c}"), F.col(f"o.{c}"), null_safe).alias(f"{short[c]}_changed")
          for c in TERMINAL_TRACKED])


def merge_snapshot(history: DataFrame, snapshot: DataFrame, load_ts: dt.datetime,
                   null_safe: bool = False) -> DataFrame:
    """The whole new history after merging a full snapshot at ``load_ts``.

    The snapshot must have unique, non-NULL keys (see
    :func:`require_valid_snapshot`); ``load_ts`` must be later than every
    time in the history.
    """
    closed = history.filter(~is_open()).select(*HISTORY_COLUMNS)
    return closed.unionByName(merged_versions(history, snapshot, load_ts, null_safe))


def merged_versions(history: DataFrame, snapshot: DataFrame, load_ts: dt.datetime,
                    null_safe: bool = False) -> DataFrame:
    """The versions that a merge closes and those open after it, without the ones closed before."""
    t = ntz(load_ts)
    closed_at = ntz(load_ts - dt.timedelta(seconds=1))
    o = open_versions(history).alias("o")
    s = snapshot.select(KEY, *TERMINAL_TRACKED).alias("s")
    joined = o.join(s, F.col(f"o.{KEY}") == F.col(f"s.{KEY}"), "full_outer")
    in_o = F.col(f"o.{KEY}").isNotNull()
    in_s = F.col(f"s.{KEY}").isNotNull()
    changed = in_o & in_s & any_differs(o, s, null_safe=null_safe)
    gone = in_o & ~in_s
    old_version = F.struct(
        F.col("o.id").alias("id"), F.col(f"o.{KEY}").alias(KEY),
        *[F.col(f"o.{c}").alias(c) for c in TERMINAL_TRACKED],
        F.col("o.effective_from").alias("effective_from"),
        F.when(changed | gone, closed_at).otherwise(F.col("o.effective_to")).alias("effective_to"),
        F.when(gone, F.lit(1)).otherwise(F.col("o.deleted_flg")).cast("int").alias("deleted_flg"))
    new_version = F.struct(
        version_id(F.col(f"s.{KEY}"), t).alias("id"), F.col(f"s.{KEY}").alias(KEY),
        *[F.col(f"s.{c}").alias(c) for c in TERMINAL_TRACKED],
        t.alias("effective_from"), open_end().alias("effective_to"),
        F.lit(0).cast("int").alias("deleted_flg"))
    versions = F.array(F.when(in_o, old_version), F.when(in_s & (~in_o | changed), new_version))
    return joined.select(F.inline(F.filter(versions, lambda v: v.isNotNull()))).select(*HISTORY_COLUMNS)


def fold_snapshots(snapshots: DataFrame, load_times: list[dt.datetime], null_safe: bool = False) -> DataFrame:
    """The history after merging a series of full snapshots into an empty one, in one pass.

    ``snapshots`` holds the rows of all of them with ``load_no``, the number of
    the row's snapshot in ``load_times`` (ascending, from 0).  Keys must be
    unique and not NULL within a snapshot.  A key has at most one row per
    snapshot, so its rows fit one array; walking along it, a row either
    confirms the open version, or closes it and opens the next.
    """
    row = F.struct("load_no", *TERMINAL_TRACKED)
    per_key = snapshots.groupBy(KEY).agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def version(x: Column, last: Column, gone: Column) -> Column:
        """A version: its first and last snapshot, whether its key then vanished, and the tracked values."""
        return F.struct(x["load_no"].alias("load_no"), last.alias("last"), gone.alias("gone"), *(x[c].alias(c) for c in TERMINAL_TRACKED))

    def step(done: Column, x: Column) -> Column:
        current = F.element_at(done, -1)
        follows = x["load_no"] == current["last"] + 1
        changed = F.lit(False)
        for c in TERMINAL_TRACKED:
            changed = changed | differs(current[c], x[c], null_safe)
        earlier = F.slice(done, F.lit(1), F.size(done) - 1)
        confirmed = F.array(version(current, x["load_no"], F.lit(False)))
        opened = F.array(version(current, current["last"], ~follows), version(x, x["load_no"], F.lit(False)))
        return F.concat(earlier, F.when(follows & ~changed, confirmed).otherwise(opened))

    first = F.array(version(F.get("rows", F.lit(0)), F.get("rows", F.lit(0))["load_no"], F.lit(False)))
    ended = lambda done: F.transform(done, lambda v, i: version(v, v["last"], v["gone"] | (i == F.size(done) - 1)))
    versions = F.aggregate(F.slice("rows", F.lit(2), F.size("rows")), first, step, ended)
    loads = F.array(*map(ntz, load_times))
    begin, end = F.get(loads, F.col("load_no")), F.get(loads, F.col("last") + 1)
    return per_key.select(KEY, F.inline(versions)).select(
        version_id(F.col(KEY), begin).alias("id"), KEY, *TERMINAL_TRACKED, begin.alias("effective_from"),
        F.coalesce(end - F.expr("interval 1 second"), open_end()).alias("effective_to"),
        (F.col("gone") & end.isNotNull()).cast("int").alias("deleted_flg"))


def after_merge(history: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """A later history as it was just after the merge at ``load_ts``."""
    t = ntz(load_ts)
    still_open = F.col("effective_to") >= t
    return history.filter(F.col("effective_from") <= t).withColumns({
        "effective_to": F.when(still_open, open_end()).otherwise(F.col("effective_to")),
        "deleted_flg": F.when(still_open, F.lit(0)).otherwise(F.col("deleted_flg"))}).select(*HISTORY_COLUMNS)


def change_log(history: DataFrame) -> DataFrame:
    """Each version after a key's first, with what changed from the previous version.

    Versions per key are few (one per merge at most), so a per-key window is
    balanced.
    """
    w = Window.partitionBy(KEY).orderBy("effective_from")
    prev = {c: F.lag(c).over(w) for c in TERMINAL_TRACKED + ["deleted_flg"]}
    lagged = history.select(KEY, "effective_from", *TERMINAL_TRACKED,
                            *[v.alias(f"_prev_{c}") for c, v in prev.items()],
                            F.lag("effective_from").over(w).alias("_prev_from"))
    return (lagged.filter(F.col("_prev_from").isNotNull())
            .select(KEY, F.col("effective_from").alias("changed_at"),
                    (F.col("_prev_deleted_flg") == 1).alias("after_deletion"),
                    *[(~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))).alias(f"{n}_changed")
                      for c, n in [("terminal_type", "type"), ("terminal_city", "city"),
                                   ("terminal_address", "address")]],
                    F.col("_prev_terminal_city").alias("old_city"),
                    F.col("terminal_city").alias("new_city")))


def invariant_violations(history: DataFrame) -> DataFrame:
    """``(terminal_id, violation)`` for broken type-2 rules; empty for a sound history.

    Rules: several_open, overlap (of consecutive versions by start time, which
    covers any overlap), inverted, open_deleted.
    """
    w = Window.partitionBy(KEY).orderBy("effective_from", "effective_to")
    h = history.select(KEY, "effective_from", "effective_to", "deleted_flg",
                       F.lag("effective_to").over(w).alias("_prev_to"))
    several = (h.filter(is_open()).groupBy(KEY).count().filter("count > 1")
               .select(KEY, F.lit("several_open").alias("violation")))
    overlap = (h.filter(F.col("_prev_to") >= F.col("effective_from"))
               .select(KEY, F.lit("overlap").alias("violation")))
    inverted = (h.filter(F.col("effective_to") < F.col("effective_from"))
                .select(KEY, F.lit("inverted").alias("violation")))
    open_deleted = (h.filter(is_open() & (F.col("deleted_flg") == 1))
                    .select(KEY, F.lit("open_deleted").alias("violation")))
    return several.unionByName(overlap).unionByName(inverted).unionByName(open_deleted).distinct()
