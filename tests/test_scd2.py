"""Type-2 terminal history: edge cases and agreement with a plain-Python merge."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fraudmart.operators import scd2
from fraudmart.plans import history as hist
from fraudmart.plans import terminals
from fraudmart.plans.warehouse import VersionedTable
from fraudmart.schemas import OPEN_END, TERMINAL_HISTORY

T1 = dt.datetime(2023, 5, 1)
T2 = dt.datetime(2023, 5, 2)
T3 = dt.datetime(2023, 5, 3)
SNAP = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"


def snap(spark, rows):
    return spark.createDataFrame(rows, SNAP)


def _order(v):
    return tuple((x is None, x if x is not None else "") for x in v)


def versions(df):
    return sorted(((r.terminal_id, r.terminal_type, r.terminal_city, r.terminal_address,
                    r.effective_from, r.effective_to, r.deleted_flg) for r in df.collect()),
                  key=_order)


def merge_all(spark, snapshots):
    h = scd2.empty_history(spark)
    for t, rows in snapshots:
        h = scd2.merge_snapshot(h, snap(spark, rows), t)
        h = spark.createDataFrame(h.collect(), TERMINAL_HISTORY)
    return h


def python_merge(snapshots):
    """Brute force: apply the merge rules one key at a time."""
    hist_rows = []
    for t, rows in snapshots:
        current = {r[0]: r for r in hist_rows if r[5] == OPEN_END}
        seen = {r[0] for r in rows}
        out = [r for r in hist_rows if r[5] != OPEN_END]
        closed_at = t - dt.timedelta(seconds=1)
        for key, v in current.items():
            if key not in seen:
                out.append(v[:5] + (closed_at, 1))
        for key, typ, city, addr in rows:
            if key not in current:
                out.append((key, typ, city, addr, t, OPEN_END, 0))
                continue
            v = current[key]
            changed = any(a is not None and b is not None and a != b
                          for a, b in zip(v[1:4], (typ, city, addr)))
            if changed:
                out.append(v[:5] + (closed_at, v[6]))
                out.append((key, typ, city, addr, t, OPEN_END, 0))
            else:
                out.append(v)
        hist_rows = out
    return sorted(hist_rows, key=_order)


def test_key_absent_then_back(spark):
    h = merge_all(spark, [(T1, [("A", "ATM", "X", "a")]), (T2, []), (T3, [("A", "ATM", "X", "a")])])
    assert versions(h) == [
        ("A", "ATM", "X", "a", T1, T2 - dt.timedelta(seconds=1), 1),
        ("A", "ATM", "X", "a", T3, OPEN_END, 0)]


def test_city_change_closes_one_second_before(spark):
    h = merge_all(spark, [(T1, [("A", "ATM", "X", "a")]), (T2, [("A", "ATM", "Y", "a")])])
    assert versions(h) == [
        ("A", "ATM", "X", "a", T1, T2 - dt.timedelta(seconds=1), 0),
        ("A", "ATM", "Y", "a", T2, OPEN_END, 0)]


def test_change_to_null_alone_is_ignored(spark):
    h = merge_all(spark, [(T1, [("A", "ATM", "X", "a")]), (T2, [("A", "ATM", "X", None)])])
    assert versions(h) == [("A", "ATM", "X", "a", T1, OPEN_END, 0)]


def test_null_safe_option_sees_null_change(spark):
    h = scd2.merge_snapshot(merge_all(spark, [(T1, [("A", "ATM", "X", "a")])]),
                            snap(spark, [("A", "ATM", "X", None)]), T2, null_safe=True)
    assert len(versions(h)) == 2


def test_empty_snapshot_closes_everything(spark):
    h = merge_all(spark, [(T1, [("A", "ATM", "X", "a"), ("B", "POS", "Y", "b")]), (T2, [])])
    assert all(v[5] == T2 - dt.timedelta(seconds=1) and v[6] == 1 for v in versions(h))


def test_bad_snapshot_keys_are_rejected(spark):
    with pytest.raises(scd2.SnapshotKeyError):
        scd2.require_valid_snapshot(snap(spark, [("A", "ATM", "X", "a"), ("A", "POS", "X", "a")]))
    with pytest.raises(scd2.SnapshotKeyError):
        scd2.require_valid_snapshot(snap(spark, [(None, "ATM", "X", "a")]))


def test_merge_twice_changes_nothing(spark):
    rows = [("A", "ATM", "X", "a"), ("B", "POS", "Y", None)]
    once = merge_all(spark, [(T1, rows), (T2, rows)])
    assert versions(once) == versions(merge_all(spark, [(T1, rows)]))


def test_history_build_equals_python_merge(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/terminal_feed.parquet")
    days = hist.snapshot_dates(feed)
    snapshots = []
    for d, name in days:
        rows = [(r.terminal_id, r.terminal_type, r.terminal_city, r.terminal_address)
                for r in feed.filter(F.col("file_name") == name).collect()]
        snapshots.append((dt.datetime(d.year, d.month, d.day), rows))
    built = terminals.terminal_history_build(spark, sf0001, store_root=scratch)
    assert versions(built) == python_merge(snapshots)
    store = VersionedTable(spark, scratch, TERMINAL_HISTORY)
    assert len(store.commits()) == len(days)
    assert scd2.invariant_violations(built).count() == 0
    ids = built.select("id").distinct().count()
    assert ids == built.count()


@pytest.mark.parametrize("null_safe", [False, True])
def test_one_pass_equals_a_merge_per_snapshot(spark, null_safe):
    """Made-up terminals that come, go and change, also to and from NULL."""
    draw = random.Random(7)
    times = [T1 + dt.timedelta(days=d) for d in (0, 1, 3, 4, 8, 9)]
    snapshots = [(t, [(f"t{k}", draw.choice(["ATM", "POS"]), draw.choice(["X", "Y", None]), draw.choice(["a", None]))
                      for k in range(60) if draw.random() < 0.8]) for t in times]
    snapshots[3] = (times[3], [])
    rows = [(*row, i) for i, (_, found) in enumerate(snapshots) for row in found]
    folded = scd2.fold_snapshots(spark.createDataFrame(rows, f"{SNAP}, load_no int"), times, null_safe)
    history, folded = scd2.empty_history(spark), spark.createDataFrame(folded.collect(), TERMINAL_HISTORY)
    for t, found in snapshots:
        history = spark.createDataFrame(scd2.merge_snapshot(history, snap(spark, found), t, null_safe).collect(), TERMINAL_HISTORY)
        assert versions(scd2.after_merge(folded, t)) == versions(history)
    assert sorted(map(str, folded.collect())) == sorted(map(str, history.collect()))


def test_history_of_an_earlier_date(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/terminal_feed.parquet")
    store = VersionedTable(spark, f"{scratch}/all", TERMINAL_HISTORY)
    hist.build_history(spark, feed, store)
    day = hist.snapshot_dates(feed)[4][0]
    early = hist.build_history(spark, feed, VersionedTable(spark, f"{scratch}/early", TERMINAL_HISTORY), up_to=day)
    assert versions(hist.history_after(store, day)) == versions(early)
    assert hist.history_after(store, dt.date(2020, 1, 1)).isEmpty()


def test_as_of_load_time_equals_snapshot(spark, sf0001):
    at = terminals.terminal_as_of(spark, sf0001)
    src_day = hist.snapshot_dates(spark.read.parquet(f"{sf0001}/terminal_feed.parquet"))[-1]
    snapshot = spark.read.parquet(f"{sf0001}/terminal_feed.parquet").filter(
        F.col("file_name") == src_day[1])
    assert sorted(r.terminal_id for r in at.collect()) == \
        sorted(r.terminal_id for r in snapshot.collect())


def test_invalid_snapshots_fail_the_build(spark, data_dir, scratch):
    feed = spark.read.parquet(f"{data_dir}/odd/terminal_feed.parquet")
    store = VersionedTable(spark, scratch, TERMINAL_HISTORY)
    with pytest.raises(scd2.SnapshotKeyError):
        hist.build_history(spark, feed, store)
    assert store.commits() == []


def test_new_deleted_and_changed_keys_of_a_snapshot(spark):
    history = merge_all(spark, [
        (T1, [("gone", "ATM", "Omsk", "a"), ("back", "ATM", "Tver", "b"), ("moved", "POS", "Perm", "c"),
              ("blank", "POS", "Ufa", "d"), ("same", "POS", "Ufa", None)]),
        (T2, [("gone", "ATM", "Omsk", "a"), ("moved", "POS", "Perm", "c"), ("blank", "POS", "Ufa", "d"), ("same", "POS", "Ufa", None)])])
    today = snap(spark, [("back", "ATM", "Tver", "b"), ("first", "ATM", "Omsk", "e"), ("moved", "POS", "Orsk", "c2"),
                         ("blank", "POS", None, "d"), ("same", "POS", "Ufa", None)])

    assert sorted(map(tuple, scd2.new_keys(history, today).collect())) == [
        ("back", "ATM", "Tver", "b", True), ("first", "ATM", "Omsk", "e", False)]
    assert list(map(tuple, scd2.deleted_keys(history, today).collect())) == [("gone", "ATM", "Omsk", "a")]

    moved = ("moved", "POS", "Orsk", "c2", "POS", "Perm", "c", False, True, True)
    assert list(map(tuple, scd2.changed_keys(history, today).collect())) == [moved]
    assert sorted(map(tuple, scd2.changed_keys(history, today, null_safe=True).collect())) == [
        ("blank", "POS", None, "d", "POS", "Ufa", "d", False, True, False), moved]
