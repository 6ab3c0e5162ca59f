"""Corrections of days that the warehouse has already processed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions import feed_file_name
from fraudmart.operators import conform, rules, scd2
from fraudmart.plans.daily import IncompleteBatchError, replay
from fraudmart.plans.warehouse import Warehouse, shared_folder
from fraudmart.schemas import EVENT_CITY
from fraudmart.sources.tables import Inputs, read_table


def correct_snapshot(wh: Warehouse, day: dt.date, snapshot: DataFrame) -> DataFrame:
    """Replace a processed day's terminal snapshot; returns the report rows withdrawn and added.

    Terminal history is merged anew from that day on.  Only the city rule reads
    it, so the other rules' stored rows are carried over.  Each date gets new
    versions and a new ledger entry; earlier dates are not touched.
    """
    scd2.require_valid_snapshot(snapshot, what=f"corrected terminal snapshot of {day}")
    redo = [e for e in wh.ledger.entries() if e.batch_date >= day]
    if not redo or redo[0].batch_date != day:
        raise ValueError(f"{day} has not been processed")
    earlier = [e.paths["terminal_history"] for e in wh.ledger.entries() if e.batch_date < day]
    history = wh.terminal_history.after(earlier) if earlier else scd2.empty_history(wh.spark)
    after = []
    for entry in redo:
        paths = dict(entry.paths)
        if entry.batch_date == day:
            paths["terminal_snapshots"] = wh.terminal_snapshots.write(snapshot, day)
        current = wh.terminal_snapshots.read([paths["terminal_snapshots"]])
        paths["terminal_history"] = wh.terminal_history.write(
            scd2.merged_versions(history, current, entry.load_ts), entry.batch_date)
        earlier.append(paths["terminal_history"])
        history = wh.terminal_history.after(earlier)
        tx, clients, accounts, cards = (getattr(wh, name).read([paths[name]])
                                        for name in ("transactions", "clients", "accounts", "cards"))
        city = rules.city_fraud(tx, history, rules.card_owners(cards, accounts, clients), entry.report_ts)
        kept = wh.fraud_report.read([paths["fraud_report"]]).filter(F.col("event_type") != EVENT_CITY)
        paths["fraud_report"] = wh.fraud_report.write(
            kept.unionByName(city.withColumn("batch_date", F.lit(entry.batch_date))), entry.batch_date)
        wh.ledger.record(entry.batch_date, entry.load_ts, entry.report_ts, paths)
        after.append(paths["fraud_report"])
    return changed_rows(wh.fraud_report.read([e.paths["fraud_report"] for e in redo]), wh.fraud_report.read(after))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows with different numbers of copies in two tables, once per copy, NULL equal to NULL."""
    counted = (before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
               .groupBy(before.columns).agg(F.sum("_n").cast("int").alias("_n")).filter("_n <> 0"))
    return (counted.withColumn("change", F.when(F.col("_n") > 0, "added").otherwise("withdrawn"))
            .withColumn("_n", F.explode(F.sequence(F.lit(1), F.abs("_n")))).drop("_n"))


def terminal_snapshot_correction(spark: SparkSession, folder: str, day: dt.date | str = "2023-04-28") -> DataFrame:
    """Process all days with the early terminal snapshots, then correct one day's by its final one."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    final = read_table(spark, folder, "terminal_feed").filter(F.col("file_name") == feed_file_name("terminals", day))
    if final.isEmpty():
        raise IncompleteBatchError(f"no corrected terminal snapshot of {day}")
    wh = Warehouse(spark, shared_folder(spark, "warehouse-correction"))
    replay(Inputs(spark, folder, terminal_table="terminal_early_feed"), wh)
    return correct_snapshot(wh, day, conform.terminal_snapshot(final))
