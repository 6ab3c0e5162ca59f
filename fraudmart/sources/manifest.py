"""Which daily feeds arrived for which batch date, and what to run next.

A batch is complete when its transaction, blacklist and terminal files all
exist.  Dates come from the ``DDMMYYYY`` part of file names and are ordered as
dates, never as text (``01052023`` follows ``30042023``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.functions import batch_date_of, feed_kind_of


def batch_manifest(names: DataFrame) -> DataFrame:
    """One row per valid batch date: which kinds of feed exist and if it is complete.

    ``names`` holds a ``file_name`` column (one row per file or per feed row).
    Names without a valid date or a known prefix are ignored.
    """
    tagged = (names
              .select(batch_date_of("file_name").alias("batch_date"),
                      feed_kind_of("file_name").alias("kind"))
              .filter(F.col("batch_date").isNotNull() & F.col("kind").isNotNull()))
    return (tagged.groupBy("batch_date")
            .agg(F.bool_or(F.col("kind") == "transactions").alias("has_transactions"),
                 F.bool_or(F.col("kind") == "blacklist").alias("has_blacklist"),
                 F.bool_or(F.col("kind") == "terminals").alias("has_terminals"))
            .withColumn("complete", F.col("has_transactions") & F.col("has_blacklist")
                        & F.col("has_terminals")))


def next_pending_batch(manifest: DataFrame, processed: DataFrame | None) -> DataFrame:
    """At most one row: the earliest batch date, by calendar, not yet processed.

    ``processed`` holds a ``batch_date`` column (for example the ledger).
    """
    pending = manifest
    if processed is not None:
        pending = manifest.join(processed.select("batch_date").distinct(), "batch_date",
                                "left_anti")
    return pending.select("batch_date", "complete").orderBy("batch_date").limit(1)


def complete_dates(manifest: DataFrame) -> list[dt.date]:
    """Complete batch dates in calendar order (one small row per date)."""
    rows = manifest.filter("complete").select("batch_date").orderBy("batch_date").collect()
    return [r.batch_date for r in rows]


def runnable_dates(manifest: DataFrame) -> list[dt.date]:
    """Batch dates in calendar order up to the first incomplete one."""
    days = []
    for day, *_, complete in dates_in_order(manifest):
        if not complete:
            break
        days.append(day)
    return days


def dates_in_order(manifest: DataFrame) -> list[tuple[dt.date, bool, bool, bool, bool]]:
    """All manifest rows in calendar order, as plain tuples (one per date)."""
    rows = manifest.orderBy("batch_date").collect()
    return [(r.batch_date, r.has_transactions, r.has_blacklist, r.has_terminals, r.complete)
            for r in rows]
