"""Conform raw extracts and feed rows to the warehouse tables.

Columns are picked by name, renamed and typed; nothing is filtered,
deduplicated, trimmed or case-folded.  Bad amounts and times become NULL and
the row is kept (the audits in :mod:`fraudmart.operators.quality` list them).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.functions import batch_date_of, to_amount, to_feed_time

CLIENT_COLUMNS = ["client_id", "last_name", "first_name", "patronymic", "date_of_birth",
                  "passport_num", "passport_valid_to", "phone", "create_dt", "update_dt"]


class DuplicateKeyError(ValueError):
    """A table that must hold one row per key holds a key twice (or a NULL key)."""


def clients_dimension(extract: DataFrame) -> DataFrame:
    """Clients dimension: all ten columns unchanged, ``client_id`` as text."""
    return extract.select(
        F.col("client_id").cast("string").alias("client_id"),
        *[F.col(c) for c in CLIENT_COLUMNS[1:]])


def accounts_dimension(extract: DataFrame) -> DataFrame:
    """Accounts dimension: ``account`` becomes ``account_num``; owners kept as text."""
    return extract.select(
        F.col("account").alias("account_num"), "valid_to",
        F.col("client").cast("string").alias("client"), "create_dt", "update_dt")


def cards_dimension(extract: DataFrame) -> DataFrame:
    """Cards dimension: ``account`` becomes ``account_num``; spaces kept."""
    return extract.select("card_num", F.col("account").alias("account_num"),
                          "create_dt", "update_dt")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values (NULL included) occurring more than once, with their counts."""
    return df.groupBy(key).count().filter(F.col("count") > 1)


def require_unique(df: DataFrame, key: str, what: str) -> None:
    """Raise :class:`DuplicateKeyError` before any write when ``key`` repeats.

    A partial aggregation per key; only offending keys (at most five) reach
    the driver.
    """
    bad = repeated_keys(df, key).limit(5).collect()
    if bad:
        sample = ", ".join(repr(r[key]) for r in bad)
        raise DuplicateKeyError(f"{what}: key {key} repeats, e.g. {sample}")


def transactions_fact(feed_rows: DataFrame, batch_date: dt.date | Column | None = None) -> DataFrame:
    """Typed transactions of feed rows, one output row per input row.

    ``batch_date`` is the given date or column, or else the date in each row's file name.
    """
    day = F.lit(batch_date) if batch_date is not None else batch_date_of("file_name")
    return feed_rows.select(
        F.col("transaction_id").alias("trans_id"),
        to_feed_time("transaction_date").alias("trans_date"),
        to_amount("amount").alias("amt"),
        "card_num", "oper_type", "oper_result", "terminal",
        day.alias("batch_date"))


def blacklist_fact(feed_rows: DataFrame, batch_date: dt.date | None = None) -> DataFrame:
    """Blacklist rows: ``passport`` -> ``passport_num``, ``date`` -> ``entry_dt``."""
    day = F.lit(batch_date) if batch_date is not None else batch_date_of("file_name")
    return feed_rows.select(F.col("passport").alias("passport_num"),
                            F.col("date").cast("date").alias("entry_dt"),
                            day.alias("batch_date"))


def terminal_snapshot(feed_rows: DataFrame) -> DataFrame:
    """The four snapshot columns of terminal feed rows."""
    return feed_rows.select("terminal_id", "terminal_type", "terminal_city", "terminal_address")
