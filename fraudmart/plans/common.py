"""Helpers shared by the jobs: input handles, batch dates, report times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions import day_end
from fraudmart.operators import conform, rules
from fraudmart.sources import manifest as mf
from fraudmart.sources.tables import Inputs


def inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)


def manifest_of(src: Inputs) -> DataFrame:
    """Batch manifest from the distinct file names of the three feeds."""
    return mf.batch_manifest(src.file_names())


def latest_complete_date(src: Inputs) -> dt.date:
    """The latest batch date whose three feeds all arrived."""
    row = manifest_of(src).filter("complete").agg(F.max("batch_date").alias("d")).collect()[0]
    if row.d is None:
        raise ValueError(f"no complete batch in {src.folder}")
    return row.d


def resolve_day(src: Inputs, day: dt.date | str | None) -> dt.date:
    """The given batch date, or by default the latest complete batch."""
    if day is None:
        return latest_complete_date(src)
    if isinstance(day, str):
        return dt.date.fromisoformat(day)
    return day


def resolve_report_ts(day: dt.date, report_ts: dt.datetime | None) -> dt.datetime:
    return report_ts if report_ts is not None else day_end(day)


def day_transactions(src: Inputs, day: dt.date) -> DataFrame:
    """Typed transactions of the day's file (no filter, no dedup)."""
    return conform.transactions_fact(src.feed_of_day("transactions", day), day)


def day_blacklist(src: Inputs, day: dt.date) -> DataFrame:
    return conform.blacklist_fact(src.feed_of_day("blacklist", day), day)


def dims(src: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clients, accounts, cards) dimensions from the extracts."""
    return (conform.clients_dimension(src.clients), conform.accounts_dimension(src.accounts),
            conform.cards_dimension(src.cards))


def owners_of(src: Inputs) -> DataFrame:
    """Every card of the extracts with its account and client."""
    clients, accounts, cards = dims(src)
    return rules.card_owners(cards, accounts, clients)
