"""Long identity chains, days that arrive during a session, and the daily batch's checks."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fraudmart.functions import batch_date_of
from fraudmart.plans import activity, rules

FEEDS = ("transaction_feed", "blacklist_feed", "terminal_feed")


def test_chain_of_clients_stays_whole(spark, scratch):
    """Made-up clients, each sharing a passport with one neighbour and a phone with the other."""
    rows = [(f"{i:03}", f"p{i // 2}", f"t{(i + 1) // 2}") for i in range(260)] + [("x", "alone", None), ("y", "none", None)]
    spark.createDataFrame(rows, "client_id string, passport_num string, phone string").write.parquet(f"{scratch}/client_extract.parquet")
    got = activity.shared_identity_groups(spark, scratch).collect()
    assert len(got) == 260 and {(r.group_id, r.group_size) for r in got} == {("000", 260)}


@pytest.fixture()
def growing(spark, sf0001, scratch):
    """A folder with the first two days' feeds, and a function that adds a day's."""
    for name in ("client_extract", "account_extract", "card_extract"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")

    def add(*days, feeds=FEEDS):
        for name in feeds:
            feed = spark.read.parquet(f"{sf0001}/{name}.parquet")
            feed.where(batch_date_of("file_name").isin([F.lit(dt.date.fromisoformat(d)) for d in days])).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    add("2023-04-25", "2023-04-26")
    return scratch, add
