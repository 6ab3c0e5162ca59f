"""Readers of the six input tables kept as Parquet in one folder.

The bank's source system delivers three extracts (``client_extract``,
``account_extract``, ``card_extract``); the daily feeds arrive as
``transaction_feed``, ``blacklist_feed`` and ``terminal_feed``, each row
carrying the ``file_name`` it came in.  Feeds that grow for long are best kept
in partitions by ``file_name``: a day then reads its own folder only, and the
dates that have arrived are known from the listing.  Readers only declare scans: column
pruning and filter push-down reach the Parquet files through Catalyst.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions import batch_date_of, feed_file_name

INPUT_TABLES = [
    "client_extract", "account_extract", "card_extract",
    "transaction_feed", "blacklist_feed", "terminal_feed",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def file_names_of(feed: DataFrame) -> DataFrame:
    """Distinct ``file_name`` values of a feed.

    A feed kept in partitions by ``file_name`` has them in its folders' names,
    so no file is opened; another one is scanned for that column.  The names are
    fetched, one per file: what is asked of them is then worked out once per
    name and not, as a pushed-down filter would, once per row of the feed.
    """
    folders = [re.search(r"/file_name=([^/]+)/", path) for path in feed.inputFiles()]
    if folders and all(folders):
        names = sorted({(unquote(f[1]),) for f in folders})
    else:
        names = [(r.file_name,) for r in feed.select("file_name").distinct().collect()]
    return feed.sparkSession.createDataFrame(names, "file_name string")


@dataclass(frozen=True)
class Inputs:
    """Lazy handles on the input tables of one folder."""

    spark: SparkSession
    folder: str
    terminal_table: str = "terminal_feed"

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def clients(self) -> DataFrame:
        return self.table("client_extract")

    @property
    def accounts(self) -> DataFrame:
        return self.table("account_extract")

    @property
    def cards(self) -> DataFrame:
        return self.table("card_extract")

    @property
    def transaction_feed(self) -> DataFrame:
        return self.table("transaction_feed")

    @property
    def blacklist_feed(self) -> DataFrame:
        return self.table("blacklist_feed")

    @property
    def terminal_feed(self) -> DataFrame:
        return self.table(self.terminal_table)

    def file_names(self) -> DataFrame:
        """Distinct ``file_name`` values of the three feeds."""
        return (file_names_of(self.transaction_feed).unionByName(file_names_of(self.blacklist_feed))
                .unionByName(file_names_of(self.terminal_feed)).distinct())

    def feed(self, kind: str) -> DataFrame:
        return {"transactions": self.transaction_feed, "blacklist": self.blacklist_feed,
                "terminals": self.terminal_feed}[kind]

    def feed_of_days(self, kind: str, days: list[dt.date]) -> DataFrame:
        """Rows of the daily files of one kind, selected by exact names (pushed to the scan)."""
        return self.feed(kind).filter(F.col("file_name").isin([feed_file_name(kind, d) for d in days]))

    def feed_of_day(self, kind: str, day: dt.date) -> DataFrame:
        """Rows of one daily file."""
        return self.feed_of_days(kind, [day])

    def feed_up_to(self, kind: str, day: dt.date) -> DataFrame:
        """Rows of every daily file of one kind dated on or before ``day``."""
        feed = self.feed(kind)
        names = file_names_of(feed).filter(batch_date_of("file_name") <= F.lit(day)).collect()
        return feed.filter(F.col("file_name").isin([r.file_name for r in names]))
