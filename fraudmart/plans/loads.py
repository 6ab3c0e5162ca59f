"""Load jobs: replace the dimensions, load one day's facts into the warehouse.

Each job validates before it writes (a repeated dimension key fails the job
and leaves the previous version live), writes a new version, commits it, and
returns the stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudmart.operators import conform
from fraudmart.plans.common import inputs, resolve_day
from fraudmart.plans.warehouse import Warehouse, shared_folder


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or shared_folder(spark, "warehouse"))


def _replace(table, df: DataFrame, key: str, what: str) -> DataFrame:
    conform.require_unique(df, key, what)
    return table.read([table.write(df)])


def dim_clients_refresh(spark: SparkSession, folder: str, warehouse_root: str | None = None
                        ) -> DataFrame:
    """Replace the clients dimension with the client extract (ids kept as text)."""
    wh = _warehouse(spark, warehouse_root)
    df = conform.clients_dimension(inputs(spark, folder).clients)
    return _replace(wh.clients, df, "client_id", "client extract")


def dim_accounts_refresh(spark: SparkSession, folder: str, warehouse_root: str | None = None
                         ) -> DataFrame:
    """Replace the accounts dimension with the account extract."""
    wh = _warehouse(spark, warehouse_root)
    df = conform.accounts_dimension(inputs(spark, folder).accounts)
    return _replace(wh.accounts, df, "account_num", "account extract")


def dim_cards_refresh(spark: SparkSession, folder: str, warehouse_root: str | None = None
                      ) -> DataFrame:
    """Replace the cards dimension with the card extract."""
    wh = _warehouse(spark, warehouse_root)
    df = conform.cards_dimension(inputs(spark, folder).cards)
    return _replace(wh.cards, df, "card_num", "card extract")


def fact_transactions_load(spark: SparkSession, folder: str, day=None,
                           warehouse_root: str | None = None) -> DataFrame:
    """Load one day's transaction file into its batch-date partition (replacing a prior load)."""
    src = inputs(spark, folder)
    d = resolve_day(src, day)
    wh = _warehouse(spark, warehouse_root)
    rows = conform.transactions_fact(src.feed_of_day("transactions", d), d)
    return wh.transactions.read([wh.transactions.write(rows, d)])


def fact_blacklist_load(spark: SparkSession, folder: str, day=None,
                        warehouse_root: str | None = None) -> DataFrame:
    """Load one day's passport blacklist into its batch-date partition."""
    src = inputs(spark, folder)
    d = resolve_day(src, day)
    wh = _warehouse(spark, warehouse_root)
    rows = conform.blacklist_fact(src.feed_of_day("blacklist", d), d)
    return wh.blacklist.read([wh.blacklist.write(rows, d)])
