"""Fraud rules and their building blocks as jobs over a folder of input tables.

Each job takes ``(spark, folder)`` and optional parameters: the batch date
``day`` (default: the latest complete batch) and the report time
``report_ts`` (default: 23:59:59 on the batch date).  Jobs that need the
terminal history build it from the snapshots up to the batch date (see
:mod:`fraudmart.plans.history`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudmart.functions import batch_date_of
from fraudmart.operators import conform, rules
from fraudmart.operators.sequences import Sequencing, resolve_hot_keys, with_running_counts
from fraudmart.plans.common import (day_blacklist, day_transactions, dims, inputs, owners_of,
                                    resolve_day, resolve_report_ts)
from fraudmart.plans.history import history_for
from fraudmart.schemas import EVENT_CITY, RESULT_REJECT, RESULT_SUCCESS


def _setup(spark: SparkSession, folder: str, day):
    src = inputs(spark, folder)
    return src, resolve_day(src, day)


# --------------------------------------------------------------------------- passport / account

def invalid_clients(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Clients with an expired or blacklisted passport on the batch date, with the reason."""
    src, d = _setup(spark, folder, day)
    clients, _, _ = dims(src)
    return rules.invalid_clients(clients, day_blacklist(src, d), d).select(
        "client_id", "passport_num", "passport_valid_to", "expired", "blacklisted", "dated")


def expired_accounts(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Accounts whose contract ended before the batch date."""
    src, d = _setup(spark, folder, day)
    _, accounts, _ = dims(src)
    return rules.expired_accounts(accounts, d)


def invalid_owner_transactions(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """All batch transactions on cards of clients with an invalid dated passport."""
    src, d = _setup(spark, folder, day)
    clients, accounts, cards = dims(src)
    return rules.invalid_owner_transactions(day_transactions(src, d), clients, accounts, cards,
                                            day_blacklist(src, d), d)


def fraud_passport(spark: SparkSession, folder: str, day=None, report_ts=None,
                   include_undated: bool = False) -> DataFrame:
    """Per invalid passport, the batch's earliest transaction(s); tag ``passport``."""
    src, d = _setup(spark, folder, day)
    return rules.passport_fraud(day_transactions(src, d), owners_of(src), day_blacklist(src, d), d,
                                resolve_report_ts(d, report_ts), include_undated=include_undated)


def fraud_passport_include_undated(spark: SparkSession, folder: str, day=None,
                                   report_ts=None) -> DataFrame:
    """Passport rule that also reports blacklisted passports without an end date."""
    return fraud_passport(spark, folder, day, report_ts, include_undated=True)


def fraud_account(spark: SparkSession, folder: str, day=None, report_ts=None) -> DataFrame:
    """Per passport, the batch's earliest transaction(s) on expired accounts; tag ``account``."""
    src, d = _setup(spark, folder, day)
    return rules.account_fraud(day_transactions(src, d), owners_of(src), d, resolve_report_ts(d, report_ts))


def expired_account_activity(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Batch activity per expired account: rows, successes, cards used, first time."""
    src, d = _setup(spark, folder, day)
    _, accounts, cards = dims(src)
    return rules.expired_account_activity(day_transactions(src, d), accounts, cards, d)


def owner_enrichment(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Each batch transaction with its card's account and the account's client, if known."""
    src, d = _setup(spark, folder, day)
    tx = day_transactions(src, d).select("trans_id", "trans_date", "card_num")
    return rules.with_owner(tx, owners_of(src)).select(
        "trans_id", "trans_date", "card_num", "account_num", "client_id", "passport_num",
        "fio", "phone")


def client_portfolio(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Per client: accounts, cards, expired accounts, expired or blacklisted passport."""
    src, d = _setup(spark, folder, day)
    clients, accounts, cards = dims(src)
    per_account = (cards.groupBy("account_num").agg(F.count(F.lit(1)).alias("_cards")))
    acc = (accounts.join(per_account, "account_num", "left")
           .groupBy(F.col("client").alias("client_id"))
           .agg(F.count(F.lit(1)).alias("accounts"),
                F.coalesce(F.sum("_cards"), F.lit(0)).cast("long").alias("cards"),
                F.count(F.when(F.col("valid_to") < F.lit(d), 1)).alias("expired_accounts")))
    listed = rules.blacklisted_passports(day_blacklist(src, d)).withColumn("_listed", F.lit(True))
    return (clients.join(acc, "client_id", "left").join(listed, "passport_num", "left")
            .select("client_id",
                    F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
                    F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
                    F.coalesce("expired_accounts", F.lit(0)).cast("long").alias("expired_accounts"),
                    F.coalesce(F.col("passport_valid_to") < F.lit(d), F.lit(False))
                    .alias("passport_expired"),
                    F.coalesce(F.col("_listed"), F.lit(False)).alias("blacklisted")))


def blacklist_current(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Per passport text of the day's blacklist: first listing, rows, matching clients."""
    src, d = _setup(spark, folder, day)
    bl = day_blacklist(src, d)
    per_passport = bl.groupBy(F.col("passport_num").alias("passport")).agg(
        F.min("entry_dt").alias("first_listed"), F.count(F.lit(1)).alias("listed_rows"))
    holders = src.clients.groupBy(F.col("passport_num").alias("passport")).agg(
        F.count(F.lit(1)).alias("_clients"))
    return (per_passport.join(holders, "passport", "left")
            .select("passport", "first_listed", "listed_rows",
                    F.coalesce("_clients", F.lit(0)).cast("long").alias("clients")))


def blacklist_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Passports added to or dropped from the cumulative blacklist, per day vs. the day before."""
    src = inputs(spark, folder)
    lists = (src.blacklist_feed
             .select(batch_date_of("file_name").alias("batch_date"), "passport")
             .filter(F.col("batch_date").isNotNull() & F.col("passport").isNotNull())
             .distinct())
    dates = lists.select("batch_date").distinct()
    # one row per batch date: a handful of rows, ordered in one small task
    nexts = dates.withColumn("next_date", F.lead("batch_date").over(Window.orderBy("batch_date")))
    cur = lists.select(F.col("batch_date").alias("d"), "passport", F.lit(True).alias("_cur"))
    prev = (lists.join(nexts, "batch_date").filter(F.col("next_date").isNotNull())
            .select(F.col("next_date").alias("d"), "passport", F.lit(True).alias("_prev")))
    has_prev = nexts.filter(F.col("next_date").isNotNull()).select(F.col("next_date").alias("d"))
    both = (cur.join(prev, ["d", "passport"], "full_outer")
            .join(has_prev, "d", "left_semi")
            .filter(F.col("_cur").isNull() | F.col("_prev").isNull()))
    return both.select(
        F.col("d").alias("batch_date"), "passport",
        F.when(F.col("_prev").isNull(), F.lit("added")).otherwise(F.lit("dropped"))
        .alias("change"))


# --------------------------------------------------------------------------- sequences

def first_transaction_per_card(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Per card: the earliest transaction time of the batch and the rows at that time."""
    src, d = _setup(spark, folder, day)
    return rules.first_uses(day_transactions(src, d)).select(
        "card_num", F.col("trans_date").alias("first_time"), F.col("rows").alias("rows_at_first"))


def fraud_amount_guessing(spark: SparkSession, folder: str, day=None, report_ts=None,
                          seq: Sequencing | None = None) -> DataFrame:
    """Every success after three straight rejections in under 20 minutes; tag ``sum``."""
    src, d = _setup(spark, folder, day)
    return rules.guessing_fraud(day_transactions(src, d), owners_of(src), resolve_report_ts(d, report_ts), seq=seq)


def _up_to_batch(src, d: dt.date, seconds: int) -> DataFrame:
    """The batch's transactions and those of earlier batches that are less than ``seconds`` older than some of them.

    Valid feed times sort as text, so the feed is cut before anything is parsed.
    """
    start = F.min("trans_date") - F.expr(f"INTERVAL {seconds} SECONDS")
    span = day_transactions(src, d).agg(start.cast("string").alias("first"), F.max("trans_date").cast("string").alias("last")).first()
    feed = src.feed_up_to("transactions", d)
    if span.first is None:
        return conform.transactions_fact(feed.limit(0))
    return conform.transactions_fact(feed.filter(F.col("transaction_date").between(span.first, span.last)))


def fraud_amount_guessing_across_batches(spark: SparkSession, folder: str, day=None,
                                         report_ts=None, seq: Sequencing | None = None
                                         ) -> DataFrame:
    """Amount guessing whose preceding rejections may come from earlier batches."""
    src, d = _setup(spark, folder, day)
    tx = _up_to_batch(src, d, rules.GUESS_WINDOW_SECONDS)
    return rules.guessing_fraud(tx, owners_of(src), resolve_report_ts(d, report_ts), seq=seq, only_batch=d)


def reject_streaks(spark: SparkSession, folder: str, day=None,
                   seq: Sequencing | None = None) -> DataFrame:
    """Runs of three or more consecutive rejections per card and whether a success ended them."""
    src, d = _setup(spark, folder, day)
    tx = day_transactions(src, d).select("trans_id", "trans_date", "card_num", "oper_result")
    seq = resolve_hot_keys(tx, seq or rules.guess_sequencing())
    is_reject = F.coalesce(F.col("oper_result") == RESULT_REJECT, F.lit(False))
    pos = with_running_counts(tx, seq, {"_pos": F.lit(True), "_rej": is_reject})
    # As many rows other than rejections stand before each of a run's rejections as before the row that ends it.
    run = F.col("_pos") - F.col("_rej") - F.when(is_reject, 0).otherwise(1)
    rejected = lambda c: F.when(is_reject, F.col(c))
    return (pos.groupBy("card_num", run.alias("_run"))
            .agg(F.min_by("trans_date", rejected("_pos")).alias("first_time"),
                 F.max_by("trans_date", rejected("_pos")).alias("last_time"),
                 F.count(rejected("_pos")).alias("rejects"),
                 F.coalesce(F.bool_or(F.col("oper_result") == RESULT_SUCCESS), F.lit(False)).alias("ended_by_success"))
            .filter(F.col("rejects") >= 3).drop("_run"))


# --------------------------------------------------------------------------- city

def terminal_city_lookup(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Each batch transaction once per version of its terminal, with that version's city."""
    src, d = _setup(spark, folder, day)
    history = history_for(src, up_to=d)
    tx = day_transactions(src, d).select("trans_id", "trans_date", "card_num", "terminal")
    return rules.with_cities(tx, history, distinct_pairs=False).select(
        "trans_id", "trans_date", "card_num", "terminal", "terminal_city")


def multi_city_cards(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Cards whose batch transactions touch terminals in more than one city."""
    src, d = _setup(spark, folder, day)
    history = history_for(src, up_to=d)
    tx = day_transactions(src, d).filter(F.col("card_num").isNotNull())
    rows = rules.with_cities(tx.select("card_num", "terminal"), history)
    return (rows.groupBy("card_num").agg(F.count_distinct("terminal_city").alias("city_count"))
            .filter(F.col("city_count") > 1))


def _city_rows(src, d, tx: DataFrame) -> DataFrame:
    history = history_for(src, up_to=d)
    tx = tx.filter(F.col("card_num").isNotNull()).select(
        "trans_id", "trans_date", "card_num", "terminal", "batch_date")
    return rules.with_cities(tx, history)


def city_hops(spark: SparkSession, folder: str, day=None,
              seq: Sequencing | None = None) -> DataFrame:
    """Every consecutive pair of card transactions in different cities under an hour apart."""
    src, d = _setup(spark, folder, day)
    hops = rules.city_hops(_city_rows(src, d, day_transactions(src, d)), seq=seq)
    return hops.select("card_num", "prev_trans_date", "trans_date", "prev_city",
                       F.col("terminal_city").alias("city"), "gap_seconds")


def fraud_city(spark: SparkSession, folder: str, day=None, report_ts=None,
               seq: Sequencing | None = None) -> DataFrame:
    """Per card, the first change of city under an hour in the batch; tag ``city``."""
    src, d = _setup(spark, folder, day)
    return rules.city_fraud(day_transactions(src, d), history_for(src, up_to=d), owners_of(src),
                            resolve_report_ts(d, report_ts), seq=seq)


def fraud_city_across_batches(spark: SparkSession, folder: str, day=None, report_ts=None,
                              seq: Sequencing | None = None) -> DataFrame:
    """City rule over all batches up to the date; reports matches of the batch itself."""
    src, d = _setup(spark, folder, day)
    tx = _up_to_batch(src, d, rules.CITY_WINDOW_SECONDS)
    hops = rules.city_hops(_city_rows(src, d, tx), seq=seq).filter(
        F.col("batch_date") == F.lit(d))
    per_card = rules.city_fraud_cards(hops)
    return rules.to_report(rules.with_owner(per_card, owners_of(src)), EVENT_CITY, resolve_report_ts(d, report_ts))


def _with_version_as_of(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Each transaction with the terminal version valid at its own time (or NULLs)."""
    h = history.select(F.col("terminal_id").alias("_tid"), "terminal_type", "terminal_city",
                       "terminal_address", "effective_from", "effective_to")
    cond = ((F.col("terminal") == F.col("_tid"))
            & (F.col("effective_from") <= F.col("trans_date"))
            & (F.col("trans_date") <= F.col("effective_to")))
    return tx.join(h, cond, "left").drop("_tid", "effective_from", "effective_to")


def transaction_terminal_as_of(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Each batch transaction with the terminal version valid at the transaction's time."""
    src, d = _setup(spark, folder, day)
    history = history_for(src, up_to=d)
    tx = day_transactions(src, d).select("trans_id", "trans_date", "card_num", "terminal")
    return _with_version_as_of(tx, history).select(
        "trans_id", "trans_date", "card_num", "terminal", "terminal_type", "terminal_city",
        "terminal_address")


def fraud_city_as_of_terminal(spark: SparkSession, folder: str, day=None, report_ts=None,
                              seq: Sequencing | None = None) -> DataFrame:
    """City rule using only the terminal version valid at each transaction's time."""
    src, d = _setup(spark, folder, day)
    history = history_for(src, up_to=d)
    tx = (day_transactions(src, d).filter(F.col("card_num").isNotNull())
          .select("trans_id", "trans_date", "card_num", "terminal"))
    rows = _with_version_as_of(tx, history).select(
        "trans_id", "trans_date", "card_num", "terminal_city")
    per_card = rules.city_fraud_cards(rules.city_hops(rows, seq=seq))
    return rules.to_report(rules.with_owner(per_card, owners_of(src)), EVENT_CITY, resolve_report_ts(d, report_ts))


# --------------------------------------------------------------------------- the day's report

def report_rows(d: dt.date, report_ts: dt.datetime, history: DataFrame, owners: DataFrame,
                tx: DataFrame, blacklist: DataFrame) -> DataFrame:
    """The four rules' rows for one batch, no dedup within or across rules.

    The events of all rules meet the cards' owners in one join.
    """
    timed = [rules.city_hits(tx, history), rules.guessing_hits(tx)]
    return rules.report_events(rules.first_uses(tx), timed, owners, d, report_ts, blacklist)


def fraud_report_day(spark: SparkSession, folder: str, day=None, report_ts=None) -> DataFrame:
    """The four rules' hits for one batch day, as report rows."""
    src, d = _setup(spark, folder, day)
    return report_rows(d, resolve_report_ts(d, report_ts), history_for(src, up_to=d), owners_of(src),
                       day_transactions(src, d), day_blacklist(src, d))
