"""The four fraud rules and the lookups they are made of.

Every function takes DataFrames (dimensions as produced by
:mod:`fraudmart.operators.conform`, transactions of one batch) and returns a
lazy DataFrame.  Report rows have the columns ``event_dt, passport, fio,
phone, event_type, report_dt``.

Notes on the semantics kept on purpose:

* Expiry compares validity with the batch date, not the transaction time;
  a passport or contract is still good on its last day; NULL never expires.
* The passport rule drops invalid clients whose passport has no end date,
  even when blacklisted (``include_undated`` keeps them).
* "Earliest per passport" keeps every row tied at the earliest time, and
  repeated feed rows stay repeated.
* The city rule pairs a transaction with every version of its terminal,
  whatever the version's validity, and compares each row only with the row
  just before it on the same card.
* Amount guessing reads results and times only, never amounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.functions import expired, full_name, ntz, seconds_between
from fraudmart.operators.sequences import Sequencing, with_lags
from fraudmart.schemas import EVENT_ACCOUNT, EVENT_CITY, EVENT_PASSPORT, EVENT_SUM, RESULT_REJECT, RESULT_SUCCESS

CITY_WINDOW_SECONDS = 3600
GUESS_WINDOW_SECONDS = 1200
GUESS_REJECTS = 3


def blacklisted_passports(blacklist: DataFrame) -> DataFrame:
    """Distinct passport texts of blacklist rows (column ``passport_num``)."""
    return blacklist.select("passport_num").filter(F.col("passport_num").isNotNull()).distinct()


def invalid_clients(clients: DataFrame, blacklist: DataFrame, day: dt.date) -> DataFrame:
    """Clients whose passport expired before ``day`` or is on that day's blacklist.

    Columns: client_id, passport_num, passport_valid_to, expired, blacklisted,
    dated, fio, phone.  Clients without a passport end date are included; the
    passport rule filters them.
    """
    listed = blacklisted_passports(blacklist).withColumn("_listed", F.lit(True))
    c = clients.join(listed, "passport_num", "left")
    return (c.select(
        "client_id", "passport_num", "passport_valid_to",
        expired("passport_valid_to", day).alias("expired"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("blacklisted"),
        F.col("passport_valid_to").isNotNull().alias("dated"),
        full_name().alias("fio"), "phone")
        .filter(F.col("expired") | F.col("blacklisted")))


def expired_accounts(accounts: DataFrame, day: dt.date) -> DataFrame:
    """Accounts whose contract ended strictly before ``day``."""
    return (accounts.filter(expired("valid_to", day))
            .select("account_num", "valid_to", "client"))


def cards_of_clients(flagged: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards of the accounts owned by ``flagged`` clients (inner joins, exact text)."""
    owned = accounts.select("account_num", "client").join(
        flagged, F.col("client") == F.col("client_id"))
    return cards.select("card_num", "account_num").join(owned, "account_num")


def card_owners(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Each card with its account and the account's client; a missing link leaves NULLs.

    Columns: card_num, account_num, contract_end, client_id (only when the client
    exists), passport_num, passport_valid_to, fio, phone.  Dimension keys are
    unique, so there is one row per card.
    """
    cl = clients.select("client_id", "passport_num", "passport_valid_to", full_name().alias("fio"), "phone")
    acc = accounts.select("account_num", F.col("valid_to").alias("contract_end"), "client")
    return (cards.select("card_num", "account_num").join(acc, "account_num", "left")
            .join(cl, F.col("client") == F.col("client_id"), "left")
            .select("card_num", "account_num", "contract_end", "client_id", "passport_num", "passport_valid_to",
                    "fio", "phone"))


def with_owner(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Rows with the owner of their card (see :func:`card_owners`); an unknown card leaves NULLs."""
    return rows.join(owners, "card_num", "left")


def to_report(df: DataFrame, event_type: str | Column, report_ts: dt.datetime) -> DataFrame:
    """Shape hits with their owners into the six report columns with a rule tag and the report time."""
    tag = F.lit(event_type) if isinstance(event_type, str) else event_type
    return df.select(F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"),
                     "fio", "phone", tag.alias("event_type"), ntz(report_ts).alias("report_dt"))


# --------------------------------------------------------------------------- passport

def invalid_owner_transactions(tx: DataFrame, clients: DataFrame, accounts: DataFrame,
                               cards: DataFrame, blacklist: DataFrame, day: dt.date,
                               include_undated: bool = False) -> DataFrame:
    """Every transaction on cards of clients with an invalid passport.

    Columns: trans_id, trans_date, card_num, passport, fio, phone, oper_result.
    """
    flagged = invalid_clients(clients, blacklist, day)
    if not include_undated:
        flagged = flagged.filter("dated")
    flagged = flagged.select("client_id", "passport_num", "fio", "phone")
    flagged_cards = cards_of_clients(flagged, accounts, cards).select(
        "card_num", "passport_num", "fio", "phone")
    return (tx.select("trans_id", "trans_date", "card_num", "oper_result")
            .join(flagged_cards, "card_num")
            .select("trans_id", "trans_date", "card_num",
                    F.col("passport_num").alias("passport"), "fio", "phone", "oper_result"))


# --------------------------------------------------------------------------- events and their report

def first_uses(tx: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per card (and ``by``), the earliest time in ``tx`` and the number of its ``rows`` then.

    A passport's earliest transaction is one of these, so the rules on owners
    need one row per card instead of all transactions.
    """
    per_time = (tx.filter(F.col("card_num").isNotNull() & F.col("trans_date").isNotNull())
                .groupBy(*by, "card_num", "trans_date").agg(F.count(F.lit(1)).alias("rows")))
    first = per_time.groupBy(*by, "card_num").agg(F.min(F.struct("trans_date", "rows")).alias("first"))
    return first.select(*by, "card_num", "first.trans_date", "first.rows")


def reported_events(uses: DataFrame, timed: list[DataFrame], owners: DataFrame, day: dt.date | Column,
                    blacklist: DataFrame | None = None, include_undated: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """The events on cards that a batch reports, with their owners, in one join with all of them.

    ``uses`` are the cards' first uses.  They are reported as ``passport`` if
    the owner's passport is invalid and as ``account`` if the contract has
    ended, each at the earliest time of any card of the passport, with ties and
    repeats; owners without a passport give no row.  ``timed`` are hits of
    other rules (``card_num``, ``trans_date``, ``event_type``), reported one by one,
    also without an owner.  Several batches are told apart by the columns ``by``,
    which ``uses``, ``timed`` and ``blacklist`` then have, and ``day`` is a column.
    """
    events = uses.withColumn("event_type", F.lit(None).cast("string"))
    for hits in timed:
        events = events.unionByName(hits.select(*by, "card_num", "trans_date", F.lit(1).cast("long").alias("rows"), "event_type"))
    owned = with_owner(events, owners)
    listed = F.lit(False)
    if blacklist is not None:
        passports = blacklist.select(*by, "passport_num").distinct().withColumn("_listed", F.lit(True))
        owned = owned.join(passports, [*by, "passport_num"], "left")
        listed = F.col("_listed").isNotNull()
    if not include_undated:
        listed = listed & F.col("passport_valid_to").isNotNull()
    on_owner = F.array_compact(F.array(F.when(expired("passport_valid_to", day) | listed, EVENT_PASSPORT),
                                       F.when(expired("contract_end", day), EVENT_ACCOUNT)))
    by_owner = F.col("event_type").isNull()
    tagged = (owned.filter(~by_owner | F.col("passport_num").isNotNull())
              .withColumn("_hit", F.when(~by_owner, F.struct("card_num", "trans_date")))
              .withColumn("event_type", F.explode(F.when(by_owner, on_owner).otherwise(F.array("event_type")))))
    # A group holds the cards of one passport, or a single hit of the other rules.
    first = F.min("trans_date").over(Window.partitionBy(*by, "event_type", "passport_num", "_hit"))
    return tagged.withColumn("_first", first).filter(F.col("_hit").isNotNull() | (F.col("trans_date") == F.col("_first")))


def report_events(uses: DataFrame, timed: list[DataFrame], owners: DataFrame, day: dt.date, report_ts: dt.datetime,
                  blacklist: DataFrame | None = None, include_undated: bool = False) -> DataFrame:
    """Report rows of one batch's :func:`reported_events`, one per transaction or hit."""
    kept = reported_events(uses, timed, owners, day, blacklist, include_undated)
    copies = kept.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    return to_report(copies, F.col("event_type"), report_ts)


def passport_fraud(tx: DataFrame, owners: DataFrame, blacklist: DataFrame, day: dt.date, report_ts: dt.datetime,
                   include_undated: bool = False) -> DataFrame:
    """Earliest transaction(s) of the day per invalid passport; tag ``passport``."""
    return (report_events(first_uses(tx), [], owners, day, report_ts, blacklist, include_undated)
            .filter(F.col("event_type") == EVENT_PASSPORT))


# --------------------------------------------------------------------------- account

def account_fraud(tx: DataFrame, owners: DataFrame, day: dt.date, report_ts: dt.datetime) -> DataFrame:
    """Earliest transaction(s) of the day per passport on expired accounts; tag ``account``.

    Accounts without a known client, or whose client has no passport, give
    no row (the passport is the grouping key).
    """
    return report_events(first_uses(tx), [], owners, day, report_ts).filter(F.col("event_type") == EVENT_ACCOUNT)


def expired_account_activity(tx: DataFrame, accounts: DataFrame, cards: DataFrame,
                             day: dt.date) -> DataFrame:
    """Per expired account with activity on ``day``: counts, successes, cards used, first time."""
    exp = expired_accounts(accounts, day)
    rows = (tx.select("card_num", "trans_date", "oper_result")
            .join(cards.select("card_num", "account_num"), "card_num")
            .join(exp, "account_num"))
    return (rows.groupBy("account_num", "valid_to", "client")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count(F.when(F.col("oper_result") == RESULT_SUCCESS, 1)).alias("successes"),
                 F.count_distinct("card_num").alias("cards_used"),
                 F.min("trans_date").alias("first_time")))


# --------------------------------------------------------------------------- city

def terminal_cities(history: DataFrame) -> DataFrame:
    """Distinct ``(terminal_id, terminal_city)`` pairs over all versions.

    Versions repeating a pair add only rows equal in every sort key to a row
    already present, which never changes a comparison with the previous row.
    """
    return history.select("terminal_id", "terminal_city").distinct()


def with_cities(tx: DataFrame, history: DataFrame, distinct_pairs: bool = True) -> DataFrame:
    """Each transaction once per version of its terminal, with that version's city.

    An unknown or NULL terminal gives one row with NULL ``terminal_city``.
    """
    pairs = terminal_cities(history) if distinct_pairs else history.select(
        "terminal_id", "terminal_city")
    return (tx.join(pairs, tx["terminal"] == pairs["terminal_id"], "left")
            .drop("terminal_id"))


def city_sequencing(**kw) -> Sequencing:
    return Sequencing(key="card_num", order=("trans_date", "trans_id", "terminal_city"),
                      time_col="trans_date", **kw)


def city_hops(rows: DataFrame, window_seconds: int = CITY_WINDOW_SECONDS,
              seq: Sequencing | None = None) -> DataFrame:
    """Rows whose city differs from the previous row's on the card, under the window.

    ``rows`` are transactions with ``terminal_city`` (see :func:`with_cities`)
    and non-NULL ``card_num``.  Adds prev_trans_id, prev_trans_date, prev_city, gap_seconds.
    """
    seq = seq or city_sequencing()
    lagged = with_lags(rows, seq, {"prev_city": ("terminal_city", 1), "prev_trans_id": ("trans_id", 1),
                                   "prev_trans_date": ("trans_date", 1)}, within=window_seconds)
    gap = seconds_between("prev_trans_date", "trans_date")
    return (lagged.withColumn("gap_seconds", gap)
            .filter(F.col("prev_city").isNotNull() & F.col("terminal_city").isNotNull()
                    & (F.col("prev_city") != F.col("terminal_city"))
                    & F.col("gap_seconds").isNotNull()
                    & (F.col("gap_seconds") < window_seconds)))


def city_fraud_cards(hops: DataFrame) -> DataFrame:
    """One row per card with its earliest matching time (``trans_date``)."""
    return hops.groupBy("card_num").agg(F.min("trans_date").alias("trans_date"))


def city_hits(tx: DataFrame, history: DataFrame, seq: Sequencing | None = None) -> DataFrame:
    """First city change under an hour per card in ``tx``."""
    rows = with_cities(tx.filter(F.col("card_num").isNotNull())
                       .select("trans_id", "trans_date", "card_num", "terminal"), history)
    return city_fraud_cards(city_hops(rows, seq=seq)).withColumn("event_type", F.lit(EVENT_CITY))


def city_fraud(tx: DataFrame, history: DataFrame, owners: DataFrame, report_ts: dt.datetime,
               seq: Sequencing | None = None) -> DataFrame:
    """First city change under an hour per card in ``tx``; tag ``city``."""
    return to_report(with_owner(city_hits(tx, history, seq), owners), EVENT_CITY, report_ts)


# --------------------------------------------------------------------------- amount guessing

def guess_sequencing(**kw) -> Sequencing:
    return Sequencing(key="card_num", order=("trans_date", "trans_id"),
                      time_col="trans_date", **kw)


def guessing_matches(tx: DataFrame, window_seconds: int = GUESS_WINDOW_SECONDS,
                     seq: Sequencing | None = None, more: dict[str, tuple[str, int]] | None = None) -> DataFrame:
    """Successes right after three rejections on the card, the third back under the window.

    ``more`` names further values of those rejections to return, as :func:`with_lags` takes them.
    """
    seq = seq or guess_sequencing()
    lags = {f"_r{i}": ("oper_result", i) for i in range(1, GUESS_REJECTS + 1)}
    lags["_t_back"] = ("trans_date", GUESS_REJECTS)
    lagged = with_lags(tx, seq, lags | (more or {}), within=window_seconds)
    cond = F.col("oper_result") == RESULT_SUCCESS
    for i in range(1, GUESS_REJECTS + 1):
        cond = cond & (F.col(f"_r{i}") == RESULT_REJECT)
    gap = seconds_between("_t_back", "trans_date")
    cond = cond & gap.isNotNull() & (gap < window_seconds)
    return lagged.filter(F.coalesce(cond, F.lit(False))).drop(*lags)


def guessing_hits(tx: DataFrame, seq: Sequencing | None = None, only_batch: dt.date | None = None) -> DataFrame:
    """Every success that follows three straight rejections in under 20 minutes.

    With ``only_batch`` the sequence may start in earlier batches but only
    matches of that batch are reported.
    """
    rows = tx.select("trans_id", "trans_date", "card_num", "oper_result", "batch_date")
    hits = guessing_matches(rows, seq=seq)
    if only_batch is not None:
        hits = hits.filter(F.col("batch_date") == F.lit(only_batch))
    return hits.withColumn("event_type", F.lit(EVENT_SUM))


def guessing_fraud(tx: DataFrame, owners: DataFrame, report_ts: dt.datetime, seq: Sequencing | None = None,
                   only_batch: dt.date | None = None) -> DataFrame:
    """The report rows of :func:`guessing_hits`; tag ``sum``."""
    return to_report(with_owner(guessing_hits(tx, seq, only_batch), owners), EVENT_SUM, report_ts)
