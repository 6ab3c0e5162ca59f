"""Jobs on a made-up bank of one card, two terminals and two days, with every expected row written out."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from fraudmart.operators import scd2
from fraudmart.operators import rules as owner_rules
from fraudmart.plans import rules, terminals
from fraudmart.plans.common import inputs, latest_complete_date
from fraudmart.schemas import CARD_OWNERS, OPEN_END, TERMINAL_HISTORY

NIGHT = dt.datetime(2023, 5, 2)
TABLES = {
    "client_extract": ("client_id string, last_name string, first_name string, patronymic string, date_of_birth date, passport_num string, "
                       "passport_valid_to date, phone string, create_dt date, update_dt date",
                       [("c", "Doe", "Jo", "K", None, "1111 222222", None, "+7", dt.date(1900, 1, 1), None)]),
    "account_extract": ("account string, valid_to date, client string, create_dt date, update_dt date",
                        [("a", dt.date(2030, 1, 1), "c", dt.date(1900, 1, 1), None)]),
    "card_extract": ("card_num string, account string, create_dt date, update_dt date", [("card", "a", dt.date(1900, 1, 1), None)]),
    "blacklist_feed": ("passport string, date date, file_name string",
                       [("0", dt.date(2023, 5, 1), f"passport_blacklist_0{d}052023.xlsx") for d in (1, 2)]),
    "terminal_feed": ("terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_name string", [
        ("A", "ATM", "Omsk", "x", "terminals_01052023.xlsx"), ("P", "POS", "Perm", "y", "terminals_01052023.xlsx"),
        ("A", "ATM", "Tver", "x", "terminals_02052023.xlsx"), ("P", "POS", "Perm", "y", "terminals_02052023.xlsx")]),
    "transaction_feed": ("transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, "
                         "terminal string, file_name string",
                         [("1", "2023-05-01 12:00:00", "5", "card", "PAYMENT", "SUCCESS", "P", "transactions_01052023.txt"),
                          ("2", "2023-05-01 23:50:00", "5", "card", "PAYMENT", "SUCCESS", "A", "transactions_02052023.txt"),
                          ("3", "2023-05-02 00:10:00", "5", "card", "PAYMENT", "SUCCESS", "A", "transactions_02052023.txt"),
                          ("4", "2023-05-02 00:30:00", "5", "card", "PAYMENT", "SUCCESS", "P", "transactions_02052023.txt"),
                          ("5", "2023-05-02 09:00:00", "5", "card", "PAYMENT", "SUCCESS", "gone", "transactions_02052023.txt")]),
}


@pytest.fixture()
def bank(spark, scratch) -> str:
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_terminal_versions_of_transactions(spark, bank):
    looked_up = rules.terminal_city_lookup(spark, bank).collect()
    assert sorted((r.trans_id, r.terminal_city or "") for r in looked_up) == [
        ("2", "Omsk"), ("2", "Tver"), ("3", "Omsk"), ("3", "Tver"), ("4", "Perm"), ("5", "")]
    as_of = rules.transaction_terminal_as_of(spark, bank).collect()
    assert sorted((r.trans_id, r.terminal_city or "") for r in as_of) == [("2", "Omsk"), ("3", "Tver"), ("4", "Perm"), ("5", "")]
    assert [tuple(r) for r in rules.multi_city_cards(spark, bank).collect()] == [("card", 3)]


def test_city_rule_by_the_version_of_the_time(spark, bank):
    found = [(r.event_dt, r.passport, r.event_type) for r in rules.fraud_city_as_of_terminal(spark, bank).collect()]
    assert found == [(dt.datetime(2023, 5, 2, 0, 10), "1111 222222", "city")]


def test_dates_of_partitioned_feeds_come_from_the_listing(spark, bank):
    src = inputs(spark, bank)
    for name in ("transaction_feed", "blacklist_feed", "terminal_feed"):
        src.table(name).write.partitionBy("file_name").parquet(f"{bank}/kept/{name}.parquet")
    kept = inputs(spark, f"{bank}/kept")
    assert sorted(kept.file_names().collect()) == sorted(src.file_names().collect()) and not kept.file_names().inputFiles()
    assert latest_complete_date(kept) == NIGHT.date() and kept.feed_of_day("transactions", NIGHT.date()).count() == 4


def test_change_log(spark, bank):
    assert [tuple(r) for r in terminals.terminal_change_log(spark, bank).collect()] == [("A", NIGHT, False, False, True, False, "Omsk", "Tver")]


@pytest.mark.parametrize("rule, versions", [
    ("several_open", [(1, 30, 0), (5, 30, 0)]), ("overlap", [(1, 6, 0), (5, 9, 0)]), ("inverted", [(5, 2, 0)]), ("open_deleted", [(1, 30, 1)])])
def test_broken_history(spark, rule, versions):
    day = lambda d: OPEN_END if d == 30 else dt.datetime(2023, 5, d)
    rows = [(i, "A", "ATM", "Omsk", "x", day(a), day(b), gone) for i, (a, b, gone) in enumerate(versions)]
    sound = (9, "B", "ATM", "Omsk", "x", day(1), day(30), 0)
    found = {tuple(r) for r in scd2.invariant_violations(spark.createDataFrame([*rows, sound], TERMINAL_HISTORY)).collect()}
    assert ("A", rule) in found and not any(key == "B" for key, _ in found)


def test_report_rows_of_owners(spark):
    """Two people share a passport; the earliest use of any of their cards counts, with its repeats."""
    day, at = dt.date(2023, 5, 2), lambda h: dt.datetime(2023, 5, 2, h)
    owners = spark.createDataFrame([
        ("c1", "a1", dt.date(2023, 5, 1), "k1", "P", dt.date(2023, 5, 1), "Jo", "1"),
        ("c2", "a2", dt.date(2023, 5, 2), "k2", "P", None, "Al", "2"),       # contract still good on its last day
        ("c3", "a3", None, "k3", "Q", dt.date(2030, 1, 1), None, None),      # on the blacklist
        ("c4", "a4", dt.date(2023, 5, 1), None, None, None, None, None)],    # no known client
        CARD_OWNERS)
    tx = spark.createDataFrame([("c1", at(9)), ("c1", at(9)), ("c1", at(10)), ("c2", at(8)), ("c3", at(7)), ("c4", at(6)), (None, at(1)), ("c3", None)],
                               "card_num string, trans_date timestamp_ntz")
    hits = spark.createDataFrame([("c4", at(6), "sum"), ("c4", at(6), "sum"), ("c9", at(5), "city")], "card_num string, trans_date timestamp_ntz, event_type string")
    blacklist = spark.createDataFrame([("Q",), ("Q",), ("P",)], "passport_num string")
    found = owner_rules.report_events(owner_rules.first_uses(tx), [hits], owners, day, NIGHT, blacklist)
    jo = (at(9), "P", "Jo", "1")
    assert Counter((r.event_type, r.event_dt, r.passport, r.fio, r.phone) for r in found.collect()) == Counter({
        ("account", *jo): 2, ("passport", *jo): 2, ("passport", at(7), "Q", None, None): 1,
        ("sum", at(6), None, None, None): 2, ("city", at(5), None, None, None): 1})
    undated = owner_rules.passport_fraud(tx, owners, blacklist, day, NIGHT, include_undated=True)
    assert sorted((r.passport, r.fio or "") for r in undated.collect()) == [("P", "Al"), ("Q", "")]


def test_the_day_meets_the_owners_once(spark, bank):
    plan = rules.fraud_report_day(spark, bank)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "passport_valid_to" in line for line in plan.splitlines()) == 1
