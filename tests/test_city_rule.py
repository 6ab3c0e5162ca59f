"""Cards that change city within an hour, on made-up rows with the expected hits written out."""

import datetime as dt

from fraudmart.operators import rules

TERMINALS = [("T1", "Omsk"), ("T2", "Perm"), ("T3", None), ("T4", "Omsk"), ("T4", "Tver")]


def at(hour: int, minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2023, 5, 1, hour, minute, second)


def hops(spark, rows):
    tx = spark.createDataFrame(rows, "trans_id string, trans_date timestamp_ntz, card_num string, terminal string")
    history = spark.createDataFrame(TERMINALS, "terminal_id string, terminal_city string")
    return rules.city_hops(rules.with_cities(tx, history))


def test_city_change_counts_only_under_an_hour(spark):
    found = hops(spark, [
        ("1", at(10, 0), "A", "T1"), ("2", at(10, 59, 59), "A", "T2"),  # one second under the hour
        ("3", at(11, 59, 59), "A", "T1"),                               # exactly an hour
        ("4", at(12, 0), "A", "T3"), ("5", at(12, 1), "A", "T2"),       # the row between has no city
        ("6", at(10, 0), "B", "T1"), ("7", at(10, 5), "B", "T1"),       # stays in the city
        ("8", at(10, 6), "C", "T2"),                                    # another card
        ("9", at(9, 0), "D", "T4"),                                     # a terminal that moved has both cities
    ])
    rows = sorted((r.card_num, r.trans_id, r.prev_city, r.terminal_city, int(r.gap_seconds)) for r in found.collect())
    assert rows == [("A", "2", "Omsk", "Perm", 3599), ("D", "9", "Omsk", "Tver", 0)]


def test_each_card_is_reported_at_its_first_change(spark):
    found = hops(spark, [("1", at(10, 0), "A", "T1"), ("2", at(10, 10), "A", "T2"), ("3", at(10, 20), "A", "T1")])
    assert [tuple(r) for r in rules.city_fraud_cards(found).collect()] == [("A", at(10, 10))]
