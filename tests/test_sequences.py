"""The skew split of per-card sequences gives exactly the unsplit window's results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudmart.operators import sequences
from fraudmart.operators.sequences import Sequencing, find_hot_keys, with_lags, \
    with_running_counts
from fraudmart.plans import activity, rules
from fraudmart.plans.common import day_transactions, inputs, resolve_day
from tests.compare import normalized

ORDER = ("trans_date", "trans_id")


def _day(spark, folder):
    src = inputs(spark, folder)
    return day_transactions(src, resolve_day(src, None)).select(
        "trans_id", "trans_date", "card_num", "oper_result")


def test_hot_keys_are_the_busiest(spark, sf001):
    tx = _day(spark, sf001)
    seq = Sequencing(key="card_num", order=ORDER, time_col="trans_date", hot_rows=100)
    hot = find_hot_keys(tx, seq)
    assert hot, "the busy corporate card should pass 100 rows a day"
    counts = {r.card_num: r["count"] for r in tx.groupBy("card_num").count().collect()}
    assert all(counts[k] >= 100 for k in hot)


def test_split_lags_equal_plain_window(spark, sf001):
    tx = _day(spark, sf001)
    lags = {"r1": ("oper_result", 1), "r3": ("oper_result", 3), "t3": ("trans_date", 3)}
    split = Sequencing(key="card_num", order=ORDER, time_col="trans_date", hot_rows=30,
                       chunk_seconds=600)
    got = with_lags(tx, split, lags).select("trans_id", "card_num", "r1", "r3", "t3")
    w = Window.partitionBy("card_num").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    want = tx.select("trans_id", "card_num", F.lag("oper_result", 1).over(w).alias("r1"),
                     F.lag("oper_result", 3).over(w).alias("r3"),
                     F.lag("trans_date", 3).over(w).alias("t3"))
    # duplicated feed rows tie on every sort key; compare multisets
    assert normalized(got.collect()) == normalized(want.collect())


def test_split_running_counts_equal_plain_window(spark, sf001):
    tx = _day(spark, sf001).dropDuplicates(["card_num", "trans_date", "trans_id"])
    split = Sequencing(key="card_num", order=ORDER, time_col="trans_date", hot_rows=30,
                       chunk_seconds=300)
    rej = F.col("oper_result") == "REJECT"
    got = with_running_counts(tx, split, {"pos": F.lit(True), "rej": rej}).select(
        "trans_id", "card_num", "pos", "rej")
    w = (Window.partitionBy("card_num").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    want = tx.select("trans_id", "card_num", F.count(F.lit(1)).over(w).alias("pos"),
                     F.sum(F.when(rej, 1).otherwise(0)).over(w).cast("long").alias("rej"))
    assert normalized(got.collect()) == normalized(want.collect())


def test_rules_do_not_depend_on_the_split(spark, sf001):
    split_g = rules.rules.guess_sequencing(hot_rows=25, chunk_seconds=120)
    split_c = rules.rules.city_sequencing(hot_rows=25, chunk_seconds=120)
    assert normalized(rules.fraud_amount_guessing(spark, sf001, seq=split_g).collect()) == \
        normalized(rules.fraud_amount_guessing(spark, sf001).collect())
    assert normalized(rules.fraud_city(spark, sf001, seq=split_c).collect()) == \
        normalized(rules.fraud_city(spark, sf001).collect())
    assert normalized(rules.reject_streaks(spark, sf001, seq=split_g).collect()) == \
        normalized(rules.reject_streaks(spark, sf001).collect())


def test_sessions_do_not_depend_on_the_split(spark, sf0001):
    split = Sequencing(key="card_num", order=("trans_date",), time_col="trans_date",
                       hot_rows=20, chunk_seconds=900)
    assert normalized(activity.card_sessions(spark, sf0001, seq=split).collect()) == \
        normalized(activity.card_sessions(spark, sf0001).collect())


def test_busy_card_needs_no_further_scan_of_the_input(spark, sf0001):
    """Two passes read the feed: the search for busy cards and the written copy."""
    split = Sequencing(key="card_num", order=("trans_date",), time_col="trans_date", hot_rows=20, chunk_seconds=900)
    sessions = activity.card_sessions(spark, sf0001, seq=split)
    assert sessions.inputFiles() and not any("transaction_feed" in f for f in sessions.inputFiles())


def test_lags_within_a_time_equal_plain_window(spark):
    """Rows at the edges of cells, of one second, and without a time."""
    times = ["NULL", "NULL", *(f"timestamp_ntz'2023-05-01 {s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}'"
                               for s in (0, 5, 59, 60, 61, 119, 120, 121, 359, 360, 360, 361, 419, 420, 3599, 3600, 3601))]
    tx = spark.sql("SELECT * FROM VALUES " + ", ".join(f"('{c}', {t}, '{i:02d}')" for c in "ab" for i, t in enumerate(times))
                   + " AS t(card_num, trans_date, trans_id)")
    lags = {"id2": ("trans_id", 2), "t2": ("trans_date", 2)}
    seq = Sequencing(key="card_num", order=ORDER, time_col="trans_date")
    near = (F.col("t2") + F.expr("INTERVAL 60 SECONDS")) > F.col("trans_date")
    got, want = with_lags(tx, seq, lags, within=60), with_lags(tx, seq, lags)
    assert got.count() == tx.count()
    assert normalized(got.filter(near).collect()) == normalized(want.filter(near).collect()) != []


def test_timed_rules_and_sessions_need_no_search_for_busy_cards(spark, sf0001, monkeypatch):
    def search(*_):
        raise AssertionError("another pass over the transactions")

    monkeypatch.setattr(sequences, "find_hot_keys", search)
    for job in (rules.fraud_amount_guessing, rules.fraud_city, activity.card_sessions):
        job(spark, sf0001).collect()


def test_rows_long_before_the_batch_are_left_out(spark, sf0001):
    src = inputs(spark, sf0001)
    day = resolve_day(src, None)
    first = day_transactions(src, day).agg(F.min("trans_date")).first()[0]
    assert rules._up_to_batch(src, day, 1200).agg(F.min("trans_date")).first()[0] > first - dt.timedelta(seconds=1201)
