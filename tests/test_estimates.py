"""Estimates against exact counts."""

import datetime

from pyspark.sql import functions as F

from fraudmart.functions import batch_date_of
from fraudmart.plans.activity import approx_distinct_cards_per_terminal


def test_distinct_cards_per_terminal_stay_within_their_error(spark, sf001):
    exact = (spark.read.parquet(f"{sf001}/transaction_feed.parquet")
             .where("terminal IS NOT NULL AND card_num IS NOT NULL")
             .groupBy(batch_date_of("file_name").alias("batch_date"), "terminal")
             .agg(F.countDistinct("card_num").alias("cards")))
    off = F.abs(F.col("cards_est") - F.col("cards")) / F.col("cards")
    both = exact.join(approx_distinct_cards_per_terminal(spark, sf001), ["batch_date", "terminal"], "full")
    rows, found, worst, far = both.agg(F.count("*"), F.count(off), F.max(off), F.avg((off > 0.05).cast("int"))).head()
    assert rows == found > 0
    assert worst <= 0.15
    assert far <= 0.05


def test_distinct_cards_of_busy_and_quiet_terminals(spark, scratch):
    # Made-up cards: one terminal sees 50,000 of them twice, one sees a single card, one only rows without a card.
    busy = spark.range(100_000).select(F.lit("busy").alias("terminal"), (F.col("id") % 50_000).cast("string").alias("card_num"))
    quiet = spark.createDataFrame([("quiet", "1"), ("quiet", "1"), ("quiet", None), ("none", None), (None, "1")], "terminal string, card_num string")
    busy.unionByName(quiet).withColumn("file_name", F.lit("transactions_01052023.txt")).write.parquet(f"{scratch}/transaction_feed.parquet")
    found = {(r.batch_date, r.terminal): r.cards_est for r in approx_distinct_cards_per_terminal(spark, scratch).collect()}
    day = datetime.date(2023, 5, 1)
    assert set(found) == {(day, "busy"), (day, "quiet")}
    assert found[day, "quiet"] == 1
    assert abs(found[day, "busy"] - 50_000) < 2_500
