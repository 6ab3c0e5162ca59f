"""Activity summaries, approximate statistics, sessions, identity groups and a spend model.

Counts and sums are partial aggregations (combined map-side), so a busy card
or terminal costs no more than any other key.  Approximate statistics use
Spark's HyperLogLog++ and Greenwald-Khanna sketches, whose state per group is
fixed in size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudmart.functions import batch_date_of, epoch_seconds, seconds_between
from fraudmart.operators import conform
from fraudmart.operators.components import connected_components
from fraudmart.operators.sequences import (Sequencing, resolve_hot_keys, with_lags,
                                           with_running_counts)
from fraudmart.plans.common import inputs, resolve_day
from fraudmart.schemas import RESULT_REJECT, RESULT_SUCCESS

AMOUNT_TOTAL = "decimal(20,2)"


def _all_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row, typed, with the batch date of its file."""
    return conform.transactions_fact(inputs(spark, folder).transaction_feed)


def _amount_total(col: str = "amt"):
    return F.sum(col).cast(AMOUNT_TOTAL)


def card_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch file and card: rows by result, amount total, distinct terminals."""
    tx = _all_transactions(spark, folder).filter(F.col("card_num").isNotNull())
    return (tx.groupBy("batch_date", "card_num")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count(F.when(F.col("oper_result") == RESULT_SUCCESS, 1)).alias("successes"),
                 F.count(F.when(F.col("oper_result") == RESULT_REJECT, 1)).alias("rejects"),
                 _amount_total().alias("amount_total"),
                 F.count_distinct("terminal").alias("terminals")))


def terminal_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch file and terminal: rows, distinct cards, rejections, amount total."""
    tx = _all_transactions(spark, folder).filter(F.col("terminal").isNotNull())
    return (tx.groupBy("batch_date", "terminal")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count_distinct("card_num").alias("cards"),
                 F.count(F.when(F.col("oper_result") == RESULT_REJECT, 1)).alias("rejects"),
                 _amount_total().alias("amount_total")))


def city_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch date and city (from that day's terminal snapshot): rows, cards, amount."""
    src = inputs(spark, folder)
    tx = conform.transactions_fact(src.transaction_feed).select(
        "batch_date", "card_num", "amt", "terminal")
    snap = src.terminal_feed.select(batch_date_of("file_name").alias("_snap_date"),
                                    F.col("terminal_id").alias("_tid"), "terminal_city")
    rows = tx.join(snap, (F.col("batch_date") == F.col("_snap_date"))
                   & (F.col("terminal") == F.col("_tid")), "left")
    return (rows.groupBy("batch_date", F.col("terminal_city").alias("city"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count_distinct("card_num").alias("cards"),
                 _amount_total().alias("amount_total")))


def busiest_cards(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The cards with the most rows over all files, their share and rank."""
    tx = inputs(spark, folder).transaction_feed.filter(F.col("card_num").isNotNull())
    counts = tx.groupBy("card_num").agg(F.count(F.lit(1)).alias("tx_count"))
    total = tx.count()
    ranked = counts.orderBy(F.col("tx_count").desc(), F.col("card_num").asc()).limit(top)
    # at most `top` rows reach this unpartitioned window
    w = Window.orderBy(F.col("tx_count").desc(), F.col("card_num").asc())
    return ranked.select("card_num", "tx_count",
                         (F.col("tx_count") / F.lit(float(total) if total else None))
                         .cast("double").alias("share"),
                         F.row_number().over(w).alias("rank_no"))


def approx_distinct_cards_per_terminal(spark: SparkSession, folder: str,
                                       log2_registers: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct cards per terminal and batch day.

    The sketch of a quiet terminal lists its cards' hashes, so small counts are
    practically exact; busy ones have a standard error below 2 % with 2^12 registers.
    """
    tx = (inputs(spark, folder).transaction_feed
          .filter(F.col("terminal").isNotNull() & F.col("card_num").isNotNull())
          .select(batch_date_of("file_name").alias("batch_date"), "terminal", "card_num"))
    return (tx.groupBy("batch_date", "terminal")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_num", log2_registers)).cast("double").alias("cards_est")))


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000
                            ) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per batch day and type."""
    tx = _all_transactions(spark, folder).filter(F.col("amt").isNotNull())
    q = F.percentile_approx(F.col("amt").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (tx.groupBy("batch_date", "oper_type").agg(q.alias("q"))
            .select("batch_date", "oper_type", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def card_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800,
                  seq: Sequencing | None = None) -> DataFrame:
    """Each card's activity split into sessions at quiet gaps of at least ``gap_seconds``.

    Rows in the same slot of ``gap_seconds`` always share a session, so they are
    summed up first; a session starts where the card's previous slot ended
    ``gap_seconds`` or more before, and a running count of starts numbers the
    sessions.  A card has at most one row per slot then, so only short gaps, or
    ``seq``, call for a search for busy cards.
    """
    tx = _all_transactions(spark, folder).filter(
        F.col("card_num").isNotNull() & F.col("trans_date").isNotNull())
    slot = F.floor(epoch_seconds("trans_date") / F.lit(max(gap_seconds, 1)))
    per_slot = tx.groupBy("card_num", slot.alias("_slot")).agg(
        F.min("trans_date").alias("trans_date"), F.max("trans_date").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("oper_result") == RESULT_REJECT, 1)).alias("_rej")).drop("_slot")
    seq = seq or Sequencing(key="card_num", order=("trans_date",), time_col="trans_date",
                            hot_keys=() if gap_seconds >= 60 else None)
    seq = resolve_hot_keys(tx, seq)
    lagged = with_lags(per_slot, seq, {"_prev": ("_last", 1)})
    starts = lagged.withColumn(
        "_start", F.col("_prev").isNull()
        | (seconds_between("_prev", "trans_date") >= gap_seconds))
    numbered = with_running_counts(starts, seq, {"_session": F.col("_start")})
    return (numbered.groupBy("card_num", "_session")
            .agg(F.min("trans_date").alias("session_start"),
                 F.max("_last").alias("session_end"),
                 F.sum("_n").cast("long").alias("tx_count"),
                 F.sum("_rej").cast("long").alias("rejects"))
            .drop("_session"))


def shared_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Clients linked through equal passports or phones, grouped into connected components.

    Each client is linked to the smallest client with the same passport and to
    the smallest with the same phone, so a value shared by many costs one link
    each.  Chains of any length stay whole.
    """
    clients = inputs(spark, folder).clients
    links = None
    for column in ("passport_num", "phone"):
        first = clients.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("client_id").alias("b"), F.count("*").alias("n")).where("n > 1")
        found = clients.select(F.col("client_id").alias("a"), column).join(first, column).select("a", "b")
        links = found if links is None else links.unionByName(found)
    members = connected_components(links)
    groups = members.groupBy("component").agg(F.min("node").alias("group_id"), F.count("*").alias("group_size"))
    return members.join(groups, "component").select(F.col("node").alias("client_id"), "group_id", "group_size")


def card_spend_anomaly_model(spark: SparkSession, folder: str, day=None,
                             min_history: int = 5) -> DataFrame:
    """Score the day's transactions by how far their amount is from the card's usual spend.

    The model of a card is the mean and standard deviation of ``ln(1 + amount)``
    over its transactions of earlier batches, successful or not.  A day's
    transaction gets
    ``score = |ln(1 + amount) - mean| / max(stddev, 0.25)``; cards with fewer than
    ``min_history`` earlier rows fall back to the model of all cards for that
    operation type.  Higher scores are more unusual; rows without an amount
    get no score.
    """
    src = inputs(spark, folder)
    d = resolve_day(src, day)
    tx = conform.transactions_fact(src.transaction_feed).withColumn(
        "_x", F.log1p(F.col("amt").cast("double")))
    past = tx.filter((F.col("batch_date") < F.lit(d)) & F.col("_x").isNotNull())
    per_card = past.groupBy("card_num").agg(F.count(F.lit(1)).alias("n_history"),
                                             F.avg("_x").alias("card_mean"),
                                             F.stddev_samp("_x").alias("card_std"))
    per_type = past.groupBy("oper_type").agg(F.avg("_x").alias("type_mean"),
                                             F.stddev_samp("_x").alias("type_std"))
    today = tx.filter(F.col("batch_date") == F.lit(d))
    scored = today.join(per_card, "card_num", "left").join(per_type, "oper_type", "left")
    use_card = F.coalesce(F.col("n_history"), F.lit(0)) >= min_history
    mean = F.when(use_card, F.col("card_mean")).otherwise(F.col("type_mean"))
    std = F.when(use_card, F.col("card_std")).otherwise(F.col("type_std"))
    floor = 0.25
    score = F.abs(F.col("_x") - mean) / F.greatest(F.coalesce(std, F.lit(floor)), F.lit(floor))
    return scored.select("trans_id", "trans_date", "card_num", "oper_type", "amt",
                         F.coalesce("n_history", F.lit(0)).cast("long").alias("n_history"),
                         use_card.alias("card_model"),
                         F.round(score, 6).alias("score"))


