"""Which amount texts count as numbers, and what they are worth."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from fraudmart.functions import amount_text_is_valid, to_amount

NUMBERS = {" 5 ": "5", "+5": "5", "1e3": "1000", "-1,5E1": "-15", "5.": "5", ",5": "0.5", "1.005": "1.01", "99999999.994": "99999999.99",
           "0" * 60 + "7": "7", "1e-9": "0", "12,345": "12.35"}
OTHERS = ["", " ", "abc", "NaN", "1.2.3", "12 345.67", "99999999.995", "1e8", "1e", "e3", "+-5", ".", None, "5\t", "0x1", "1d"]


def test_amount_texts(spark):
    rows = spark.createDataFrame([(t,) for t in [*NUMBERS, *OTHERS]], "t string").select("t", to_amount("t").alias("a"), amount_text_is_valid("t").alias("ok"))
    got = {r.t: (r.a, r.ok) for r in rows.collect()}
    assert got == {t: (Decimal(v).quantize(Decimal("0.01")), True) for t, v in NUMBERS.items()} | dict.fromkeys(OTHERS, (None, False))
    assert rows.where(F.col("ok") != F.col("a").isNotNull()).isEmpty()
