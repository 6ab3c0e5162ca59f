"""Risk features, card pairs and edition changes on made-up rows, also where a busy key is split."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from fraudmart.operators.sequences import Sequencing
from fraudmart.plans import publications

TX = "trans_id string, card_num string, trans_date timestamp_ntz, terminal string, amt decimal(10,2), oper_result string"


def at(seconds: int) -> dt.datetime:
    return dt.datetime(2023, 5, 1) + dt.timedelta(seconds=seconds)


def test_changes_between_editions(spark):
    day = dt.date(2020, 1, 1)
    texts = [(1, 7, day, "a\nb\nb"), (1, 3, day, "b\n\na"), (1, 9, dt.date(2021, 1, 1), None), (1, 8, dt.date(2022, 1, 1), "A\na "), (2, 1, day, "new")]
    editions = spark.createDataFrame(texts, "document_id long, edition_id long, edition_date date, text string")
    seq = Sequencing("document_id", ("_time", "edition_id"), "_time", chunk_seconds=publications.MONTH)
    for chosen in (seq, replace(seq, hot_keys=(1,))):
        found = sorted((r.edition_id, r.change, r.paragraph) for r in publications.edition_changes(editions, chosen).collect())
        assert found == [(8, "added", "A"), (8, "added", "a "), (9, "removed", "a"), (9, "removed", "b")]
