"""Made-up documents for the tests: NULLs, empty and long texts, repeats and clashing columns."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, key long, kept string"


def odd_documents(spark, extra=()):
    draw = random.Random(5)
    words = ["river", "Stone", "the", "a", "blå", "日本", "don't", "x1", "--", "end."]
    texts = [" ".join(draw.choices(words, k=n)) for n in (1, 2, 3, 5, 9, 40, 40, 200, 3000)]
    texts += [None, "", " ", "\n \t", texts[5], texts[5], texts[4] + " ", "a  b\n\nc  d", "z" * 5000, *extra]
    rows = [(i * 7 % 1000, t, None if i % 5 == 0 else "en", [None, "b", "a", "a"][i % 4], 0, 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
