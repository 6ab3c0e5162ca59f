from __future__ import annotations

import random

import numpy as np

from fraudmart.llm.periodic_runs import collapse_runs, runs_of
from tests.llm.odd_rows import no_documents, odd_documents


def runs_by_comparing(words: list) -> set[tuple[int, int, int]]:
    """All runs of at least four periods as (start, end, period), by trying every period."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                run = words[start:i + q]
                if len(run) >= 4 * q and not any(run[p:] == run[:-p] for p in range(1, q)):
                    found.add((start, i + q, q))
                start = i + 1
    return found


def repetitive_text(draw: random.Random) -> list[int]:
    words: list[int] = []
    kinds, least = draw.choice([1, 2, 3, 50]), draw.choice([5, 60, 200])
    while len(words) < least:
        part = [draw.randrange(kinds) for _ in range(draw.choice([1, 2, 3, 4, 5, 7, 8, 9, 13, 16, 17, 31, 33]))]
        part = part * 4 + part[:1] if draw.random() < 0.2 else part
        words += (part * draw.choice([1, 1, 3, 4, 5, 9]))[:-draw.randint(1, len(part))]
    return words[:260]


def test_runs_equal_a_search_over_all_periods():
    draw, total = random.Random(1), 0
    for _ in range(300):
        texts = [repetitive_text(draw) for _ in range(draw.choice([1, 3]))]
        joined, expected = [], set()
        for k, words in enumerate(texts):
            expected |= {(b + len(joined), e + len(joined), q) for b, e, q in runs_by_comparing(words)}
            joined += [*words, -2 - k]
        assert sorted(runs_of(np.array(joined), max(map(len, texts)))) == sorted(expected)
        total += len(expected)
    assert total > 1000


def test_documents(spark):
    draw = random.Random(4)
    texts = [" ".join(map(str, repetitive_text(draw))) for _ in range(40)] + ["é " * 7, "a b\n" * 20000, "la la la la la", "x x " * 6]
    docs = odd_documents(spark, texts)
    originals = sorted((r.doc_id, (r.text or "").encode().split()) for r in docs.collect())
    got = sorted(collapse_runs(docs).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in got] == [i for i, _ in originals]
    for row, (_, words) in zip(got, originals, strict=True):
        small = len(words) < 1000
        runs = sorted((b, e - b, q) for b, e, q in runs_by_comparing(words) if e - b >= 6) if small else [tuple(r) for r in row.runs]
        assert [tuple(r) for r in row.runs] == runs and row.n_runs == len(runs)
        kept = [w for i, w in enumerate(words) if not any(b + q <= i < b + n for b, n, q in runs)]
        assert row.collapsed.encode() == b" ".join(kept)
        b, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.start, row.length, row.period, row.exponent_milli) == (b, n, q, n and 1000 * n // q)
    assert any(len(r.runs) == 1 and r.length == 40000 and r.period == 2 for r in got)


def test_no_documents(spark):
    assert collapse_runs(no_documents(spark)).isEmpty()
