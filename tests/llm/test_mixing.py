from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fraudmart.llm import mixing
from tests.llm.odd_rows import no_documents, odd_documents


@pytest.mark.parametrize("n", [1, 2, 7, 64, 1000])
def test_permutation_reaches_every_number_once(spark, n):
    df = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3), F.lit(9)).alias("to"))
    got = [r.to for r in df.collect()]
    assert sorted(got) == list(range(n)) and (n < 64 or got != sorted(got))


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight, left, target = {s: weights[i % 3] for i, s in enumerate(names)}, share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in target]
        each = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = [s for s in open_ if each[s] > most * sizes[s] + 1e-9]
        if not full:
            return target | each
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i * 37 % 400) + "\n x\x0b", ["a", "b", "c", "d", None][min(i % 11, 4)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.words_taken(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.words_taken(docs.repartition(3)).collect()))
    sizes, source = {}, {i: s for i, _, s in rows}
    for i, text, s in rows:
        sizes[s] = sizes.get(s, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text))
    targets, taken = plain_targets(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert len(got) == 900 and all(taken[s] == pytest.approx(targets[s], rel=0.02, abs=64) for s in sizes)


def test_whole_documents_meet_targets_beside_a_very_long_one(spark):
    rows = [(1000 * k + i, "w " * (6000 if i == 0 else 5 + i % 40), source) for k, source in enumerate(["a", "b", "c", "d", None]) for i in range(400)]
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, source string")
    size, source = mixing.word_count(F.col("text")), {i: s for i, _, s in rows}
    targets = {source[r.doc_id]: r.target for r in mixing.words_taken(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    words = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(size).alias("words")).collect()}
    assert words == {s: pytest.approx(t, rel=0.01) for s, t in targets.items()}
    assert mixed.groupBy("doc_id").count().where("doc_id != 7").agg(F.max("count")).head()[0] <= 2


def test_shards_mix_all_sources(spark):
    sources = spark.createDataFrame([(1, 64_000, 64_000.0), (2, 128_000, 32_000.0)], "source_no int, source_size long, target double")
    slots = mixing.mix_slots(sources, shard_blocks=100).collect()
    assert len({(s.shard, s.place) for s in slots}) == len(slots) == 1500
    assert {s.block for s in slots if s.source_no == 1} == set(range(1000))
    ones = [sum(s.shard == k and s.source_no == 1 for s in slots) for k in range(15)]
    assert 45 < min(ones) and max(ones) < 90 and len(set(ones)) > 3


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    assert mixing.words_taken(docs).count() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.words_taken(no_documents(spark)).isEmpty()
