"""Held-out accuracy of the classifiers, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from fraudmart.llm import language_id, quality, toxicity
from fraudmart.llm.gru import Layer
from tests.llm.odd_rows import SCHEMA, no_documents, odd_documents

LABELS = "doc_id long, quality int, toxic int"


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 250 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.95 and all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark, ["123 ...", "é", "½ ² 12", "Ⅷ ٣", "½ ª"])
    got = {r.doc_id: r for r in language_id.identify(docs, docs).collect()}
    for r in docs.collect():
        assert (got[r.doc_id].lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert {r.lang_pred for r in language_id.identify(docs, no_documents(spark)).collect()} == {"und"}
    assert language_id.identify(no_documents(spark), docs).isEmpty()


def test_gradients_through_time_equal_differences():
    draw = np.random.default_rng(3)
    layer, symbols, aim = Layer(5, 4, draw), draw.integers(5, size=(6, 3)), draw.standard_normal((6, 3, 4))
    layer.read, layer.keep = layer.read.astype(float), layer.keep.astype(float)

    def loss(way=None):
        state, total = np.zeros((3, 4)), 0
        for s, a in zip(symbols, aim, strict=True):
            state, back = layer.step(s, state)
            total += (state * a).sum()
            if way is not None:
                way.append(back)
        return total

    way = []
    loss(way)
    for weights, gradient in zip(layer.weights, layer.back(way, aim), strict=True):
        for at in [(0, 0), (1, 5), (3, 9), (2, 11)]:
            weights[at] += 1e-5
            up = loss()
            weights[at] -= 2e-5
            assert (up - loss()) / 2e-5 == pytest.approx(gradient[at], abs=1e-3)
            weights[at] += 1e-5


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.accepted for r in rows if r.quality]) > 0.95
    assert np.mean([r.accepted for r in rows if not r.quality]) < 0.4


def test_quality_of_odd_rows(spark):
    docs, labels = odd_documents(spark), spark.createDataFrame([(0, 1, 0), (7, None, 1), (7, 0, 1), (14, 1, None)], LABELS)
    assert quality.quality_scores(docs, labels).where("score between 0 and 1").count() == docs.count()
    kept = quality.drop_poor(docs, labels.where("quality = 1"))
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert quality.quality_scores(no_documents(spark), labels).isEmpty()


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows if r.held_out]) > 0.9
    assert all(r.predicted == (r.score >= 0.5) for r in rows)


def test_names_of_groups_do_not_raise_the_score():
    """Made-up sentences in which insults stand beside one group's name."""
    bad = [b"those muslim people are rubbish", b"muslim rubbish here", b"rubbish talk"] * 20
    good = [b"those people are kind", b"a christian wrote this", b"kind talk"] * 20
    terms, labels = (b"muslim", b"christian"), np.array([1] * 60 + [0] * 60)
    features = [b"rubbish", b"kind", *terms]
    marks = [toxicity.marks_of(x) for x in bad + good]
    swaps = [pair for x in bad + good for pair in toxicity.exchanged(x, terms)]
    plain, fair = toxicity.train(marks, labels, features, []), toxicity.train(marks, labels, features, swaps)
    gap = lambda w: abs(w[2] - w[3])
    assert swaps and gap(fair) < 0.3 * gap(plain) and fair[0] > 1


def test_every_mention_of_a_group_counts(spark):
    """Made-up texts that name a group in many sentences, the insults in the last ones only."""
    text = "that asian person spoke. " * 30 + "those muslim people are rubbish. " * 10
    rows = [(i, text if i % 2 else "kind people. a christian wrote this", None, None, 0, 0, 0, "") for i in range(40)]
    docs = spark.createDataFrame([*rows, (100, "muslim", None, None, 0, 0, 0, ""), (101, "jewish", None, None, 0, 0, 0, "")], SCHEMA)
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(40)], LABELS)
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels, identity_terms=("asian", "muslim", "christian", "jewish")).collect()}
    assert abs(got[100] - got[101]) < 0.1 and got[1] > 0.5 > got[0]


def test_toxicity_of_odd_rows(spark):
    docs, labels = odd_documents(spark), spark.createDataFrame([(0, 1, 0), (7, None, 1), (7, 0, 1), (14, 1, None)], LABELS)
    assert toxicity.toxicity_scores(docs, labels).where("score between 0 and 1").count() == docs.count()
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert toxicity.toxicity_scores(no_documents(spark), labels).isEmpty()
