from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from fraudmart.llm import language_model
from tests.llm.odd_rows import no_documents, odd_documents


def words(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.mark.parametrize("shared_words", [20, 1_000_000])
def test_base_score_equals_brute_force(spark, shared_words):
    docs = odd_documents(spark, ["River river unseen " + "rare" * i for i in range(20)])
    training = docs.where("doc_id % 2 = 0")
    counts = Counter(w for r in training.collect() for w in words(r.text))
    n, v = counts.total(), len(counts)
    got = {r.doc_id: r for r in language_model.log_likelihoods(docs, training, vocabulary=8, shared_words=shared_words).collect()}
    for r in docs.collect():
        mine, text = got[r.doc_id], words(r.text)
        assert (mine.n_tokens, mine.n_known, mine.train_tokens) == (len(text), sum(w in counts for w in text), n)
        assert mine.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in text))
        assert mine.score < 0


def test_probabilities_sum_to_one_and_windows_do_not_matter():
    draw = np.random.default_rng(2)
    model = language_model.WordModel(np.arange(1.0, 150.0))
    model.train(draw.integers(149, size=4000), most=20)
    states = draw.standard_normal((3, 16)).astype(np.float32)
    total = sum(np.exp(model.log_likelihood(states, np.full(3, s))) for s in range(149))
    assert total == pytest.approx(np.ones(3), abs=1e-4)
    texts = [np.append(draw.integers(1, 149, size=n), 0) for n in (0, 3, 200, 31, 32)]
    assert model.score(texts, window=7, slab=2) == pytest.approx(model.score(texts), rel=1e-4)


def test_beats_word_counts_on_held_out_documents(spark, sf001):
    rows = language_model.document_log_likelihoods(spark, sf001).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_network_learns_from_all_documents_and_more_words(spark):
    rows = [(i, " ".join(f"w{(i + k) % 20}" for k in range(200))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.log_likelihoods(docs.where("doc_id < 20"), docs, vocabulary=3, passages=1, characters=10).collect()
    assert sum(r.score for r in got) > 0.8 * sum(r.base_score for r in got)


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = odd_documents(spark)
    rows = language_model.log_likelihoods(docs, no_documents(spark)).collect()
    assert len(rows) == docs.count() and all(r.n_known == 0 and np.isfinite([r.score, r.base_score]).all() for r in rows)
    assert language_model.log_likelihoods(no_documents(spark), docs).isEmpty()
