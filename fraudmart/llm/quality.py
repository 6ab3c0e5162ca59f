"""Quality of documents by co-training.

One classifier sees the text's content, the other only what a crawler notes
about a page: source, language, length and layout.  In each round either hands
the documents it is surest of, with its labels, to the other's training set.
At last each is calibrated on labelled documents that it did not learn from,
and a document's score combines the two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm import logistic
from fraudmart.llm.documents import documents, fold, read_texts

BUCKETS = 32


def content_features(text: bytes) -> np.ndarray:
    """Shares of kinds of characters and words, of the whole text."""
    bytes_ = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, words = max(1, int(bytes_.sum())), text.split()
    lower, upper, digits = bytes_[97:123].sum(), bytes_[65:91].sum(), bytes_[48:58].sum()
    ends, other = bytes_[[33, 44, 46, 58, 59, 63]].sum(), bytes_[128:].sum()
    blank = bytes_[[9, 10, 13, 32]].sum()
    symbols = n - lower - upper - digits - ends - other - blank
    lengths = np.fromiter(map(len, words), float, len(words))
    return np.array([upper / max(1, upper + lower), symbols / n, digits / n, bytes_[33] / n, ends / n, bytes_[124] / n,
                     len(set(words)) / max(1, len(words)), sum(map(eq, words, words[1:])) / max(1, len(words)), lengths.mean() if words else 0, np.log1p(len(words))])


def page_features(source: str | None, lang: str | None, length: int, lines: int) -> np.ndarray:
    """What is known of the page without its words; source and language as indicators in fixed buckets."""
    marks = np.zeros(2 * BUCKETS)
    for k, value in enumerate((source, lang)):
        marks[k * BUCKETS + zlib.crc32((value or "").encode()) % BUCKETS] = 1
    return np.array([np.log1p(length), np.log1p(lines), np.log1p(length / max(1, lines)), *marks])


@dataclass
class View:
    """A logistic classifier on features cut at quantiles, so that an effect may rise and fall."""

    plain: int
    cuts: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([*((x[:, [i]] > c).astype(float) for i, c in enumerate(self.cuts)), x[:, self.plain:]], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
        self.weights = logistic.fit(self.encode(x), y, 1.0, weight=weight)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.encode(x) @ self.weights[:-1] + self.weights[-1]


class CoTrained:
    """Two views of documents, trained on each other's surest labels and combined."""

    def __init__(self, views: list[np.ndarray], labels: np.ndarray, rounds: int = 5, share: float = 0.1, trust: float = 0.5, seed: int = 1):
        """``labels``: 0 or 1, NaN for documents without one.  Pseudo-labels weigh ``trust``."""
        self.views = [View(len(content_features(b""))), View(3)]
        for view, x in zip(self.views, views, strict=True):
            view.cuts = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, 17)[:-1])) for i in range(view.plain)]
        known = np.flatnonzero(~np.isnan(labels))
        known = np.random.default_rng(seed).permutation(known)
        kept, learned = known[: len(known) // 4], known[len(known) // 4:]
        given = [np.full(len(labels), np.nan) for _ in views]
        for y in given:
            y[learned] = labels[learned]
        for k in range(rounds + 1):
            for view, x, y in zip(self.views, views, given, strict=True):
                rows = np.flatnonzero(~np.isnan(y))
                view.fit(x[rows], y[rows], np.where(np.isnan(labels[rows]), trust, 1.0))
            if k == rounds:
                break
            for one, other in ((0, 1), (1, 0)):
                free = np.flatnonzero(np.isnan(given[other]) & np.isnan(labels))
                sure = logistic.sigmoid(self.views[one].scores(views[one][free]))
                best = np.argsort(-np.abs(sure - 0.5), kind="stable")[: int(share * len(labels))]
                best = best[np.abs(sure[best] - 0.5) > 0.45]
                given[other][free[best]] = np.round(sure[best])
        self.combined = logistic.fit(self._scores([x[kept] for x in views]), labels[kept], 0.1)

    def _scores(self, views: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.clip(view.scores(x), -12, 12) for view, x in zip(self.views, views, strict=True)])

    def predict(self, views: list[np.ndarray]) -> np.ndarray:
        """By document: the content view, the page view, and the calibrated combination."""
        each = self._scores(views)
        return np.column_stack([logistic.sigmoid(each), logistic.predict(each, self.combined)])


def views_of(batch: pa.RecordBatch) -> list[np.ndarray]:
    texts = read_texts(batch)
    notes = zip(batch.column("source").to_pylist(), batch.column("lang").to_pylist(), texts, strict=True)
    return [np.array([content_features(x) for x in texts]), np.array([page_features(s, x, len(t), 1 + t.count(b"\n")) for s, x, t in notes])]


def sampled(df: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` rows, a fixed pseudorandom choice by ``doc_id``."""
    return df.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(rows)


def quality_scores(docs: DataFrame, labels: DataFrame, labelled: int = 10_000, unlabelled: int = 10_000,
                   least: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id``, ``content_score``, ``page_score``, ``score``, ``accepted``.

    Scores are the probability that ``labels.quality`` is 1; ``accepted`` is a
    score of at least ``least``, which is under a half because a good document
    lost costs more than a poor one kept.  Learns from up to ``labelled`` documents with a
    label and ``unlabelled`` without.  ``docs`` has ``text``, ``source`` and
    ``lang``, all of which may be NULL; repeated rows give a row each.  If
    there are no labels of both kinds, all scores are 1.
    """
    picked = sampled(labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality")), labelled)
    others = sampled(docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti"), unlabelled)
    chosen = picked.unionByName(others.withColumn("quality", F.lit(None).cast("double")))
    columns = [F.col("doc_id").cast("long"), "text", "source", "lang"]
    width = len(content_features(b""))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.concatenate(views_of(batch), axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(list(found), pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    rows = (docs.select(*columns).join(F.broadcast(chosen), "doc_id").mapInArrow(features, "doc_id long, quality double, x array<double>").collect())
    rows.sort(key=lambda r: (r.doc_id, r.x))
    y = np.array([np.nan if r.quality is None else r.quality for r in rows], float)
    model = None
    if len({r.quality for r in rows} - {None}) == 2:
        x = np.array([r.x for r in rows])
        model = CoTrained([x[:, :width], x[:, width:]], y)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = shared.value.predict(views_of(batch)) if shared.value else np.ones((batch.num_rows, 3))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.T)], ["doc_id", "content_score", "page_score", "score"])

    return (docs.select(*columns).mapInArrow(run, "doc_id long, content_score double, page_score double, score double")
            .withColumn("accepted", F.col("score") >= least))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts; columns unchanged."""
    rejected = quality_scores(docs, labels).where("not accepted").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from four folds of five of the labels; ``held_out`` marks the fifth."""
    held_out = fold("doc_id", 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scores = quality_scores(documents(spark, folder), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "content_score", "page_score", "score", "accepted")
