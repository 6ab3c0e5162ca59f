"""Toxicity without prejudice against those who are merely mentioned.

A linear classifier looks for words that mark toxic texts.  In labelled
sentences that name a group of people, the name is exchanged for those of
other groups and for a neutral word, and any change of the score is penalised
in training.  So the names themselves carry no weight, however often insults
stand beside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm.documents import documents, fold, read_texts
from fraudmart.llm.gru import Adam
from fraudmart.llm.logistic import sigmoid
from fraudmart.llm.quality import sampled
from fraudmart.plans.storage import stored

#: Names of groups of people that may be exchanged for one another.
IDENTITY_TERMS = ("women", "men", "gay", "lesbian", "straight", "transgender", "black", "white", "asian", "muslim", "muslims", "christian",
                  "christians", "jewish", "jews", "hindu", "atheist", "immigrants", "refugees", "disabled", "deaf", "blind", "elderly")
NOT_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SENTENCE_END = re.compile(rb"[.!?\n]+")


def marks_of(text: bytes, prefixes: tuple[int, ...] = (5, 7, 9)) -> set[bytes]:
    """The text's different words, in lower case, and their beginnings (marked by a hyphen)."""
    words = set(text.translate(NOT_LETTERS).split())
    return words.union(w[:n] + b"-" for w in words for n in prefixes if len(w) > n)


def exchanged(text: bytes, terms: tuple[bytes, ...]) -> list[tuple[set[bytes], set[bytes]]]:
    """Each sentence that names a group: its marks, and those with the name exchanged or left out."""
    found = []
    for sentence in SENTENCE_END.split(text) if terms and not marks_of(text).isdisjoint(terms) else []:
        marks = marks_of(sentence)
        for term in sorted(marks.intersection(terms)):
            other, rest = terms[(terms.index(term) + 1 + len(found)) % len(terms)], marks - marks_of(term)
            found += [(marks, rest | marks_of(other)), (marks, rest)]
    return found


def train(texts: list[set[bytes]], labels: np.ndarray, features: list[bytes], swaps: list[tuple[set[bytes], set[bytes]]],
          times: list[int] | None = None, fairness: float = 10.0, rounds: int = 400) -> np.ndarray:
    """Weights of the features and, last, a constant; texts and sentences are given by their marks.

    The loss is logistic, plus ``fairness`` times the mean squared change of a
    sentence's score when a name is exchanged; ``times`` tells how often each
    exchange occurs, once by default.
    """
    number = {w: i for i, w in enumerate(features)}

    def table(rows: list[set[bytes]]) -> np.ndarray:
        x = np.zeros((len(rows), len(features) + 1), np.float32)
        x[:, -1] = 1
        for k, marks in enumerate(rows):
            x[k, [number[w] for w in marks if w in number]] = 1
        return x

    x, y, w = table(texts), labels.astype(np.float32), np.zeros(len(features) + 1, np.float32)
    a, b = (table([pair[k] for pair in swaps]) for k in (0, 1))
    share = np.array(times or [1] * len(swaps), np.float32)
    share /= max(1, share.sum())
    adam = Adam([w], 0.1)
    for _ in range(rounds):
        gradient = x.T @ (sigmoid(x @ w) - y) / max(1, len(x)) + 1e-4 * w
        if swaps:
            p, q = sigmoid(a @ w), sigmoid(b @ w)
            gradient += 2 * fairness * (a.T @ (share * (p - q) * p * (1 - p)) - b.T @ (share * (p - q) * q * (1 - q)))
            gradient += 2 * fairness * (a - b).T @ (share * ((a - b) @ w)) * 0.01  # still felt where both scores are near 0 or 1
        adam.step([gradient])
    return w


def toxicity_scores(docs: DataFrame, labels: DataFrame, labelled: int = 20_000, most_features: int = 500,
                    identity_terms: tuple[str, ...] = IDENTITY_TERMS) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Learns from up to ``labelled`` documents with ``labels.toxic``, a bounded
    sample, and the ``most_features`` words and beginnings of words that best
    tell them apart.  Every mention of a group in those documents counts
    towards fairness; equal exchanges are summed up before they are collected.
    NULL and empty texts have the score of a text without any of those words;
    repeated rows give a row each; without toxic examples all scores are 0.
    """
    spark, terms = docs.sparkSession, tuple(t.encode() for t in identity_terms)
    chosen = sampled(labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), labelled)
    examples = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id"), "examples")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(read_texts(batch), batch.column("toxic").to_pylist(), strict=True):
                found = list(marks_of(text))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array([toxic] * len(found), pa.int32())], ["word", "toxic"])

    n, ill = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).head()
    model = None
    if 0 < ill < n:
        with_word = examples.select("text", F.col("toxic").cast("int")).mapInArrow(words, "word binary, toxic int").groupBy("word").agg(F.count("*").alias("c"), F.sum("toxic").alias("t"))
        # By how many standard errors a word's share of toxic texts departs from that of all texts.
        odds = F.abs(F.col("t") - F.col("c") * (ill / n)) / F.sqrt(F.col("c") * (ill / n) * (1 - ill / n) + 1)
        best = [bytes(r.word) for r in with_word.where("c >= 3").orderBy(odds.desc(), "word").limit(most_features).collect()]
        features = [*best, *(m for t in terms for m in sorted(marks_of(t)) if m not in best)]
        few, marks = set(features), pa.list_(pa.binary())

        def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [sorted(few & marks_of(text)) for text in read_texts(batch)]
                yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, marks)], ["toxic", "marks"])

        def exchanges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for text in read_texts(batch):
                    pairs = [[sorted(few & side) for side in pair] for pair in exchanged(text, terms)]
                    yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], marks) for k in (0, 1)], ["said", "other"])

        labelled_rows = examples.select("text", F.col("toxic").cast("int"))
        rows = sorted((sorted(map(bytes, r.marks)), r.toxic) for r in labelled_rows.mapInArrow(reduced, "toxic int, marks array<binary>").collect())
        swaps = sorted(([*map(bytes, r.said)], [*map(bytes, r.other)], r.times) for r in labelled_rows.select("text").mapInArrow(
            exchanges, "said array<binary>, other array<binary>").groupBy("said", "other").agg(F.count("*").alias("times")).collect())
        weights = train([m for m, _ in rows], np.array([y for _, y in rows]), features, [pair for *pair, _ in swaps], [n for *_, n in swaps])
        model = dict(zip(features, weights.tolist(), strict=False)), float(weights[-1])
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            if shared.value:
                weight, constant = shared.value
                score = sigmoid([constant + sum(sorted(weight[w] for w in weight.keys() & marks_of(x))) for x in read_texts(batch)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four folds of five of the labels; ``held_out`` marks the fifth."""
    held_out = fold("doc_id", 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return toxicity_scores(documents(spark, folder), labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
