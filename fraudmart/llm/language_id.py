"""Language identification by a recurrent network over bytes.

One layer reads the bytes forwards, one backwards.  Together they give every
position the probability of each language; a document's are the mean over all
its positions.  The network is trained in numpy by backpropagation through
time on a bounded sample of passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm.documents import documents, fold, read_texts
from fraudmart.llm.gru import Adam, Layer, softmax

PAD = 256
UNKNOWN = "und"


class ByteTagger:
    """Labels every byte of windows of text with language probabilities."""

    def __init__(self, languages: list[str], units: int = 12, window: int = 64, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.languages, self.window = languages, window
        self.layers = [Layer(PAD + 1, units, draw) for _ in range(2)]
        self.out = [(draw.standard_normal((units, len(languages))) * 0.1).astype(np.float32) for _ in range(2)]
        self.bias = np.zeros(len(languages), np.float32)

    def _run(self, windows: np.ndarray, steps: list[list] | None = None) -> np.ndarray:
        """Scores by position, window and language."""
        scores = np.zeros((windows.shape[1], len(windows), len(self.languages)), np.float32) + self.bias
        for k, (layer, out) in enumerate(zip(self.layers, self.out, strict=True)):
            state = np.zeros((len(windows), layer.units), np.float32)
            for t in range(windows.shape[1])[:: -1 if k else 1]:
                state, back = layer.step(windows[:, t], state)
                scores[t] += state @ out
                if steps is not None:
                    steps[k].append((t, state, back))
        return scores

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 200, batch: int = 256, seed: int = 1) -> None:
        draw = np.random.default_rng(seed)
        adam = Adam([*self.layers[0].weights, *self.layers[1].weights, *self.out, self.bias], 0.01)
        by_label = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        for _ in range(rounds):
            pick = np.array([draw.choice(by_label[k]) for k in draw.integers(len(by_label), size=batch)])
            steps: list[list] = [[], []]
            grad = softmax(self._run(windows[pick], steps))
            grad[:, np.arange(batch), labels[pick]] -= 1
            grad *= (windows[pick].T != PAD)[:, :, None] / (batch * self.window)
            found, outs = [], []
            for layer, out, way in zip(self.layers, self.out, steps, strict=True):
                outs.append(sum(state.T @ grad[t] for t, state, _ in way))
                found += layer.back([back for _, _, back in way], np.stack([grad[t] @ out.T for t, _, _ in way]))
            adam.step([*found, *outs, grad.sum(axis=(0, 1))])

    def cut(self, text: bytes) -> np.ndarray:
        """All of the text's bytes in windows, A-Z in lower case, the last one padded."""
        raw = np.frombuffer(text.lower(), np.uint8)
        windows = np.full((-(-len(raw) // self.window), self.window), PAD, np.int16)
        windows.reshape(-1)[: len(raw)] = raw
        return windows

    def predict(self, texts: list[bytes], slab: int = 4096) -> np.ndarray:
        """Mean probability of each language over all bytes of each text."""
        total, waiting, owners = np.zeros((len(texts), len(self.languages))), [], []

        def work(windows: np.ndarray, of: np.ndarray) -> None:
            for i in range(0, len(windows), slab):
                part = windows[i: i + slab]
                found = softmax(self._run(part)) * (part.T != PAD)[:, :, None]
                np.add.at(total, of[i: i + slab], found.sum(axis=0))

        for k, text in enumerate(texts):
            waiting.append(self.cut(text))
            owners.append(np.full(len(waiting[-1]), k))
            if sum(map(len, owners[-64:])) > slab or len(owners) >= 2048 or k == len(texts) - 1:
                work(np.concatenate(waiting), np.concatenate(owners))
                waiting, owners = [], []
        return total / np.maximum(1, np.array(list(map(len, texts)))[:, None])


def training_passages(docs: DataFrame, per_language: int, characters: int) -> list[tuple[str, str]]:
    """About ``per_language`` passages (``lang``, ``text``) of each language, from anywhere in the texts."""
    languages = docs.groupBy("lang").count().collect()
    if not languages:
        return []
    share = F.create_map(*(F.lit(x) for r in languages for x in (r["lang"], per_language / r["count"])))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("passage")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - characters))
    rows = chosen.select("lang", F.col("text").substr(start.cast("int"), F.lit(characters)).alias("text")).collect()
    return sorted((r.lang, r.text) for r in rows)


def identify(docs: DataFrame, training: DataFrame, per_language: int = 500, characters: int = 512) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its probability, of each text.

    Learns from ``text`` and ``lang`` of ``training``: some ``per_language``
    passages of ``characters`` for each language, a sample whose size does not
    grow with the table.  Texts that are NULL or have no letter, and all texts
    if there is nothing to learn from, are ``und`` with score 0.
    """
    passages = training_passages(training.where("lang is not null and length(text) > 0"), per_language, characters)
    languages = sorted({lang for lang, _ in passages})
    tagger = ByteTagger(languages)
    if passages:
        windows = [tagger.cut(text.encode()) for _, text in passages]
        tagger.train(np.concatenate(windows), np.repeat([languages.index(lang) for lang, _ in passages], list(map(len, windows))))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = read_texts(batch)
            known = [i for i, x in enumerate(texts) if any(map(str.isalpha, x.decode()))] if languages else []
            lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if known:
                found = shared.value.predict([texts[i] for i in known])
                for i, row in zip(known, found, strict=True):
                    lang[i], score[i] = languages[int(row.argmax())], min(1.0, float(row.max()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from two folds of three; ``held_out`` marks the third."""
    docs, held_out = documents(spark, folder), fold("doc_id", 3) == 1
    return identify(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
