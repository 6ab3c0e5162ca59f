"""Log-likelihood of whole documents by a gated recurrent language model.

The network reads word after word and keeps its state to the document's end.
Its output softmax is factored: first the class of the next word, then the
word among those of its class.  It knows the most frequent words; for the
others it predicts that one of them follows, and the corpus counts say which.
The counts cover every training document.  The network is trained in numpy by
truncated backpropagation: first on a sample, then on all training documents,
where each partition trains a copy and the copies are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm.documents import documents, fold, read_texts
from fraudmart.llm.gru import Adam, Layer
from fraudmart.plans.storage import stored

END = b""
LOG10 = np.log(10)


def words_of(text: bytes) -> list[bytes]:
    """Runs of bytes other than ASCII white space, A-Z in lower case, then the end."""
    return [*text.lower().split(), END]


def exponentials(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """exp(states @ weights + bias) and its sum by row, both up to one common factor.

    States lie between -1 and 1, which bounds the exponents without a look at every one.
    """
    x, bound = states @ weights, float((np.abs(weights).sum(axis=0) + bias).max())
    x += bias - max(0.0, bound - 80)
    np.exp(x, out=x)
    return x, x @ np.ones(x.shape[1], np.float32)


class WordModel:
    """Predicts symbols: 0 is the end, 1 any word outside the vocabulary, then its words by frequency."""

    def __init__(self, counts: np.ndarray, units: int = 16, per_class: int = 64, seed: int = 1):
        draw, self.per_class = np.random.default_rng(seed), per_class
        self.layer, classes = Layer(len(counts), units, draw), -(-len(counts) // per_class)
        padded = np.zeros(classes * per_class)
        padded[: len(counts)] = counts + 0.5
        padded = padded.reshape(classes, per_class)
        self.to_class, self.class_bias = np.zeros((units, classes), np.float32), np.log(padded.sum(axis=1) / padded.sum()).astype(np.float32)
        self.to_word = np.zeros((classes, units, per_class), np.float32)
        self.word_bias = np.where(padded > 0, np.log(np.maximum(padded, 1e-9) / padded.sum(axis=1, keepdims=True)), -1e9).astype(np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.layer.weights, self.to_class, self.class_bias, self.to_word, self.word_bias]

    def _by_class(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        classes = (symbols // self.per_class).astype(np.int16 if len(self.class_bias) < 1 << 15 else np.int64)
        order, sizes = np.argsort(classes, kind="stable"), np.bincount(classes)
        found = np.flatnonzero(sizes)
        yield from zip(found.tolist(), np.split(order, np.cumsum(sizes[found])[:-1]), strict=True)

    def log_likelihood(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural logarithm of each symbol's probability after the given states."""
        if not len(symbols):
            return np.zeros(0, np.float32)
        likely, total = exponentials(states, self.to_class, self.class_bias)
        found = likely[np.arange(len(symbols)), symbols // self.per_class] / total
        for k, rows in self._by_class(symbols):
            likely, total = exponentials(states[rows], self.to_word[k], self.word_bias[k])
            found[rows] *= likely[np.arange(len(rows)), symbols[rows] % self.per_class] / total
        return np.log(np.maximum(found, np.finfo(np.float32).tiny))

    def train(self, stream: np.ndarray, lanes: int = 64, steps: int = 24, most: int | None = 500, adam: Adam | None = None) -> None:
        """Truncated backpropagation over a stream of documents, cut into lanes that run side by side.

        Takes ``most`` steps, from the start again where the stream ends, or goes through it once if None.
        """
        length = len(stream) // lanes
        if length < 2:
            return
        grid, state = stream[: length * lanes].reshape(lanes, length).T, np.zeros((lanes, self.layer.units), np.float32)
        adam, at = adam or Adam(self.weights, 0.01), 0
        for _ in range(-(-(length - 1) // steps) if most is None else most):
            if at + 1 >= length:
                at, state = 0, np.zeros_like(state)
            way, states = [], []
            for symbols in grid[at: at + steps][: length - 1 - at]:
                state = np.where((symbols == 0)[:, None], 0, state).astype(np.float32)
                state, back = self.layer.step(symbols, state)
                way.append(back)
                states.append(state)
            wanted, seen = grid[at + 1: at + 1 + len(way)].reshape(-1), np.concatenate(states)
            classes, total = exponentials(seen, self.to_class, self.class_bias)
            classes /= total[:, None]
            classes[np.arange(len(wanted)), wanted // self.per_class] -= 1
            into, to_word, word_bias = classes @ self.to_class.T, np.zeros_like(self.to_word), np.zeros_like(self.word_bias)
            for k, rows in self._by_class(wanted):
                own = seen[rows]
                inside, total = exponentials(own, self.to_word[k], self.word_bias[k])
                inside /= total[:, None]
                inside[np.arange(len(rows)), wanted[rows] % self.per_class] -= 1
                to_word[k], word_bias[k] = own.T @ inside, inside.sum(axis=0)
                into[rows] += inside @ self.to_word[k].T
            n = np.float32(len(wanted))
            found = [*self.layer.back(way, (into / n).reshape(len(way), lanes, -1)),
                     seen.T @ classes / n, classes.sum(axis=0) / n, to_word / n, word_bias / n]
            adam.step(found)
            at += steps

    def score(self, texts: list[np.ndarray], window: int = 32, slab: int = 2048) -> np.ndarray:
        """log10 of the probability of each text, whose last symbol is the end; the state is kept from window to window.

        Windows grow as texts end, so that each holds about as many words as half a slab's first one.
        """
        lengths, total = np.array(list(map(len, texts))), np.zeros(len(texts))
        order = np.argsort(-lengths, kind="stable")
        for i in range(0, len(order), slab):
            rows = order[i: i + slab]
            state, previous = np.zeros((len(rows), self.layer.units), np.float32), np.zeros(len(rows), np.int64)
            start = 0
            while len(rows := rows[lengths[rows] > start]):
                state, previous = state[: len(rows)], previous[: len(rows)]
                ahead = max(window, window * slab // (2 * len(rows)))
                wanted = np.zeros((min(ahead, int(lengths[rows[0]]) - start), len(rows)), np.int64)
                inside = np.minimum(lengths[rows] - start, len(wanted))
                for k, row in enumerate(rows):
                    wanted[: inside[k], k] = texts[row][start: start + len(wanted)]
                states = []
                for symbols in wanted:
                    state, _ = self.layer.step(previous, state)
                    states.append(state)
                    previous = symbols
                real = np.arange(len(wanted))[:, None] < inside
                found = self.log_likelihood(np.stack(states)[real], wanted[real])
                total += np.bincount(np.broadcast_to(rows, wanted.shape)[real], found, len(texts))
                start += len(wanted)
        return total / LOG10


def count_words(docs: DataFrame, flush: int = 500_000) -> DataFrame:
    """``word`` (as bytes) and ``n`` over all texts, ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in read_texts(batch):
                counts.update(words_of(text))
                if len(counts) > flush:
                    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_from_all(model: WordModel, symbol: dict[bytes, int], training: DataFrame, rounds: int = 4, lanes: int = 512,
                   slab: int = 1 << 20, piece: int = 4096) -> None:
    """Train the model on every document of ``training``, each in one of the rounds.

    In a round each partition trains a copy of the model on its documents.
    The weights then take the copies' mean change by number of words.  Changes
    travel as 16-bit numbers and are summed up in pieces, so neither a task nor
    the driver holds many copies.
    """
    spark, schema = training.sparkSession, "piece int, n long, change binary"
    flat = lambda model: np.concatenate([w.ravel() for w in model.weights])

    def packed(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        numbers, n, changes = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(n, pa.int64()), pa.array([c.tobytes() for c in changes], pa.binary())],
                                          ["piece", "n", "change"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for k, n, change in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                before, total = sums.get(k, (0, 0.0))
                sums[k] = before + n, total + n * np.frombuffer(change, np.float16).astype(np.float64)
        if sums:
            yield packed([(k, n, (total / n).astype(np.float32)) for k, (n, total) in sums.items()])

    for turn in range(rounds):
        shared = spark.sparkContext.broadcast((model, symbol))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            mine, symbol = deepcopy(shared.value[0]), shared.value[1]
            adam, stream, n = Adam(mine.weights, 0.005), [0], 0
            for batch in batches:
                for text in read_texts(batch):
                    stream += [symbol.get(w, 1) for w in words_of(text)]
                    if len(stream) > slab:
                        mine.train(np.array(stream), lanes, most=None, adam=adam)
                        n, stream = n + len(stream) - 1, [0]
            if len(stream) > 1:
                # Fewer lanes for a short stream, so that it still gives some thirty steps.
                mine.train(np.array(stream), max(1, min(lanes, len(stream) // 768)), most=None, adam=adam)
                n += len(stream) - 1
            if n:
                change = (flat(mine) - flat(shared.value[0])).astype(np.float16)
                yield packed([(k, n, change[i: i + piece]) for k, i in enumerate(range(0, len(change), piece))])

        part = training.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(rounds)) == turn).select("text")
        found = part.mapInArrow(learn, schema).repartition("piece").mapInArrow(add_up, schema).collect()
        shared.unpersist()
        if found:
            mean = np.concatenate([np.frombuffer(r.change, np.float32) for r in sorted(found, key=lambda r: r.piece)])
            for w, change in zip(model.weights, np.split(mean, np.cumsum([w.size for w in model.weights])[:-1]), strict=True):
                w += change.reshape(w.shape)


def log_likelihoods(docs: DataFrame, training: DataFrame, vocabulary: int = 4096, shared_words: int = 1_000_000,
                    passages: int = 3000, characters: int = 2000) -> DataFrame:
    """Score every text by the model and by word counts of ``training``.

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    that occur in ``training``), ``train_tokens``, ``base_score`` (smoothed
    word counts) and ``score`` (the recurrent model), both as log10 of the
    text's probability.  NULL and empty texts are a mere end; repeated rows
    give a row each; with nothing to learn from, all words are unknown.

    Words that make up a share of at least 1 / ``shared_words`` of the corpus,
    at most that many, are given to all tasks.  The others of each text meet
    their counts in a shuffle.  The network starts from some ``passages``
    texts of ``characters`` each and then learns from all of ``training``.  It
    knows ``vocabulary`` symbols, or the square root of the corpus's words if
    that is more, as far as these are among the words given to all tasks.
    """
    spark = docs.sparkSession
    counts = stored(count_words(training), "word-counts")
    ends = F.sum(F.when(F.length("word") == 0, F.col("n")))
    total, distinct, ends = counts.agg(*(F.coalesce(x, F.lit(0)) for x in (F.sum("n"), F.count("*"), ends))).head()
    common = counts.where((F.length("word") > 0) & (F.col("n") * shared_words >= total)).collect()
    frequent = sorted(((bytes(r.word), r.n) for r in common), key=lambda x: (-x[1], x[0]))
    vocabulary = max(vocabulary, isqrt(total))
    inside = frequent[: vocabulary - 2]
    others, kinds = total - ends - sum(n for _, n in inside), distinct - (ends > 0) - len(inside)

    symbol = {END: 0} | {w: i for i, (w, _) in enumerate(inside, 2)}
    model = WordModel(np.array([ends, others, *(n for _, n in inside)], np.float64), per_class=max(64, isqrt(vocabulary)))
    share = min(1.0, passages / max(1, ends))
    picked = training.where(F.pmod(F.xxhash64("doc_id", F.lit("passage")), F.lit(1 << 20)) < share * (1 << 20))
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - characters))
    sample = sorted(r[0] or "" for r in picked.select(F.col("text").substr(start.cast("int"), F.lit(characters))).collect())
    np.random.default_rng(1).shuffle(sample)
    model.train(np.array([0, *(symbol.get(w, 1) for text in sample for w in words_of(text.encode()))], np.int64))
    learn_from_all(model, symbol, training)

    number = {END: 0} | {w: i for i, (w, _) in enumerate(frequent, 2)}
    shared = spark.sparkContext.broadcast((model, number, np.array([ends, 0, *(n for _, n in frequent)], np.float64), len(inside) + 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number, seen, known = shared.value
        logs = np.log10(seen + 0.1)
        for batch in batches:
            texts, rows = [], []
            for text in read_texts(batch):
                words = words_of(text)
                ids = np.array([number.get(w, 1) for w in words], np.int64)
                rest = [w for w, i in zip(words, ids.tolist(), strict=True) if i == 1]
                common = ids != 1
                outside = common & (ids >= known)
                rows.append((len(words), int(common.sum()) if ends else int((ids > 1).sum()), float(logs[ids[common]].sum()),
                             float(logs[ids[outside]].sum()), int(outside.sum()) + len(rest), rest))
                texts.append(np.where(ids < known, ids, 1))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.binary())), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(model.score(texts))],
                                                 ["doc_id", "n_tokens", "known", "logs", "outside_logs", "outside", "rest", "model"])

    scored = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, known long, logs double, outside_logs double, outside long, rest array<binary>, model double")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rest").alias("word")).join(counts.where(F.col("n") * shared_words < total), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("rare_logs"))
    logs, base = F.coalesce("rare_logs", F.lit(0.0)), float(np.log10(total + 0.1 * (distinct + 1)))
    return scored.drop("rest").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + logs - F.col("n_tokens") * base).alias("base_score"),
        (F.col("model") + F.col("outside_logs") + logs - F.col("outside") * float(np.log10(others + 0.1 * (kinds + 1)))).alias("score"))


def document_log_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from nine folds of ten; ``held_out`` marks the tenth."""
    docs, held_out = documents(spark, folder), fold("doc_id", 10) == 0
    return log_likelihoods(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
