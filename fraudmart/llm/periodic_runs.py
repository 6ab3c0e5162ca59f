"""Passages that repeat with a fixed period, found by string synchronising sets.

At each scale t = 4, 8, 16, ... a hash picks some word positions so that equal
surroundings are always treated alike: position i is picked if, among the
t-word windows that begin at i, ..., i+t, the one with the smallest hash is the
first or the last.  Every stretch of t positions holds a pick unless it lies in
text with a period of at most t/4.  Inside a passage with a period q from t to
2t-1 the picks repeat with that period, so two neighbouring picks with the same
2t words lie q apart and propose it.  Text of smaller periods, where no windows
are hashed, has been reported by the scales before; periods of one to three
words are found by comparing words directly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.documents import read_texts

SMALL_PERIODS = (1, 2, 3)
LEAST_WORDS = 6
WORDS_AT_ONCE = 1 << 18
RESULT = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
          "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def least_in_windows(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position on."""
    padded = np.full(-(-len(x) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    from_begin = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(to_end[:len(x)], from_begin[width - 1:width - 1 + len(x)])


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values of two arrays agree."""
    step, at, n = 64, 0, min(len(a), len(b))
    while at < n:
        end = min(n, at + step)
        differ = np.flatnonzero(a[at:end] != b[at:end])
        if len(differ):
            return at + int(differ[0])
        at, step = end, 2 * step
    return n


def runs_of(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs of at least four periods as (start, end, period).

    ``words`` are the word numbers of one or more texts, each followed by a
    number that occurs nowhere else; ``longest`` is the length of the longest text.
    """
    found = []
    for q in SMALL_PERIODS:
        begins, ends = stretches(words[:-q] == words[q:])
        for b, e in zip(begins.tolist(), ends.tolist(), strict=True):
            if e - b >= 3 * q and (q == 1 or (words[b:b + q] != words[b]).any()):
                found.append((b, e + q, q))
    window, t = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while 4 * t <= longest:
        if t > SMALL_PERIODS[-1]:
            found += runs_at_scale(words, window, t, found)
        window = mixed(window[:-t] * np.uint64(3) + (window[t:] ^ np.uint64(t))) if len(window) > t else window[:0]
        t *= 2
    return found


def runs_at_scale(words: np.ndarray, window: np.ndarray, t: int, smaller: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs with a period from t to 2t-1; ``window`` hashes the t words from each position on."""
    if len(window) <= t:
        return []
    never = np.iinfo(np.uint64).max
    keys = mixed(window)
    for b, e, q in smaller:
        if 4 * q <= t <= e - b:
            keys[b:e - t + 1] = never
    least = least_in_windows(keys, t + 1)[:-t]
    picked = np.flatnonzero((least != never) & ((least == keys[:-t]) | (least == keys[t:])))
    surroundings = mixed(window[picked] * np.uint64(3) + window[picked + t])
    order = np.argsort(surroundings, kind="stable")
    apart = np.diff(picked[order])
    pairs = np.flatnonzero((np.diff(surroundings[order].view(np.int64)) == 0) & (apart >= t) & (apart < 2 * t))
    found, reached = [], {}
    for i, q in sorted(zip(picked[order][pairs].tolist(), apart[pairs].tolist(), strict=True)):
        if i < reached.get(q, 0):
            continue
        right = i + agreement(words[i:], words[i + q:]) + q
        left = i - agreement(words[:i][::-1], words[:i + q][::-1])
        reached[q] = right - q
        if right - left >= 4 * q:
            found.append((left, right, q))
    return found


def kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of n words stay: those that no run contains after its first period."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic passages and its text with one period left of each.

    A run is a stretch of consecutive words in which words ``period`` apart are
    equal, with no smaller period, at least four periods and six words long,
    and not to be extended.  Words are whatever stands between ASCII white space.

    Columns: ``doc_id``; ``n_runs``; ``start`` (word number from 0), ``length``,
    ``period`` and ``exponent_milli`` (a thousand times length by period) of the
    longest run, NULL without one, ties going to the smaller start, then period;
    ``runs``, all of them by start and period; ``collapsed``, the text without
    the words that a run repeats, joined by single spaces.  NULL and empty
    texts have no runs.  Each row is treated by itself, so repeated ids keep
    their rows.
    """

    def rows(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        parts, begins, at = [], [], 0
        for words in texts:
            begins.append(at)
            parts.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
            parts.append(np.array([-1 - len(begins)]))
            at += len(words) + 1
        found = [[] for _ in texts]
        for b, e, q in runs_of(np.concatenate(parts), max(map(len, texts))):
            if e - b >= LEAST_WORDS:
                k = int(np.searchsorted(begins, b, "right")) - 1
                found[k].append((b - begins[k], e - b, q))
        out = []
        for doc_id, words, runs in zip(ids, texts, found, strict=True):
            runs.sort(key=lambda r: (r[0], r[2]))
            best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
            left = [words[i] for i in np.flatnonzero(kept_words(len(words), runs))] if runs else words
            out.append((doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                        [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], b" ".join(left).decode()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), TYPES, strict=True)], NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), read_texts(batch), strict=True):
                ids.append(doc_id)
                texts.append(text.split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE:
                    yield rows(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield rows(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RESULT)


NAMES = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed"]
TYPES = [pa.int64()] * 6 + [pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])), pa.string()]
