"""Fingerprints of documents that tell which paragraphs differ.

A fingerprint is an invertible Bloom lookup table of the text's paragraphs:
each cell holds the number of digests put into it and their XOR.  Subtracting
two tables leaves the digests that only one text has.  Cells with a single
digest give it away; taking it out of its other cells frees more of them.  If
some stay locked, the tables were too small for the difference, and both are
made anew, at least four times as large.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudmart.llm.documents import documents, read_texts
from fraudmart.plans.storage import stored

CELLS = 24
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
CHECK = np.uint64(0xD6E8FEB86659FD93)


def with_check(digests: np.ndarray) -> np.ndarray:
    """48 bits of each digest and a checksum that the XOR of several digests does not keep."""
    top = digests >> np.uint64(16)
    return top << np.uint64(16) | (top * CHECK) >> np.uint64(48)


class Paragraphs:
    """The paragraphs of a text as digests, and its tables of any size.

    A paragraph is a line; one of more than ``part_words`` words is cut after
    every word whose hash is a multiple of ``part_words``, so parts have about
    so many words and an edit changes only the parts around it.  A paragraph's
    repeats are told apart by their number.
    """

    def __init__(self, text: str, part_words: int = 8):
        self.text, self.part_words, self.tables = text, part_words, {}

    @cached_property
    def digests(self) -> np.ndarray:
        import xxhash

        parts: Counter[str] = Counter()
        for line in self.text.split("\n"):
            words = line.split()
            ends = [i for i, word in enumerate(words, 1) if xxhash.xxh32_intdigest(word) % self.part_words == 0] if len(words) > self.part_words else []
            parts.update(" ".join(words[i:j]) for i, j in pairwise([0, *ends, len(words)]) if i < j)
        found = [xxhash.xxh64_intdigest(part, k) for part, n in parts.items() for k in range(n)]
        return with_check(np.array(found, np.uint64))

    def table(self, cells: int) -> tuple[np.ndarray, np.ndarray]:
        if cells not in self.tables:
            at, sums = places(self.digests, cells), np.zeros(cells, np.uint64)
            np.bitwise_xor.at(sums, at, np.repeat(self.digests, 3))
            self.tables[cells] = np.bincount(at, minlength=cells), sums
        return self.tables[cells]

    @property
    def fingerprint(self) -> str:
        counts, sums = self.table(CELLS)
        return base64.b64encode(counts.astype("<u2").tobytes() + sums.astype("<u8").tobytes()).decode()


def places(digests: np.ndarray, cells: int) -> np.ndarray:
    """Three cells for each digest in turn, one in each third of the table."""
    third = cells // 3
    within = (np.multiply.outer(digests, MIX) >> np.uint64(24)) % np.uint64(third)
    return (within.astype(np.int64) + np.arange(0, cells, third)).ravel()


def peel(counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """The digests in a difference of tables and the side of each (1 or -1); None if some stay locked."""
    counts, sums, found, sides = counts.copy(), sums.copy(), [], []
    while True:
        single = np.flatnonzero((np.abs(counts) == 1) & (sums != 0))
        single = single[with_check(sums[single]) == sums[single]]
        if not single.size:
            break
        digests, first = np.unique(sums[single], return_index=True)
        side = counts[single][first]
        at = places(digests, len(counts))
        np.subtract.at(counts, at, np.repeat(side, 3))
        np.bitwise_xor.at(sums, at, np.repeat(digests, 3))
        found.append(digests)
        sides.append(side)
        if sum(map(len, found)) > len(counts):
            return None
    if counts.any() or sums.any():
        return None
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.concatenate([np.zeros(0, np.int64), *sides])


def difference(a: Paragraphs, b: Paragraphs) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the paragraphs that only one text has, with 1 for ``a`` and -1 for ``b``."""
    cells = CELLS
    while True:
        (n, x), (m, y) = a.table(cells), b.table(cells)
        counts = n - m
        found = peel(counts, x ^ y)
        if found is not None:
            return found
        # Three times the number of digests, on average: each adds 1 or -1 to three cells.
        squares, cells = int((counts ** 2).sum()), cells * 4
        while cells * 2 < squares:
            cells *= 4


def likeness(a: Paragraphs, b: Paragraphs) -> float:
    """Shared paragraphs by all paragraphs of the two texts; 1 for two texts without any."""
    both = len(a.digests) + len(b.digests)
    differ = len(difference(a, b)[0])
    return (both - differ) / (both + differ) if both else 1.0


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare(doc_id: int, text: Paragraphs, following: Paragraphs) -> tuple:
    half = len(text.text) // 2
    edited = Paragraphs(text.text[: len(text.text) - half] + following.text[:half])
    return (doc_id, len(text.text), hashlib.sha256(edited.text.encode()).hexdigest(), text.fingerprint, edited.fingerprint,
            likeness(text, edited), likeness(text, following))


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                      ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
PLACED = pa.schema([*COMPARED, ("part", pa.int32()), ("place", pa.string()), ("text", pa.string())])


def compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one after it in the partition; the outermost texts are handed on."""
    from pyspark import TaskContext

    part, held = TaskContext.get().partitionId(), None
    for batch in batches:
        rows = []
        for doc_id, raw in zip(batch.column("doc_id").to_pylist(), read_texts(batch), strict=True):
            text = Paragraphs(raw.decode())
            if held:
                rows.append((*compare(*held, text), part, "done", None))
            else:
                rows.append((doc_id, *[None] * 6, part, "first", text.text))
            held = doc_id, text
        if rows:
            yield batch_of(rows, PLACED)
    if held:
        yield batch_of([(held[0], *[None] * 6, part, "last", held[1].text)], PLACED)


def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, following = ([Paragraphs(x.decode()) for x in read_texts(batch, c)] for c in ("text", "following"))
        rows = [compare(*x) for x in zip(batch.column("doc_id").to_pylist(), texts, following, strict=True)]
        if rows:
            yield batch_of(rows, COMPARED)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, and how alike they are.

    The edited text has its second half replaced by the start of the next
    document's (by falling id; after the last comes the first).  Columns:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``.  NULL is the empty
    text; repeated ids follow each other by text; a single row is its own next.

    The texts are shuffled once, by ranges of ids.  Only the first and last
    text of each range are needed elsewhere; they are joined afterwards.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(F.desc("doc_id"))
               .sortWithinPartitions(F.desc("doc_id"), "text"))
    placed = stored(ordered.mapInArrow(compare_in_order, f"{RESULT}, part int, place string, text string"), "versions")
    firsts, lasts = (placed.where(F.col("place") == x).select("part", "doc_id", "text") for x in ("first", "last"))
    turn = Window.orderBy("part")
    following = firsts.select("part", F.lead("part").over(turn).alias("next"), F.min("part").over(Window.partitionBy()).alias("start"))
    following = following.select("part", F.coalesce("next", "start").alias("next"))
    pairs = lasts.join(following, "part").join(firsts.select(F.col("part").alias("next"), F.col("text").alias("following")), "next")
    return (placed.where("place = 'done'").select(*COMPARED.names)
            .unionByName(pairs.select("doc_id", "text", "following").mapInArrow(compare_pairs, RESULT)))


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    return compare_versions(documents(spark, folder))
