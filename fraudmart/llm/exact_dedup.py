"""Exact duplicates: a two-pass Bloom filter keeps unique texts out of the shuffle.

The first pass inserts the hash of every text into a filter whose cells count
to two.  The second looks each hash up again: only if all of its cells were
hit twice can the text occur twice.  Those rows alone are grouped by their
digest; all others pass straight through.  A false alarm of the filter costs a
little shuffling and never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm.documents import documents
from fraudmart.plans.storage import stored

PROBES = 3
SEGMENT = 1 << 15


def cells_of(keys: np.ndarray, cells: int) -> np.ndarray:
    """The filter cells of each 64-bit hash, one row per probe; ``cells`` is a power of two."""
    keys = keys.astype(np.int64).view(np.uint64)
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return np.stack([((keys + np.uint64(i) * step) & np.uint64(cells - 1)).astype(np.int64) for i in range(PROBES)])


def repeated_cells(hashed: DataFrame, cells: int) -> np.ndarray:
    """Bits of the filter cells that the column ``key`` hits at least twice."""

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(cells, np.uint8)
        for batch in batches:
            at, n = np.unique(cells_of(batch.column("key").to_numpy(zero_copy_only=False), cells), return_counts=True)
            hits[at] = np.minimum(2, hits[at] + np.minimum(2, n))
        segments = hits.reshape(-1, min(SEGMENT, cells))
        for k in np.flatnonzero(segments.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "once": [np.packbits(segments[k] > 0).tobytes()],
                                              "twice": [np.packbits(segments[k] > 1).tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, once, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                if k in merged:
                    seen, again = merged[k]
                    once, twice = seen | once, again | twice | (seen & once)
                merged[k] = once, twice
        for k, (_, twice) in merged.items():
            if twice.any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "twice": [twice.tobytes()]})

    parts = hashed.select("key").mapInArrow(insert, "segment int, once binary, twice binary")
    bits = np.zeros((max(1, cells // SEGMENT), min(SEGMENT, cells) // 8), np.uint8)
    for row in parts.repartition("segment").mapInArrow(merge, "segment int, twice binary").toLocalIterator():
        bits[row.segment] = np.frombuffer(row.twice, np.uint8)
    return bits.reshape(-1)


def may_repeat(spark: SparkSession, bits: np.ndarray) -> Column:
    """Condition on ``key``: all of its cells were hit twice."""
    shared = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def look_up(keys):
        import pandas as pd

        at = cells_of(keys.to_numpy(), shared.value.size * 8)
        return pd.Series((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=0))

    return look_up("key")


def copy_groups(docs: DataFrame, max_cells: int = 1 << 26) -> DataFrame:
    """Each document with its group of equal texts, one row per input row.

    Columns: ``doc_id``, ``keep_id`` (the largest id of the group, which
    stays), ``group_size``, ``kept``, ``text_sha256``.  NULL equals the empty
    text.  Rows that repeat both id and text count each and are kept together.
    An empty table gives no rows.

    The filter has 16 cells a document up to ``max_cells`` (8 MB of bits to
    broadcast).  Beyond four million documents more of them take the shuffle,
    where each is an id and a digest, and the result stays exact.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = stored(docs.select("doc_id", F.xxhash64(text).alias("key"), F.unhex(F.sha2(text, 256)).alias("digest")), "hashed")
    cells = 1 << int(np.clip(np.ceil(np.log2(16 * max(1, hashed.count()))), 10, np.log2(max_cells)))
    candidate = may_repeat(docs.sparkSession, repeated_cells(hashed, cells))
    marked = stored(hashed.select("doc_id", "digest", candidate.alias("candidate")), "marked")
    groups = stored(marked.where("candidate").groupBy("digest")
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"), "groups")
    hits = marked.where("candidate").select("doc_id", "digest").join(groups, "digest", "left")
    alone = marked.where("not candidate").select(
        "digest", "doc_id", F.lit(None).cast("long").alias("keep_id"), F.lit(None).cast("long").alias("group_size"))
    keep = F.coalesce("keep_id", "doc_id")
    return alone.unionByName(hits).select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without those whose text a larger id repeats; columns unchanged."""
    dropped = copy_groups(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    return copy_groups(documents(spark, folder))
