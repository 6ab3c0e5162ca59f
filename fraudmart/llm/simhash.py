"""Near-duplicates by SimHash: fingerprints that differ in few bits are linked.

Candidate pairs come from a range join on a grid.  A fingerprint is cut into
32 segments of two bits, and each segment is mapped to its number of set bits.
The Manhattan distance of two such vectors never exceeds the number of
differing bits, so pairs within that distance are a superset of the links.
Written in unary (00, 01, 11) the vector fits a 64-bit number again, and the
Manhattan distance is the number of differing bits of two such numbers.

Vectors at distance 2 or less agree in at least four of six parts of their
coordinates.  Each of the 15 choices of four parts is a grid; two vectors are
compared if they share a cell in any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm.documents import documents, read_texts
from fraudmart.operators.components import connected_components
from fraudmart.plans.storage import stored

EVEN_BITS = 0x5555555555555555
PART_BITS = (10, 10, 10, 10, 12, 12)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, repeats included; 0 if it has no word.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text of fewer words is one shingle.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.array(list(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42))), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle_words) for x in read_texts(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def segment_counts(fp: Column) -> Column:
    """Set bits of each two-bit segment, in unary."""
    upper = F.shiftrightunsigned(fp, 1)
    return F.shiftleft(fp.bitwiseAND(upper).bitwiseAND(F.lit(EVEN_BITS)), 1).bitwiseOR(fp.bitwiseOR(upper).bitwiseAND(F.lit(EVEN_BITS)))


def grid_masks() -> list[int]:
    """For each choice of four of the six parts, the bits of its coordinates, as signed numbers."""
    ends = np.cumsum((0, *PART_BITS)).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:], strict=False)]
    return [m - (1 << 64 if m >> 63 else 0) for m in map(sum, combinations(parts, 4))]


def links_within_two_bits(fps: DataFrame, full_cell: int = 32) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints of ``fp``.

    Fingerprints of near copies crowd into the same cells.  Those in a cell
    of more than ``full_cell`` are linked exactly by another way: each is
    listed under itself and its 64 neighbours at one bit.  Two fingerprints
    differ in at most two bits just if they share such an entry, and no entry
    has more than 65, so the work grows with the number of fingerprints only.
    Two fingerprints may then be linked through a third.
    """
    vector = segment_counts(F.col("fp"))
    keys = F.array(*(F.xxhash64(F.lit(i), vector.bitwiseAND(F.lit(m))) for i, m in enumerate(grid_masks())))
    cells = fps.select("fp", F.explode(keys).alias("cell"))
    shared = stored(cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1"), "cells")
    members = stored(cells.join(shared, "cell"), "members")

    few = members.where(F.col("n") <= full_cell).select("cell", "fp", segment_counts(F.col("fp")).alias("v"))
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.fp") < F.col("b.fp"))
                   & (F.bit_count(F.col("a.v").bitwiseXOR(F.col("b.v"))) <= 2)
                   & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= 2))
    near = F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit((1 << i) - (1 << 64 if i == 63 else 0))) for i in range(64)))
    crowded = members.where(F.col("n") > full_cell).select("fp").distinct()
    entries = (crowded.select("fp", F.explode(near).alias("entry")).groupBy("entry").agg(F.collect_list("fp").alias("fps"))
               .where(F.size("fps") > 1).select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")))
    return pairs.select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).unionByName(entries.where("a <> b"))


def near_copy_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` (hexadecimal) and ``component_id``.

    The component is the smallest id reachable over links of at most two
    differing bits.  NULL and empty texts have fingerprint zero and link like
    any other.  Rows that repeat an id keep one row each.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = connected_components(links_within_two_bits(nodes.select("fp")))
    linked = stored(nodes.join(labels.withColumnRenamed("node", "fp"), "fp"), "linked")
    smallest = stored(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest")
    component = stored(nodes.join(linked.join(smallest, "component").select("fp", "component_id"), "fp", "left")
                       .select("fp", F.coalesce("component_id", "first_id").alias("component_id")), "components")
    return marked.join(component, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One document of each near-copy group, that with the smallest id; columns unchanged."""
    dropped = near_copy_groups(docs, shingle_words).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    return near_copy_groups(documents(spark, folder))
