"""Which conversations begin alike: a trie of turns with totals of every subtree.

Conversations that start with the same turns share the nodes of those turns.
Totals over subtrees come from parallel tree contraction.  Each round first
rakes the leaves into their parents and then compresses chains: about every
other node with a single child is taken out and remembered beside that child.
Rounds grow with the logarithm of the number of nodes, whatever the shape.
Taken back in reverse order, the removed chain nodes get their totals from
their children's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.plans.storage import stored

#: Members are joined to texts in pieces of at most this many ids, as a power of two.
ID_BITS = 12


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's prefixes of 0, 1, 2, ... turns, one row each.

    ``node`` identifies the sequence of turns: two 64-bit hashes of every
    (depth, role, text), combined by exclusive or, so that a running window
    gives them all.  ``parent`` is the node one turn shorter.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = (turns.where("conv_id is not null")
                .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
                .withColumn("depth", F.row_number().over(order).cast("long")))
    hashed = numbered.select("conv_id", "depth", F.octet_length("text").cast("long").alias("n_bytes"),
                             *(F.xxhash64(F.lit(seed), "depth", "role", "text").alias(f"h{seed}") for seed in (1, 2)))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    node = hashed.withColumns({f"n{i}": F.bit_xor(f"h{i}").over(so_far) for i in (1, 2)})
    known = numbered.select("conv_id") if conversations is None else numbered.select("conv_id").unionByName(
        conversations.select("conv_id").where("conv_id is not null"))
    roots = known.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_bytes"),
                                    F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("node"),
                                    F.lit(None).cast("struct<a: long, b: long>").alias("parent"))
    below = node.select("conv_id", "depth", "n_bytes", F.struct(F.col("n1").alias("a"), F.col("n2").alias("b")).alias("node"),
                        F.struct(F.col("n1").bitwiseXOR(F.col("h1")).alias("a"), F.col("n2").bitwiseXOR(F.col("h2")).alias("b")).alias("parent"))
    return roots.unionByName(below)


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and joined by commas.

    Ids are first joined within ranges of 4,096, in parallel.  A digest is then
    fed range by range, so that even a node with very many ids takes little memory.
    """
    ranges = (ends.groupBy("node", F.shiftright("conv_id", ID_BITS).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def feed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        row = lambda: pa.RecordBatch.from_arrays(
            [pa.array([node], pa.struct([("a", pa.int64()), ("b", pa.int64())])), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
        for batch in batches:
            for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if at != node:
                    if digest:
                        yield row()
                    node, digest = at, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
        if digest:
            yield row()

    return (ranges.repartition("node").sortWithinPartitions("node", "range")
            .mapInArrow(feed, "node struct<a: long, b: long>, ends_sha256 string"))


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node's subtree.

    ``nodes`` holds ``node``, ``parent`` (NULL for a root), ``depth`` and the
    values, all long.

    An active node keeps what has been raked into it (``values``) and what the
    chain nodes taken out just above it held (``_above_*``), which its next
    parent is owed.  A chain node is taken out if a bit of its depth is set
    that its parent's has not, so never together with its parent; the bit
    changes from round to round.
    """
    above = {v: f"_above_{v}" for v in values}
    active = stored(nodes.select("node", "parent", "depth", *values, *(F.lit(0).cast("long").alias(a) for a in above.values())).join(
        nodes.select(F.col("node").alias("parent"), F.col("depth").alias("parent_depth")), "parent", "left"), "trie")
    bits = max(1, int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    done, spliced, turn = [], [], 0
    while not active.isEmpty():
        kids = active.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("_kids"))
        marked = stored(active.join(kids.where("node is not null"), "node", "left"), "marked")
        leaves = marked.where("_kids is null")
        done.append(leaves.select("node", *values))
        raked = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("_raked"), *(F.sum(F.col(v) + F.col(a)).alias(f"_sum_{v}") for v, a in above.items()))
        zero = F.lit(0).cast("long")
        rest = stored(marked.where("_kids is not null").join(raked, "node", "left").select(
            "node", "parent", "depth", "parent_depth", *above.values(), (F.col("_kids") - F.coalesce("_raked", zero)).alias("_kids"),
            *((F.col(v) + F.coalesce(f"_sum_{v}", zero)).alias(v) for v in values)), "rest")
        bit = lambda c: F.shiftright(c, turn % bits).bitwiseAND(1)
        out = (F.col("_kids") == 1) & F.col("parent").isNotNull() & (bit("depth") == 1) & (bit("parent_depth") == 0)
        taken = rest.where(out).select(
            F.col("node").alias("parent"), F.lit(True).alias("_taken"), F.col("parent").alias("_parent"), F.col("parent_depth").alias("_depth"),
            *(F.col(v).alias(f"_held_{v}") for v in values), *(F.col(a).alias(f"_over{a}") for a in above.values()))
        joined = stored(rest.where(~out).drop("_kids").join(taken, "parent", "left"), "joined")
        spliced.append(joined.where("_taken").select("node", F.col("parent").alias("_chain"), *((F.col(f"_held_{v}") + F.col(a)).alias(f"_held_{v}") for v, a in above.items())))
        active = joined.select(
            "node", F.when(F.col("_taken"), F.col("_parent")).otherwise(F.col("parent")).alias("parent"), "depth", *values,
            *((F.col(a) + F.when(F.col("_taken"), F.col(f"_held_{v}") + F.col(f"_over{a}")).otherwise(zero)).alias(a) for v, a in above.items()),
            F.when(F.col("_taken"), F.col("_depth")).otherwise(F.col("parent_depth")).alias("parent_depth"))
        turn += 1
    totals = None
    for leaves, chain in zip(reversed(done), reversed(spliced), strict=True):
        later = leaves if totals is None else totals.unionByName(leaves)
        back = later.join(chain, "node").select(F.col("_chain").alias("node"), *((F.col(v) + F.col(f"_held_{v}")).alias(v) for v in values))
        totals = stored(later.unionByName(back), "totals")
    return nodes.select("node", *values) if totals is None else totals


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node, that is per distinct sequence of first turns.

    Columns: ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (of the
    subtree), ``saved_tokens`` (bytes of text in the subtree that need not be
    processed again for further conversations) and ``ends_sha256`` (digest of
    the ids of the conversations that end here).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken in order, NULL first and ties by role and
    text; repeated rows are turns of their own.  NULL roles and texts count as
    empty; rows without a ``conv_id`` are left out.  ``conversations`` may name
    further conversations, which have no turn and end at the root.  Without any
    conversation there are no rows.
    """
    rows = stored(prefixes(turns, conversations), "prefixes")
    nodes = stored(rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes")), "nodes")
    lengths = rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = stored(nodes.join(children, "node", "left").join(ends_digests(lengths), "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "trie-nodes")
    totals = subtree_totals(known.select(
        "node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return known.join(totals, "node").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
