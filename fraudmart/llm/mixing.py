"""Mix sources to target weights in blocks of equally many words.

The documents of a source, in a fixed pseudorandom order, are read as one run
of words and cut into blocks.  A source fills as many slots of the mix as its
target needs.  A pseudorandom permutation deals all slots out to the output
shards, so a shard's counts per source are a multinomial draw given the
sources' totals; without that condition small sources would miss their targets
by the noise of the draw.  A source's n-th slot takes a block by a permutation
of the source's blocks, a new one for each pass over the source.
Slots and documents meet in a join on the block's number.

Everything is built of DataFrame functions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudmart.llm.documents import documents
from fraudmart.plans.storage import stored

RUN = 4096


def permuted(x: Column, n: Column, *key: Column, rounds: int = 16) -> Column:
    """A keyed pseudorandom permutation of the numbers 0 to n - 1.

    Each round pairs every number with another one and swaps a pair or not by
    a hash of its larger member, which works for any n.
    """

    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, r), n) - x, n)
        return F.when(F.xxhash64(*key, r, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, range(rounds))), x.cast("long"), swap)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, passes: int = 2) -> DataFrame:
    """One row per source of ``sized`` (``source``, ``size``): ``source_no``, ``docs``, ``source_size``, ``target``.

    Sources in the order of their names, NULL last, take the weights in turn
    and share ``share`` times all words.  No target exceeds ``passes`` times
    its source; what is left over goes to the others by weight.  The windows
    see one row per source.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.asc_nulls_last("source"))
    by_fill = Window.orderBy("fill", "source_no")
    totals = sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    numbered = totals.select("*", F.row_number().over(by_name).alias("source_no"), (passes * F.col("source_size")).alias("most"),
                             (share * F.sum("source_size").over(everything)).alias("words"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") - 1) % len(weights) + 1)
    filled = numbered.withColumn("weight", weight).withColumn("fill", F.col("most") / F.col("weight"))
    # Words per unit of weight if just the sources before this one are used up; the largest is the level that holds.
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("words") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return filled.withColumn("level", level).select(
        "source", "source_no", "docs", "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def mix_slots(sources: DataFrame, block_words: int = 64, shard_blocks: int = 8192, seed: int = 1) -> DataFrame:
    """The mix as slots: ``shard``, ``place`` in it, ``source_no``, ``block`` of the source."""
    blocks = F.ceil(F.col("source_size") / block_words)
    used = (sources.where("source_size > 0").withColumn("blocks", blocks)
            .withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")).where("slots > 0"))
    numbered = used.select(
        "source_no", "blocks", "slots", F.sum("slots").over(Window.partitionBy()).alias("all"),
        (F.sum("slots").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)) - F.col("slots")).alias("first"))
    runs = numbered.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / RUN))))
    # An explicit number: the few rows that leave here become thousands each.
    runs = runs.repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "run")
    slots = runs.withColumn("slot", F.explode(F.sequence(F.col("run") * RUN, F.least((F.col("run") + 1) * RUN, F.col("slots")) - 1)))
    key = F.lit(seed)
    place = permuted(F.col("first") + F.col("slot"), F.col("all"), key)
    turn = F.floor(F.col("slot") / F.col("blocks"))
    return slots.select("source_no", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), key, F.col("source_no"), turn).alias("block"),
                        place.alias("at")).select(
        F.floor(F.col("at") / shard_blocks).alias("shard"), (F.col("at") % shard_blocks).alias("place"), "source_no", "block")


def words_taken(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, passes: int = 2,
                block_words: int = 64, seed: int = 1) -> DataFrame:
    """What the mix takes of each document.

    Columns: ``doc_id``, ``size`` in words, ``source_size``, ``target`` of its
    source, and ``taken``, the words taken with repeats, at most ``passes``
    times the size.  NULL and empty texts have size 0 and are never taken;
    NULL is a source of its own; repeated rows count each.  Equal input and
    seed give an equal mix.

    A document's place in its source is a running sum in two steps, over the
    square root of the source's rows each, so no source ends in one task.
    """
    taken, sources = rows_taken(docs, weights, share, passes, block_words, seed)
    return taken.join(sources.select("source_no", "source_size", "target"), "source_no").select(
        "doc_id", "size", "source_size", "target", "taken")


def rows_taken(docs: DataFrame, weights: tuple[float, ...], share: float, passes: int, block_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``size``, ``source_no`` and ``taken`` of each row, and the sources with their targets."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                   .withColumn("row", F.monotonically_increasing_id()), "sizes")
    sources = stored(source_targets(sized, weights, share, passes), "sources")
    s = sources.select(F.col("source").alias("_source"), "source_no", "docs")
    chunk = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.sqrt("docs")))
    dealt = sized.join(s, sized.source.eqNullSafe(s._source)).select("row", "doc_id", "size", "source_no", chunk.alias("chunk"))
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    starts = (dealt.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
              .select("source_no", "chunk", (F.sum("words").over(earlier) - F.col("words")).alias("chunk_start")))
    inside = Window.partitionBy("source_no", "chunk").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = (dealt.withColumn("end", F.sum("size").over(inside)).join(starts, ["source_no", "chunk"])
              .withColumn("end", F.col("end") + F.col("chunk_start")).withColumn("start", F.col("end") - F.col("size")))
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)
    pieces = placed.withColumn("block", F.explode(F.when(F.col("size") > 0, F.sequence(first, last)).otherwise(F.array(F.lit(-1).cast("long")))))
    words = F.least("end", (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)
    times = mix_slots(sources, block_words, seed=seed).groupBy("source_no", "block").agg(F.count("*").alias("times")).hint("merge")
    taken = (pieces.select("row", "doc_id", "size", "source_no", "block", words.alias("words")).join(times, ["source_no", "block"], "left")
             .groupBy("row", "doc_id", "size", "source_no").agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken")))
    return taken, sources


def copies_of_long(sources: DataFrame, long: DataFrame, passes: int) -> DataFrame:
    """Whole copies of each source's long documents, and the words ``left`` to its short ones.

    From the longest on, a document gets the copies that the remaining words
    call for, rounded up or down by a fixed draw, unless the documents after
    it could then not make up the difference.
    """
    by_length = long.groupBy("source_no").agg(F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("long"))

    def place(done: Column, doc: Column) -> Column:
        size, left, after = doc["size"], done["left"], done["rest"] - doc["size"]
        draw = F.pmod(F.xxhash64(F.lit(7), doc["doc_id"]), F.lit(1 << 20)) / (1 << 20)
        fewest, most = F.ceil((left - passes * after) / size), F.floor(left / size)
        short_of, beyond = left - most * size - passes * after, (most + 1) * size - left
        copies = (F.when(fewest <= most, F.least(most, F.greatest(fewest, F.floor(left / done["rest"] + draw))))
                  .when(short_of <= beyond, most).otherwise(most + 1))
        copies = F.least(F.lit(passes), F.greatest(F.lit(0), copies)).cast("long")
        return F.struct((left - copies * size).alias("left"), after.alias("rest"),
                        F.concat(done["copies"], F.array(F.struct(doc["doc_id"].alias("doc_id"), copies.alias("copies")))).alias("copies"))

    none = F.array().cast(f"array<struct<doc_id:{long.schema['doc_id'].dataType.simpleString()},copies:bigint>>")
    start = F.struct(F.col("target").alias("left"), F.col("source_size").alias("rest"), none.alias("copies"))
    return (sources.where("source_size > 0").join(by_length, "source_no", "left")
            .select("source_no", F.when(F.col("long").isNull(), start).otherwise(F.aggregate("long", start, place)).alias("done"))
            .select("source_no", "done.left", "done.copies"))


def copies_of_short(short: DataFrame, left: DataFrame, passes: int) -> DataFrame:
    """Whole copies of the short documents, which together have the words ``left`` to their source.

    What the mix takes of them is raised or lowered to that sum.  A running sum
    of it, over documents of falling size, is rounded, so errors cancel out.
    It is formed in two steps like a document's place in its source.
    """
    unit = 1 << 20
    classed = short.withColumn("class", -F.floor(4 * F.log2("size")))
    classes = classed.groupBy("source_no", "class").agg(F.count("*").alias("docs"), F.sum("size").alias("size"), F.sum("taken").alias("taken"))
    source = Window.partitionBy("source_no")
    sums = classes.select("source_no", "class", "docs", (passes * F.sum("size").over(source)).alias("room"), F.sum("taken").over(source).alias("sum"))
    # Stored, so that its small size is known and the documents need not be dealt out by class to meet it.
    sums = stored(sums.join(left, "source_no").withColumn("left", F.greatest(F.lit(0.0), F.least("left", "room"))), "size-classes")
    rate = F.col("taken") / F.col("size")
    raised = passes - (passes - rate) * (F.col("room") - F.col("left")) / F.greatest(F.lit(1), F.col("room") - F.col("sum"))
    wanted = F.when(F.col("left") <= F.col("sum"), rate * F.col("left") / F.greatest(F.lit(1), "sum")).otherwise(raised)
    order = F.xxhash64(F.lit(11), "doc_id")
    dealt = classed.join(sums, ["source_no", "class"]).select(
        "source_no", "doc_id", "class", order.alias("order"), F.pmod(order, F.ceil(F.sqrt("docs"))).alias("chunk"), F.round(wanted * unit).cast("long").alias("wanted"))
    earlier = Window.partitionBy("source_no").orderBy("class", "chunk").rowsBetween(Window.unboundedPreceding, 0)
    starts = (dealt.groupBy("source_no", "class", "chunk").agg(F.sum("wanted").alias("all"))
              .select("source_no", "class", "chunk", (F.sum("all").over(earlier) - F.col("all") + unit // 2).alias("start")))
    inside = Window.partitionBy("source_no", "class", "chunk").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.col("end")
    return (dealt.withColumn("end", F.sum("wanted").over(inside)).join(starts, ["source_no", "class", "chunk"])
            .select("source_no", "doc_id", (F.floor(end / unit) - F.floor((end - F.col("wanted")) / unit)).alias("copies")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, passes: int = 2,
                    block_words: int = 64, seed: int = 1, long_part: int = 1000) -> DataFrame:
    """The documents as the mix repeats or leaves them; columns unchanged.

    Texts stay whole, so what the mix takes of each is rounded to whole copies,
    at most ``passes``.  Documents of more than 1 / ``long_part`` of their
    source, of which there are fewer than ``long_part``, are rounded first, and
    the short ones make up the difference to the source's target.  Rows with
    the same id and source are repeated together.
    """
    taken, sources = rows_taken(docs, weights, share, passes, block_words, seed)
    sized = stored(taken.where("size > 0").groupBy("source_no", "doc_id").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
                   .join(sources.select("source_no", (F.col("source_size") / long_part).alias("limit")), "source_no")
                   .withColumn("long", F.col("size") > F.col("limit")).drop("limit"), "taken")
    long = stored(copies_of_long(sources, sized.where("long"), passes), "long-documents")
    copies = (long.select("source_no", F.explode("copies").alias("doc")).select("source_no", "doc.doc_id", "doc.copies")
              .unionByName(copies_of_short(sized.where("not long"), long.select("source_no", "left"), passes)).where("copies > 0"))
    copies = copies.join(sources.select("source_no", F.col("source").alias("_source")), "source_no").select(
        F.col("doc_id").alias("_id"), "_source", F.col("copies").alias("_copies"))
    return (docs.join(copies, docs.doc_id.eqNullSafe(copies._id) & docs.source.eqNullSafe(copies._source))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    return words_taken(documents(spark, folder))
