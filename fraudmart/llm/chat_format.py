"""Reply trees as chat texts: the best-scored branches, each formatted as one conversation.

A reply tree is a table of messages that name their parent.  Self-joins on
ever longer jumps (to the parent, the grandparent, the fourth ancestor, ...)
give every message its path's length and score in a number of rounds that
grows with the logarithm of the depth.  The same jumps, taken from long to
short, then list the messages of the chosen paths; no step handles more rows
than the paths have messages.

The template is ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each turn.
Inside roles and texts ``<|`` is written ``<\\|``, and any backslashes that
already stand between the two characters get one more, so that a text can
neither forge a control string nor lose one: :func:`unescaped` gives it back.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.plans.storage import stored

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def ancestor_jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Jumps towards the root, and every message's path from it.

    The k-th table of jumps holds, for the messages that deep, the ancestor
    2^k steps ``up``.  The second result has each message's ``parent``, and the
    ``depth`` and ``score`` summed over its path.  Only messages whose path is
    not complete take part in a round.
    """
    nodes = (messages.where("tree_id is not null and message_id is not null").groupBy("tree_id", F.col("message_id").alias("node"))
             .agg(F.min("parent_id").alias("up"), F.coalesce(F.min("score").cast("double"), F.lit(0.0)).alias("score"),
                  F.lit(1).cast("long").alias("depth")))
    known = nodes.select("tree_id", F.col("node").alias("up"), F.lit(True).alias("_known"))
    reached = stored(nodes.join(known, ["tree_id", "up"], "left").withColumn("up", F.when(F.col("_known"), F.col("up")))
                     .select("tree_id", "node", "up", F.col("up").alias("parent"), "score", "depth"), "jumps")
    complete, steps, rows, jumps = reached.where("up is null"), 1, reached.count(), []
    while steps <= rows and not (open_ := reached.where("up is not null")).isEmpty():
        jumps.append(open_.select("tree_id", "node", "up"))
        further = complete.unionByName(open_).select("tree_id", F.col("node").alias("up"), F.col("up").alias("_up"),
                                                     F.col("score").alias("_score"), F.col("depth").alias("_depth"))
        reached = stored(open_.join(further, ["tree_id", "up"]).select(
            "tree_id", "node", F.col("_up").alias("up"), "parent", (F.col("score") + F.col("_score")).alias("score"),
            (F.col("depth") + F.col("_depth")).alias("depth")), "jumps")
        complete = complete.unionByName(reached.where("up is null"))
        steps *= 2
    return jumps, complete


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best paths from root to leaf.

    Columns: ``tree_id``, ``branch`` (1 for the path with the highest sum of
    scores; ties go to the smaller leaf), ``leaf_id``, ``position`` (from 1)
    and ``message_id``.
    """
    jumps, paths = ancestor_jumps(messages)
    parents = paths.where("parent is not null").select("tree_id", F.col("parent").alias("node")).distinct()
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "node")
    paths = (paths.join(parents, ["tree_id", "node"], "left_anti")
             .withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
             .select("tree_id", "branch", F.col("node").alias("leaf_id"), "node", F.col("depth").alias("position")))
    for k, jump in reversed([*enumerate(jumps)]):
        above = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("node"), (F.col("position") - (1 << k)).alias("position")))
        both = F.array_compact(F.array(F.struct("node", "position"), above))
        paths = paths.join(jump, ["tree_id", "node"], "left").select("tree_id", "branch", "leaf_id", F.inline(both))
    return paths.withColumnRenamed("node", "message_id")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``tree_id``, ``branch``, ``leaf_id``, ``n_turns``, ``pieces``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are ignored.
    ``pieces`` cuts the formatted conversation into structs of ``text`` and
    ``loss``: a model learns from the pieces under the loss mask, which are
    the assistant's texts, and only reads the others.

    A message whose parent is NULL or missing begins a tree of its own under
    the same ``tree_id``.  NULL roles and texts count as empty, NULL scores as
    zero.  Messages that answer each other in a circle hang on no root and
    belong to no path, nor do those without a tree or an id.  Rows that repeat
    an id are one message: the smallest parent, score, and role with text
    count.  An empty table gives no rows.
    """
    turn = F.struct("position", F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEPARATOR)).alias("head"),
                    escaped(F.col("text")).alias("text"), F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("loss"))
    texts = messages.groupBy("tree_id", "message_id").agg(F.min(F.struct("role", "text")).alias("said")).select("tree_id", "message_id", "said.*")
    turns = (best_branches(messages, branches).join(texts, ["tree_id", "message_id"])
             .groupBy("tree_id", "branch", "leaf_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        piece(t["head"], F.lit(False)), piece(t["text"], t["loss"]), piece(F.lit(END), F.lit(False)))))
    return turns.select("tree_id", "branch", "leaf_id", F.size("turns").cast("long").alias("n_turns"), pieces.alias("pieces"))


def formatted_text(pieces: str = "pieces") -> Column:
    """The whole conversation as the model sees it."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned_text(pieces: str = "pieces") -> Column:
    """All text under the loss mask in its original form, nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def turn_lines(formatted: Column) -> Column:
    """Role and text of every turn, read from a formatted conversation, each followed by a line feed."""
    ends = F.replace(F.replace(formatted, F.lit(SEPARATOR), F.lit("\n")), F.lit(END), F.lit("\n"))
    return unescaped(F.replace(ends, F.lit(START), F.lit("")))
