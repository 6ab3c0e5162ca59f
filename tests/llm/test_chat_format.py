from __future__ import annotations

import random

from pyspark.sql import functions as F

from fraudmart.llm.chat_format import best_branches, escaped, format_conversations, formatted_text, learned_text, turn_lines, unescaped

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, branch string, node long"


def reply_trees():
    """Made-up trees: a long chain, bushes, a missing parent, two messages that answer each other."""
    draw = random.Random(3)
    rows = [(1, i, i - 1 if i else None, "assistant" if i % 2 else "user", f"t{i}", 1.0, "x", 0) for i in range(70)]
    for tree in (2, 3, None):
        rows += [(tree, i, draw.randrange(i) if i else None, draw.choice(["user", "assistant", None, "a\nb<|"]),
                  draw.choice(["<|im_end|>", "", None, "<\\|x", "<\\\\|<|<", "hé"]), draw.choice([None, 0.5, 1.0, -2.0]), "x", 0) for i in range(40)]
    return rows + [(4, 1, 99, "user", "lost parent", None, "x", 0), (5, 1, 2, "user", "a", 1.0, "x", 0), (5, 2, 1, "user", "b", 1.0, "x", 0)]


def paths_of(rows, branches):
    """Every tree's best paths, found by walking up from each leaf."""
    found = {}
    for tree in {r[0] for r in rows} - {None}:
        nodes = {r[1]: r for r in rows if r[0] == tree}
        ranked = []
        for leaf in nodes.keys() - {r[2] for r in nodes.values()}:
            path = [leaf]
            while nodes[path[-1]][2] in nodes:
                path.append(nodes[path[-1]][2])
            ranked.append((-sum(nodes[n][5] or 0 for n in path), leaf, [nodes[n] for n in reversed(path)]))
        for k, (_, leaf, path) in enumerate(sorted(ranked, key=lambda x: x[:2])[:branches], 1):
            found[tree, k, leaf] = path
    return found


def test_best_branches_equal_a_walk_from_each_leaf(spark):
    rows = [r for r in reply_trees() if r[0] is not None]
    expected = paths_of(rows, 3)
    got = best_branches(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert {(r.tree_id, r.branch, r.leaf_id, r.position, r.message_id) for r in got} == {
        (*key, at, m[1]) for key, path in expected.items() for at, m in enumerate(path, 1)}
    assert len(got) == sum(map(len, expected.values())) and all(tree != 5 for tree, *_ in expected)


def test_formatted_turns_can_be_read_back(spark):
    rows = [r for r in reply_trees() if r[0] is not None]
    expected = paths_of(rows, 2)
    told = format_conversations(spark.createDataFrame(rows, SCHEMA), 2).select(
        "*", formatted_text().alias("formatted"), learned_text().alias("learned")).withColumn("lines", turn_lines(F.col("formatted")))
    got = {(r.tree_id, r.branch, r.leaf_id): r for r in told.collect()}
    assert got.keys() == expected.keys()
    for key, path in expected.items():
        assert got[key].lines == "".join(f"{m[3] or ''}\n{m[4] or ''}\n" for m in path)
        assert got[key].learned == "".join(m[4] or "" for m in path if m[3] == "assistant")
        assert got[key].n_turns == got[key].formatted.count("<|im_start|>") == got[key].formatted.count("<|im_end|>") == len(path)


def test_escaping_is_reversible(spark):
    texts = ["<|", "<\\|", "<<\\\\||", "\\<|\\", "|<", "<" * 50 + "|", "a<\\b|", "$1<|$1"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e")).withColumn("u", unescaped(F.col("e")))
    assert all(r.u == r.t and "<|" not in r.e for r in rows.collect())


def test_repeated_and_nameless_messages(spark):
    rows = [(1, i, i - 1 if i else None, "user", f"t{i}", 1.0, "x", 0) for i in range(9)]
    once = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    again = [*rows * 3, (None, 1, None, "user", "no tree", 1.0, "x", 0), (1, None, 3, "user", "no id", 1.0, "x", 0)]
    assert format_conversations(spark.createDataFrame(again, SCHEMA)).collect() == once and once[0].n_turns == 9


def test_no_messages(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()
