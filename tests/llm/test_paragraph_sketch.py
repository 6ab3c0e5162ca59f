from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

from fraudmart.llm import paragraph_sketch as sketch
from tests.llm.odd_rows import no_documents, odd_documents


def test_difference_recovers_the_digests():
    draw = random.Random(3)
    for n in (0, 1, 5, 60, 900):
        lines = [f"line {draw.random()}" for _ in range(n)] + ["same"] * 5
        a, b = sketch.Paragraphs("\n".join(lines)), sketch.Paragraphs("\n".join([*lines[n // 3:], "new", "same"]))
        digests, sides = sketch.difference(a, b)
        assert set(digests[sides == 1].tolist()) == set(a.digests.tolist()) - set(b.digests.tolist())
        assert set(digests[sides == -1].tolist()) == set(b.digests.tolist()) - set(a.digests.tolist())
    assert sketch.peel(*sketch.Paragraphs("\n".join(map(str, range(500)))).table(sketch.CELLS)) is None


def test_stored_fingerprints_give_back_fourteen_changes():
    def table(text):
        raw = base64.b64decode(sketch.Paragraphs(text).fingerprint)
        cells = len(raw) // 10
        return np.frombuffer(raw, "<u2", cells).astype(int), np.frombuffer(raw, "<u8", cells, 2 * cells)

    same = [f"line {i}" for i in range(300)]
    (n, x), (m, y) = table("\n".join([*same, *map(str, range(7))])), table("\n".join([*same, *map(str, range(7, 14))]))
    digests, sides = sketch.peel(n - m, x ^ y)
    assert len(digests) == 14 and sides.sum() == 0


def test_early_edits_of_a_long_line_change_few_parts():
    draw = random.Random(5)
    words = [f"w{draw.randrange(3000)}" for _ in range(2000)]
    text = sketch.Paragraphs(" ".join(words))
    for edited in (["new", *words], words[1:], [*words[:9], "new", "words", *words[9:]], words[:5] + words[8:]):
        assert sketch.likeness(text, sketch.Paragraphs(" ".join(edited))) > 0.97


@pytest.mark.parametrize("parts", [1, 6])
def test_documents_equal_brute_force(spark, parts):
    docs = odd_documents(spark, ["one\ntwo\nthree"] * 3)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    got = {r.doc_id: r for r in sketch.compare_versions(docs).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        mine, one, two = got[i], sketch.Paragraphs(text), sketch.Paragraphs(edited)
        common = len(np.intersect1d(one.digests, two.digests))
        union = len(one.digests) + len(two.digests) - common
        assert mine.n_chars == len(text) and mine.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (mine.fingerprint, mine.edited_fingerprint) == (one.fingerprint, two.fingerprint)
        assert mine.near_edited == pytest.approx(common / union if union else 1) and 0 <= mine.near_next <= 1


def test_single_row_and_empty_table(spark):
    one = sketch.compare_versions(spark.createDataFrame([(1, "a\nb")], "doc_id long, text string")).collect()
    assert [r.near_next for r in one] == [1.0]
    assert sketch.compare_versions(no_documents(spark)).isEmpty()
