from __future__ import annotations

import hashlib

import numpy as np
import pytest

from fraudmart.llm.exact_dedup import copy_groups, drop_copies, may_repeat, repeated_cells
from tests.llm.odd_rows import no_documents, odd_documents


@pytest.mark.parametrize("max_cells", [1 << 10, 1 << 26])
def test_groups_equal_brute_force(spark, max_cells):
    docs = odd_documents(spark, ["copy"] * 30).repartition(5)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    expected = sorted((i, max(a for a, b in rows if b == t), sum(b == t for _, b in rows), i == max(a for a, b in rows if b == t),
                       hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    assert sorted(map(tuple, copy_groups(docs, max_cells).collect())) == expected
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {x[0] for x in expected if x[3]}


def test_filter_finds_every_repeat_and_passes_most_others(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) as key", "id").unionAll(spark.range(100).selectExpr("xxhash64(id) as key", "id")).repartition(7)
    bits = repeated_cells(keys, 1 << 16)
    found = {r.id for r in keys.where(may_repeat(spark, bits)).select("id").collect()}
    assert set(range(100)) <= found and len(found) < 400
    assert isinstance(bits, np.ndarray) and bits.size == (1 << 16) // 8


def test_empty_table(spark):
    assert copy_groups(no_documents(spark)).isEmpty()
