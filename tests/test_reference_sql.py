"""Each job with a reference query returns the same multiset of rows at sf0.01."""

from __future__ import annotations

import pytest

from fraudmart.plans import loads, rules
from fraudmart.plans.reference_sql import names, reference_sql
from tests.compare import assert_same, duckdb_rows, spark_rows


def test_terminal_snapshot_key_check_matches_reference(spark, sf001):
    from fraudmart.plans import terminals
    got = spark_rows(terminals.terminal_snapshot_key_check(spark, sf001))
    want = duckdb_rows(sf001, reference_sql("terminal_snapshot_key_check"))
    assert_same(got, want)
