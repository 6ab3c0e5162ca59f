"""Multiset comparison of Spark results with reference rows."""

from __future__ import annotations

import decimal
import math

import duckdb

from fraudmart.sources.tables import INPUT_TABLES


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalized(tuple(r) for r in df.toLocalIterator())


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in [*INPUT_TABLES, "document_edition"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, normalized(rel.fetchall())


def assert_same(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]]):
    assert got[0] == want[0], f"columns differ: {got[0]} vs {want[0]}"
    g, w = got[1], want[1]
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [r for r in g if r not in ws][:5]
        only_w = [r for r in w if r not in gs][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; only in result: {only_g}; "
                             f"only expected: {only_w}")


