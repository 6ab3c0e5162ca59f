"""Per-key ordered sequences that stay balanced when one key is huge.

The rules look at each card's transactions in time order: the previous row's
city, the last three results, runs of rejections, quiet gaps.  A plain
``Window.partitionBy(card)`` sends every row of a card to one task, and one
corporate card can carry a large share of all rows.  Spark's adaptive skew
handling splits joins, not window partitions, so the split is done here:

1. Keys with at least ``hot_rows`` rows are found by a partial aggregation;
   only those keys (a bounded list) reach the driver.
2. If there are any, the input is written once, and all else reads that copy.
   Rows of other keys take a plain window.  Rows of hot keys are cut into time
   chunks of ``chunk_seconds``, and windows run per ``(key, chunk)``.
3. A chunk's first rows miss their predecessors in earlier chunks.  The first
   and last ``k`` rows of every hot chunk form a boundary table (at most
   ``2k`` rows per chunk); lags computed over it are exact for chunk heads and
   replace the in-chunk values.  Running counts get per-chunk offsets from a
   prefix sum over chunk totals.

A rule that compares rows only a short time apart needs none of this: its lags
name that time (``within``), every key is cut into cells of a few times that
length, and a row also stands at the head of the next cell if it is close enough
to matter there.  One shuffle does for busy and quiet keys alike.

Results equal those of an unsplit window for any choice of hot keys; the
split only changes how the work is spread.  Rows are ordered by ``order``
ascending with NULLs first; NULL keys form one group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudmart.functions import epoch_seconds
from fraudmart.plans.storage import stored

CHUNK = "__seq_chunk"
POS = "__seq_pos"
COUNT = "__seq_n"
OWN = "__seq_own"
LONG_MIN = -(2 ** 63)
# Length of a cell in times of the span that a lag may reach back: one row in so many is repeated.
CELL_SPANS = 6


@dataclass(frozen=True)
class Sequencing:
    """How rows are grouped and ordered into sequences.

    ``key``: grouping column.  ``order``: sort columns, ascending, NULLs first;
    the first must be the time column ``time_col`` so that time chunks follow
    the order.  ``hot_rows``: rows from which a key is split.  ``chunk_seconds``:
    width of the time chunks of a split key.  All such keys
    are split; there are at most the table's rows divided by ``hot_rows``.
    """

    key: str
    order: tuple[str, ...]
    time_col: str
    hot_rows: int = 1_000_000
    chunk_seconds: int = 60
    hot_keys: tuple | None = field(default=None)

    def with_hot_keys(self, keys) -> "Sequencing":
        return Sequencing(self.key, self.order, self.time_col, self.hot_rows,
                          self.chunk_seconds, tuple(keys))


def find_hot_keys(df: DataFrame, seq: Sequencing) -> list:
    """Keys with at least ``seq.hot_rows`` rows, largest first."""
    rows = (df.groupBy(seq.key).count()
            .filter(F.col("count") >= seq.hot_rows)
            .orderBy(F.col("count").desc())
            .collect())
    return [r[seq.key] for r in rows]


def _is_hot(seq: Sequencing) -> Column:
    keys = list(seq.hot_keys or [])
    if not keys:
        return F.lit(False)
    k = F.col(seq.key)
    values = [v for v in keys if v is not None]
    cond = k.isin(values) if values else F.lit(False)
    if any(v is None for v in keys):
        cond = cond | k.isNull()
    return F.coalesce(cond, F.lit(False))


def resolve_hot_keys(df: DataFrame, seq: Sequencing) -> Sequencing:
    """``seq`` with its hot keys found in ``df`` (once; reuse it for several steps)."""
    if seq.hot_keys is None:
        return seq.with_hot_keys(find_hot_keys(df, seq))
    return seq


_resolve = resolve_hot_keys


def _chunked(df: DataFrame, seq: Sequencing) -> DataFrame:
    secs = epoch_seconds(seq.time_col)
    chunk = F.coalesce(F.floor(secs / F.lit(seq.chunk_seconds)), F.lit(LONG_MIN))
    return df.withColumn(CHUNK, chunk.cast("long"))


def _by_heat(df: DataFrame, seq: Sequencing) -> tuple[DataFrame, DataFrame]:
    """The rows of hot keys and those of all others, from one written copy of ``df``."""
    kept = stored(df, "sequences")
    return kept.filter(_is_hot(seq)), kept.filter(~_is_hot(seq))


def _order_cols(seq: Sequencing) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in seq.order]


def _key_eq(left: DataFrame, right: DataFrame, key: str) -> Column:
    return left[key].eqNullSafe(right[key])


def with_lags(df: DataFrame, seq: Sequencing, lags: dict[str, tuple[str, int]], within: int | None = None) -> DataFrame:
    """Add columns ``name = value of column c, n rows back`` for ``lags = {name: (c, n)}``.

    The lag looks across the whole sequence of the key, as an unsplit window
    would; a missing predecessor gives NULL.  With ``within``, the order must begin
    with the time, and a predecessor that many seconds older or more may
    be missing too; busy keys then need no search and no stitching.
    """
    lagged = lambda rows, w: rows.withColumns({name: F.lag(c, n).over(w) for name, (c, n) in lags.items()})
    if within is not None:
        return _recent_lags(df, seq, within, lagged)
    seq = _resolve(df, seq)
    whole = Window.partitionBy(seq.key).orderBy(*_order_cols(seq))
    if not seq.hot_keys:
        return lagged(df, whole)
    hot, others = _by_heat(df, seq)
    return lagged(others, whole).unionByName(_stitched_lags(hot, seq, lags, lagged))


def _recent_lags(df: DataFrame, seq: Sequencing, within: int, lagged: Callable[[DataFrame, Window], DataFrame]) -> DataFrame:
    """Lags within cells of time; rows near a cell's end are repeated ahead of the next cell's own."""
    cell = lambda later: F.floor((epoch_seconds(seq.time_col) + F.lit(later)) / F.lit(CELL_SPANS * within))
    placed = (df.withColumn(OWN, cell(0))
              .withColumn(CHUNK, F.explode(F.array_distinct(F.array(F.col(OWN), cell(within))))))
    rows = lagged(placed, Window.partitionBy(seq.key, CHUNK).orderBy(*_order_cols(seq)))
    return rows.filter(F.col(CHUNK).eqNullSafe(F.col(OWN))).drop(CHUNK, OWN)


def _stitched_lags(df: DataFrame, seq: Sequencing, lags: dict[str, tuple[str, int]],
                   lagged: Callable[[DataFrame, Window], DataFrame]) -> DataFrame:
    """Lags of hot keys: within each chunk, then over the rows at the chunks' edges."""
    depth = max(n for _, n in lags.values())
    w = Window.partitionBy(seq.key, CHUNK).orderBy(*_order_cols(seq))
    data = lagged(_chunked(df, seq), w)
    w_all = Window.partitionBy(seq.key, CHUNK)
    data = data.withColumns({POS: F.row_number().over(w), COUNT: F.count(F.lit(1)).over(w_all)})
    sources = sorted({c for c, _ in lags.values()})
    boundary = (data.filter((F.col(POS) <= depth) | (F.col(POS) > F.col(COUNT) - depth))
                .select(seq.key, CHUNK, POS, *[c for c in seq.order if c not in sources],
                        *sources))
    w_edge = Window.partitionBy(seq.key).orderBy(F.col(CHUNK), *_order_cols(seq))
    fixes = (boundary
             .withColumns({f"__seq_fix_{name}": F.lag(c, n).over(w_edge)
                           for name, (c, n) in lags.items()})
             .filter(F.col(POS) <= depth)
             .select(seq.key, CHUNK, POS, F.lit(True).alias("__seq_fixed"),
                     *[f"__seq_fix_{name}" for name in lags]))
    d, f = data.alias("d"), fixes.alias("f")
    joined = d.join(f, _key_eq(d, f, seq.key) & (d[CHUNK] == f[CHUNK]) & (d[POS] == f[POS]),
                    "left")
    out = joined.select(
        *[d[c] for c in data.columns if c not in lags and c not in (POS, COUNT, CHUNK)],
        *[F.when(f["__seq_fixed"], f[f"__seq_fix_{name}"]).otherwise(d[name]).alias(name)
          for name in lags])
    return out


def with_running_counts(df: DataFrame, seq: Sequencing, counters: dict[str, Column]) -> DataFrame:
    """Add ``name = number of rows so far (current included) where cond holds``.

    ``counters`` maps output names to boolean conditions; ``F.lit(True)`` gives
    the 1-based position in the sequence.
    """
    seq = _resolve(df, seq)
    numbered = lambda rows, keys: rows.withColumns({
        name: F.sum(F.when(cond, 1).otherwise(0)).over(
            Window.partitionBy(*keys).orderBy(*_order_cols(seq)).rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long")
        for name, cond in counters.items()})
    if not seq.hot_keys:
        return numbered(df, [seq.key])
    hot, others = _by_heat(df, seq)
    data = numbered(_chunked(hot, seq), [seq.key, CHUNK])
    totals = data.groupBy(seq.key, CHUNK).agg(*[F.max(n).alias(f"__seq_t_{n}") for n in counters])
    w_prev = (Window.partitionBy(seq.key).orderBy(CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(seq.key, CHUNK, *[
        F.coalesce(F.sum(f"__seq_t_{n}").over(w_prev), F.lit(0)).cast("long").alias(f"__seq_o_{n}")
        for n in counters])
    d, o = data.alias("d"), offsets.alias("o")
    joined = d.join(o, _key_eq(d, o, seq.key) & (d[CHUNK] == o[CHUNK]))
    return numbered(others, [seq.key]).unionByName(joined.select(
        *[d[c] for c in df.columns], *[(d[n] + o[f"__seq_o_{n}"]).alias(n) for n in counters]))
