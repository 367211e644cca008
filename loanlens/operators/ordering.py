"""Exact running sums and positions in a global order, without a single-partition window.

A window ordered over a whole table puts every row in one task. Here rows are
first cut into ordered ranges of a numeric key (range bounds come from an
approximate-quantile pass, so there are at most ``buckets`` ranges). Each range
runs its own windowed sum, and a small table of range totals supplies each
range's offset. Ties of the key always fall in the same range, so the result is
the exact running sum in the requested order. All values stay on the
executors; only the range bounds reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import materialize

# Ranges grow with the data: about this many rows per range, up to MAX_RANGES ranges.
ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 4096
# Bounds are looked up in chunks of this size: two short scans per row instead of one long one.
CHUNK = 64


def range_count(rows: int) -> int:
    """How many ranges that many rows call for."""
    return max(1, min(MAX_RANGES, -(-rows // ROWS_PER_RANGE)))


def range_bounds(df: DataFrame, key: str, ranges: int) -> list[float]:
    """Approximate quantiles of ``key`` that cut it into ``ranges``; none for a single range."""
    if ranges <= 1:
        return []
    # One array literal, not thousands of literal expressions: keeps code generation small.
    probs = F.lit([i / ranges for i in range(1, ranges)])
    values = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, 10_000)).first()[0]
    return sorted({float(v) for v in values or []})


def _range_index(key: str, bounds: Sequence[float]) -> Column:
    """Number of bounds below the key: the key's range, in ascending key order."""
    if not bounds:
        return F.lit(0)
    value = F.col(key).cast("double")

    def below(arr: Column) -> Column:
        return F.size(F.filter(arr, lambda b: b < value))

    if len(bounds) <= CHUNK:
        return below(F.lit(list(bounds)))
    chunks = [list(bounds[i:i + CHUNK]) for i in range(0, len(bounds), CHUNK)]
    # Chunks wholly below the key, then the bounds below it within the next chunk.
    whole = below(F.lit([c[-1] for c in chunks]))
    partial = F.get(F.lit(chunks), whole)
    return whole * F.lit(CHUNK) + F.when(partial.isNull(), F.lit(0)).otherwise(below(partial))


def running_totals(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    *,
    descending: bool = True,
    tiebreak: Sequence[Column] = (),
    groups: Sequence[str] = (),
    buckets: int | None = None,
    prefix: str = "cum_",
    bounds: Sequence[float] | None = None,
    materialized: bool = False,
) -> DataFrame:
    """Add ``<prefix><value>``: the sum of ``value`` over all rows of the same group up
    to and including this row, in the order key (desc or asc), then ``tiebreak``.

    ``key`` must be a non-null number. Group keys may be null (null is a group).
    Without a tiebreak, rows fall into ranges of the key (ties always share a range);
    ``bounds`` may carry bounds already computed with :func:`range_bounds`. With a tiebreak,
    Spark's range partitioner cuts the whole order, so even a key value shared by
    most rows spreads over many ranges.
    """
    key_order = F.desc(key) if descending else F.asc(key)
    src = df if materialized else materialize(df)  # read by the passes below
    if bounds is None or tiebreak:
        ranges = buckets or range_count(src.count())
    if tiebreak and ranges > 1:
        cut = src.repartitionByRange(ranges, *[F.asc_nulls_first(g) for g in groups], key_order, *tiebreak)
        # The partition id is the range; materializing fixes it for every later read.
        ranged = materialize(cut.withColumn("_range", F.spark_partition_id()))
        range_order = F.asc("_range")
    else:
        if tiebreak:
            bounds = []
        elif bounds is None:
            bounds = range_bounds(src, key, ranges)
        if not bounds:
            # Small enough for one range: nothing to cut or to offset.
            order = Window.partitionBy(*groups).orderBy(key_order, *tiebreak).rowsBetween(
                Window.unboundedPreceding, Window.currentRow)
            return src.select("*", *[F.sum(v).over(order).alias(f"{prefix}{v}") for v in values])
        ranged = src.withColumn("_range", _range_index(key, bounds))
        range_order = F.desc("_range") if descending else F.asc("_range")
    within = (
        Window.partitionBy(*groups, "_range")
        .orderBy(key_order, *tiebreak)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select("*", *[F.sum(v).over(within).alias(f"_local_{v}") for v in values])

    totals = local.groupBy(*groups, "_range").agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    earlier = Window.partitionBy(*groups).orderBy(range_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col("_range").alias("_orange"),
        *[F.coalesce(F.sum(f"_total_{v}").over(earlier), F.lit(0)).alias(f"_offset_{v}") for v in values],
    )
    if not groups:
        # One row per range: at most MAX_RANGES rows, so broadcasting it is safe.
        offsets = F.broadcast(offsets)
    cond = [local["_range"] == offsets["_orange"]]
    cond += [local[g].eqNullSafe(offsets[f"_g{i}"]) for i, g in enumerate(groups)]
    joined = local.join(offsets, cond, "inner")
    out = joined.select(
        *[local[c] for c in df.columns],
        *[(F.col(f"_offset_{v}") + F.col(f"_local_{v}")).alias(f"{prefix}{v}") for v in values],
    )
    return out


def positions(
    df: DataFrame,
    key: str,
    *,
    descending: bool = True,
    tiebreak: Sequence[Column] = (),
    groups: Sequence[str] = (),
    name: str = "position",
    buckets: int | None = None,
    materialized: bool = False,
) -> DataFrame:
    """1-based positions without gaps in the order (key, tiebreak), per group.

    The tiebreak must make the order total, otherwise tied rows get an
    arbitrary but gap-free order.
    """
    ones = df.withColumn("_one", F.lit(1))
    ranked = running_totals(
        ones, key, ["_one"], descending=descending, tiebreak=tiebreak, groups=groups, buckets=buckets,
        prefix="_pos", materialized=materialized,
    )
    return ranked.withColumn(name, F.col("_pos_one").cast("int")).drop("_one", "_pos_one")
