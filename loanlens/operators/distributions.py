"""Distribution operators: group counts, rankings, shares, histograms and token counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import TOKEN_SEPARATORS, bucket_lower, col, is_finite
from loanlens.operators.ordering import positions
from loanlens.session import materialize


def value_counts(df: DataFrame, keys: Sequence[str | Column], name: str = "loans") -> DataFrame:
    """Rows per distinct key; values compare exactly as stored and null is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rank_by_count(
    counts: DataFrame, key: str, count: str = "loans", name: str = "position", groups: Sequence[str] = ()
) -> DataFrame:
    """Positions 1..n by count descending, then key ascending in code-point order, null last."""
    return positions(counts, count, descending=True, tiebreak=[F.asc_nulls_last(key)], groups=groups, name=name)


def shares(counts: DataFrame, count: str = "loans", within: Sequence[str] = (), name: str = "fraction") -> DataFrame:
    """Each group's count over the total count (of its ``within`` parent group).

    Within parent groups a window partitioned by the parent sums the grouped
    counts. For shares of the whole table the grouped counts are materialized
    once and their total is read as a number, so no window or join spans all
    groups.
    """
    if within:
        return counts.withColumn(name, F.col(count) / F.sum(count).over(Window.partitionBy(*within)))
    grouped = materialize(counts)
    total = grouped.agg(F.sum(count)).first()[0]
    return grouped.withColumn(name, F.col(count) / F.lit(float(total)) if total else F.lit(None).cast("double"))


def histogram(df: DataFrame, value: str | Column, width: int = 1000, keys: Sequence[str] = (), name: str = "loans") -> DataFrame:
    """Fixed-width histogram: lo = floor(value / width) * width, hi = lo + width.

    Null, NaN and infinite values are left out; empty buckets are absent.
    """
    v = col(value)
    lo = bucket_lower(v, width)
    return (
        df.where(is_finite(v))
        .groupBy(*keys, lo.alias("lo"))
        .agg(F.count(F.lit(1)).alias(name))
        .select(*keys, "lo", (F.col("lo") + F.lit(width)).alias("hi"), name)
    )


def split_tokens(text: str | Column) -> Column:
    """Tokens of a text cut at runs of space, tab, LF, CR and form feed; no empty tokens."""
    return F.filter(F.split(col(text), TOKEN_SEPARATORS), lambda t: t != "")


def token_counts(df: DataFrame, text: str | Column, name: str = "occurrences") -> DataFrame:
    """Occurrences of each distinct token over all values; null values give no tokens."""
    return (
        df.select(F.explode(split_tokens(text)).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias(name))
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()
