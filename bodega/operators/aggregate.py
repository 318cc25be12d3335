"""Aggregations used by reports: shares, top-k, rollups with levels, counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.functions.math import rounded_quotient


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each non-null value, largest first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc(col))
    )


def share_of_total(counts: DataFrame, count_col: str, out: str, scale: int | None = None, percent: bool = True) -> DataFrame:
    """Each group's count over the total of all groups.

    The total is a one-row aggregate joined back by broadcast, so the groups
    are never gathered into one partition (a global window would be).
    """
    total = counts.agg(F.sum(count_col).alias("__total"))
    ratio = F.col(count_col) * (F.lit(100) if percent else F.lit(1)) / F.col("__total")
    if scale is not None:
        ratio = rounded_quotient(F.col(count_col) * (100 if percent else 1), F.col("__total"), scale)
    return counts.crossJoin(F.broadcast(total)).withColumn(out, ratio).drop("__total")


def top_k(df: DataFrame, measure: str, k: int, tiebreak: Sequence[Column]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties at the cut are broken
    by ``tiebreak``; never more than ``k`` rows. Planned as
    TakeOrderedAndProject (per-partition top-k, then a k-row merge)."""
    return df.orderBy(F.desc(measure), *tiebreak).limit(k)


def rollup_levels(
    df: DataFrame, levels: Sequence[str], aggs: Mapping[str, Column], level_col: str = "level"
) -> DataFrame:
    """``rollup`` along a hierarchy, labelled with the depth of each row:
    ``len(levels)`` for the finest grain down to 0 for the grand total, so a
    subtotal row cannot be mistaken for a NULL member."""
    n = len(levels)
    return df.rollup(*levels).agg(
        *[c.alias(name) for name, c in aggs.items()], F.grouping_id().alias("__gid")
    ).select(
        (F.lit(n) - F.bit_count("__gid")).cast("int").alias(level_col),
        *levels,
        *aggs.keys(),
    )


def conditional_rate(predicate: Column, percent: bool = True) -> Column:
    """Share of rows meeting ``predicate`` (NULL counts as not meeting it,
    and counts in the denominator); 0 when no row meets it."""
    hits = F.count_if(F.coalesce(predicate, F.lit(False)))
    rate = hits * (F.lit(100.0) if percent else F.lit(1.0)) / F.count(F.lit(1))
    return F.when(hits == 0, F.lit(0.0)).otherwise(rate)


def table_counts(tables: Sequence[tuple[str, DataFrame]], label: str = "table_name", count: str = "row_count") -> DataFrame:
    """One (label, row count) row per table, as a union of per-table counts."""
    out = None
    for name, t in tables:
        c = t.agg(F.count(F.lit(1)).cast("bigint").alias(count)).select(F.lit(name).alias(label), count)
        out = c if out is None else out.unionByName(c)
    return out
