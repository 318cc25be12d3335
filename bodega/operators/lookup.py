"""Dimension lookups: natural key -> surrogate key, without adding rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    key: str,
    alias: str | None = None,
) -> DataFrame:
    """Left join that adds ``dim[key]`` (renamed ``alias``) for rows whose
    natural key columns ``on`` (fact column -> dimension column) match.

    The dimension side is reduced to one row per natural key first (the
    highest key wins, so a lookup narrower than the dimension's own key picks
    the last member), which guarantees the join never multiplies fact rows.
    A miss, or a NULL in any natural key column, gives NULL.
    """
    alias = alias or key
    dim_cols = list(on.values())
    tmp = {c: f"__lk_{i}" for i, c in enumerate(dim_cols)}
    # The extra grouping key makes the join shuffle this side anew, which lets
    # adaptive execution split a natural key that very many rows share.
    natural = [F.col(c).alias(tmp[c]) for c in dim_cols]
    reduced = dim.groupBy(*natural, F.hash(*dim_cols).alias("__h")).agg(F.max(key).alias(alias)).drop("__h")
    cond = None
    for fact_col, dim_col in on.items():
        e = df[fact_col] == reduced[tmp[dim_col]]
        cond = e if cond is None else cond & e
    return df.join(reduced, cond, "left").drop(*tmp.values())


def with_unknown_member(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    attributes: Sequence[str],
    text_attributes: Sequence[str],
    fact_key: str | None = None,
) -> DataFrame:
    """Join a dimension so that facts with a NULL key land on an 'Unknown'
    member: its text attributes read 'Unknown' and its other attributes NULL.

    Facts are never dropped (left join on a unique dimension key).
    """
    fact_key = fact_key or key
    d = dim.select(F.col(key).alias("__dk"), *attributes)
    joined = fact.join(d, fact[fact_key] == d["__dk"], "left")
    unknown = F.col(fact_key).isNull()
    out = joined
    for a in attributes:
        if a in text_attributes:
            out = out.withColumn(a, F.when(unknown, F.lit("Unknown")).otherwise(F.col(a)))
    return out.drop("__dk")
