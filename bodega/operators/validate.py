"""Data checks that a relational database would enforce as constraints.

Parquet tables enforce nothing, so loads run these checks over whole tables
before writing, and set failing rows aside with their reasons.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reason_list(checks: Sequence[tuple[Column, str]]) -> Column:
    """Sorted, distinct reason codes of the checks whose condition is true.

    A NULL condition counts as passing.
    """
    return F.array_sort(
        F.array_distinct(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks])))
    )


def too_long(col: str, max_len: int) -> Column:
    """True when the text is longer than ``max_len`` characters (NULL passes)."""
    return F.coalesce(F.length(F.col(col)) > max_len, F.lit(False))


def column_checks(
    df: DataFrame, not_null: Sequence[str], max_length: Mapping[str, int]
) -> DataFrame:
    """One row per (column_name, rule) with the number of violating rows,
    zero counts included, computed in a single aggregation pass."""
    aggs = []
    rules = []
    for c in not_null:
        key = f"nn_{len(rules)}"
        aggs.append(F.count_if(F.col(c).isNull()).alias(key))
        rules.append((c, "not_null", key))
    for c, n in max_length.items():
        key = f"ml_{len(rules)}"
        aggs.append(F.count_if(F.length(F.col(c)) > n).alias(key))
        rules.append((c, f"max_length:{n}", key))
    counts = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(k).cast("bigint").alias("violations"))
                for c, r, k in rules
            ]
        )
    ).alias("__r")
    return counts.select(stacked).select("__r.*")


def duplicate_keys(df: DataFrame, key: str, order: str, key_name: str | None = None) -> DataFrame:
    """Values of ``key`` found in more than one row, with their row count and
    the smallest ``order`` value (the row a first-wins load keeps)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min(order).alias("first_" + order))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(key_name or key).alias("key_name"),
            F.col(key).cast("string").alias("key_value"),
            "occurrences",
            F.col("first_" + order).cast("bigint").alias("first_" + order),
        )
    )


def orphans(child: DataFrame, parent: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Child rows whose non-null foreign key has no parent row."""
    cond = None
    for c_col, p_col in on:
        e = child[c_col] == parent[p_col]
        cond = e if cond is None else cond & e
    not_null = None
    for c_col, _ in on:
        e = child[c_col].isNotNull()
        not_null = e if not_null is None else not_null & e
    return child.where(not_null).join(parent, cond, "left_anti")


def fail_on_duplicate_keys(df: DataFrame, checks: Sequence[tuple[DataFrame, Sequence[str], str]]) -> DataFrame:
    """Return ``df`` unchanged, but make evaluating it raise when any of the
    (table, key columns, table name) checks finds a repeated key.

    The check is part of the plan (a one-row aggregate joined by broadcast),
    so no action runs on the driver while the plan is being built.
    """
    flags = None
    for table, keys, name in checks:
        dup = (
            table.groupBy(*keys).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("d"))
            .select(F.when(F.col("d") > 0, F.lit(name)).alias("dup"))
        )
        flags = dup if flags is None else flags.unionByName(dup)
    bad = flags.agg(F.array_sort(F.collect_set("dup")).alias("__dup_tables"))
    return (
        df.crossJoin(F.broadcast(bad))
        .where(
            F.when(
                F.size("__dup_tables") > 0,
                F.raise_error(F.concat(F.lit("duplicate dimension key in "), F.array_join("__dup_tables", ", "))),
            ).isNull()
        )
        .drop("__dup_tables")
    )
