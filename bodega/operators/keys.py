"""Surrogate keys that are dense, repeatable and computed without a
single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are split into buckets, numbered within each bucket, and shifted
by the running count of the buckets before them. The per-bucket count table
has one row per bucket (a bounded, small table), so broadcasting it is safe.
Key values depend only on the data and the bucket count, never on how the
input happens to be partitioned, so a recomputed partition (after a lost
executor) reproduces the same keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_BUCKETS = 8
_BUCKET = "__key_bucket"
_ROW = "__key_row"


def _buckets(df: DataFrame, buckets: int | None) -> int:
    """Bucket count: as many as the session's shuffle partitions, so the
    numbering runs in as many tasks as any other shuffle of the same data."""
    if buckets:
        return buckets
    return max(MIN_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))




def _with_offsets(df: DataFrame, order: list[Column], name: str, start: int) -> DataFrame:
    w = Window.partitionBy(_BUCKET).orderBy(*order)
    numbered = df.withColumn(_ROW, F.row_number().over(w))
    counts = df.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket: running total of earlier buckets.
    offsets = counts.select(
        _BUCKET,
        (
            F.sum("__n").over(
                Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    return (
        numbered.join(F.broadcast(offsets), _BUCKET, "left")
        .withColumn(name, (F.col("__offset") + F.col(_ROW) + F.lit(start - 1)).cast("bigint"))
        .drop(_BUCKET, _ROW, "__offset")
    )


def assign_keys(
    df: DataFrame,
    name: str,
    by: Sequence[str],
    start: int = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Add a dense key ``start, start+1, ...`` to rows that are distinct on ``by``.

    The order of key values is fixed by a hash of ``by`` (then ``by`` itself),
    so it is repeatable but carries no meaning. Use :func:`assign_ordered_keys`
    when key order must follow a column.
    """
    cols = [F.col(c) for c in by]
    bucketed = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*cols), F.lit(_buckets(df, buckets))))
    return _with_offsets(bucketed, [c.asc_nulls_first() for c in cols], name, start)


def assign_ordered_keys(
    df: DataFrame,
    name: str,
    order: Sequence[str],
    start: int = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Add a dense key that increases with ``order`` (ascending, nulls first).

    Rows are bucketed by approximate quantiles of the first order column,
    computed inside the plan (a one-row aggregate), so equal leading values
    always share a bucket and bucket numbers follow the global order.
    ``order`` must identify rows uniquely for keys to be repeatable.
    """
    first = F.col(order[0])
    n = _buckets(df, buckets)
    probs = [i / n for i in range(1, n)]
    step = math.isqrt(n) + 1
    bounds = df.agg(F.percentile_approx(first, probs, 10000).alias("__bounds")).withColumn(
        "__steps", F.expr(f"filter(__bounds, (b, i) -> i % {step} = {step - 1})")
    )

    def below(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda b: b < first))

    bucketed = (
        df.crossJoin(F.broadcast(bounds))
        .withColumn("__start", below(F.col("__steps")) * step)
        .withColumn(
            _BUCKET,
            F.when(first.isNull(), F.lit(-1)).otherwise(
                F.col("__start") + below(F.slice("__bounds", F.col("__start") + 1, F.lit(step)))
            ),
        )
        .drop("__bounds", "__steps", "__start")
    )
    return _with_offsets(bucketed, [F.col(c).asc_nulls_first() for c in order], name, start)
