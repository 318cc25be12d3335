"""Approximate aggregates for inputs too large for exact answers.

Each estimator is a mergeable sketch computed with partial aggregation, so
no group is ever gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.plans.flight_cleaning import age_in_years

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; small
# groups stay in the sketch's exact list mode.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, by: str, col: str, out: str) -> DataFrame:
    return df.groupBy(by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("bigint").alias(out)
    )


def approx_percentiles(df: DataFrame, by: str, col: str, qs: dict[str, float]) -> DataFrame:
    g = df.where(F.col(col).isNotNull()).groupBy(by).agg(
        F.percentile_approx(F.col(col), list(qs.values()), QUANTILE_ACCURACY).alias("__q")
    )
    return g.select(by, *[F.col("__q")[i].cast("int").alias(name) for i, name in enumerate(qs)])


def approx_median_age(after_null_drop: DataFrame) -> DataFrame:
    ages = after_null_drop.select(age_in_years().cast("int").alias("age")).where(
        F.col("age").isNotNull()
    )
    return ages.agg(
        F.percentile_approx("age", 0.5, QUANTILE_ACCURACY).cast("int").alias("median_age"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )
