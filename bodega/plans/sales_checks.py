"""Checks and finds over the merged sales: contradictory amounts, sales that
were reported twice, and products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.plans.sales_sources import SALE_COLUMNS


def amount_differences(sales: DataFrame) -> DataFrame:
    """Every sale with what its stored amounts and stock exceed their own parts by.

    net_amount should be quantity * unit_price - discount, margin the stored
    net_amount - quantity * unit_cost, and closing_stock opening_stock - quantity,
    also for returns. A difference is exact, and NULL if a value it needs is.
    """
    quantity = F.col("quantity").cast("decimal(10,0)")

    def money(value):
        return value.cast("decimal(38,2)")

    return sales.withColumns(
        {
            "net_difference": money(F.col("net_amount") - (quantity * F.col("unit_price") - F.col("discount"))),
            "margin_difference": money(F.col("margin") - (F.col("net_amount") - quantity * F.col("unit_cost"))),
            "stock_difference": F.col("closing_stock").cast("bigint") - (F.col("opening_stock").cast("bigint") - F.col("quantity")),
        }
    )


def split_contradictory(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales with a difference other than zero, all others) of ``amount_differences``."""
    wrong = F.lit(False)
    for difference in ("net_difference", "margin_difference", "stock_difference"):
        wrong |= F.coalesce(F.col(difference) != 0, F.lit(False))
    return checked.where(wrong), checked.where(~wrong)


def double_reported(sales: DataFrame) -> DataFrame:
    """Sales that occur more than once, within a source or across sources.

    Rows are the same sale when they agree in everything but their source and
    reference, NULLs included. They meet by grouping, so no pairs are compared.
    """
    content = [c for c, _ in SALE_COLUMNS if c not in ("source", "source_ref")]
    same = sales.groupBy(*content).agg(
        F.min("source_ref").alias("first_source_ref"),
        F.count("*").alias("copies"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    )
    return same.where("copies > 1").select(
        "first_source_ref", "copies", "sources",
        (F.col("net_amount") * (F.col("copies") - 1).cast("decimal(20,0)")).cast("decimal(38,2)").alias("excess_net_amount"),
    )


def bought_together(sales: DataFrame) -> DataFrame:
    """(sku_a, sku_b, baskets, lift) for every pair of products that a customer
    bought on one day.

    A basket is the set of SKUs that one customer bought on one date, whatever
    the place; returns and sales without customer, SKU or date have none. lift
    compares the baskets that hold both with those expected by chance.
    """
    items = (
        sales.where((F.col("quantity") > 0) & F.col("sku").isNotNull())
        .dropna(subset=["customer_id", "sale_date"])
        .select("customer_id", "sale_date", "sku")
        .distinct()
    )
    basket = ["customer_id", "sale_date"]
    pairs = (
        items.withColumnRenamed("sku", "sku_a")
        .join(items.withColumnRenamed("sku", "sku_b"), basket)
        .where("sku_a < sku_b")
        .groupBy("sku_a", "sku_b")
        .agg(F.count("*").alias("baskets"))
    )
    single = items.groupBy("sku").agg(F.count("*").alias("n"))
    total = items.select(*basket).distinct().agg(F.count("*").alias("__all"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("sku").alias(f"sku_{side}"), F.col("n").alias(f"__{side}")), f"sku_{side}")
    lift = F.col("baskets").cast("double") * F.col("__all") / (F.col("__a").cast("double") * F.col("__b"))
    return pairs.crossJoin(F.broadcast(total)).select("sku_a", "sku_b", "baskets", lift.alias("lift"))
