"""Stock transfers between shops, so that low stock is filled from surplus before anything is bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def plan_stock_transfers(stock: DataFrame, threshold: int = 4) -> DataFrame:
    """(product_id, from_shop, to_shop, units) that bring low stock up to ``threshold``.

    A shop below the threshold lacks the difference, a shop above it can spare
    the difference. Those lacking most are served first, by those with most to
    spare; ties go by shop code. Rows without a quantity take no part, and
    repeated rows count once.

    Both lists are laid along one line of units: each shop covers the stretch
    up to its running total. Every stretch between two neighbouring borders
    then belongs to one giver and one taker, which are the next ones to end.
    This takes one sort per product instead of a loop or a join of all pairs.
    """
    over = (F.col("product_quantity") - threshold).cast("bigint")
    shops = stock.where("product_id IS NOT NULL").select("product_id", "shop_code", over.alias("over")).distinct().where("over <> 0")
    gives = F.col("over") > 0
    served = Window.partitionBy("product_id", gives).orderBy(F.desc(F.abs("over")), "shop_code")
    ends = shops.withColumn("end", F.sum(F.abs("over")).over(served.rowsBetween(Window.unboundedPreceding, 0)))
    back = Window.partitionBy("product_id").orderBy(F.desc("end"), "over", "shop_code")
    so_far = back.rowsBetween(Window.unboundedPreceding, 0)
    return (
        ends.select(
            "product_id",
            F.last(F.when(gives, F.col("shop_code")), ignorenulls=True).over(so_far).alias("from_shop"),
            F.last(F.when(~gives, F.col("shop_code")), ignorenulls=True).over(so_far).alias("to_shop"),
            (F.col("end") - F.lead("end", 1, 0).over(back)).alias("units"))
        .where("from_shop IS NOT NULL AND to_shop IS NOT NULL AND units > 0")
    )
