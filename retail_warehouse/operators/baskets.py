"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of a basket that one task pairs with all its others.
SHARE = 500


def items_bought_together(lines: DataFrame, share: int = SHARE) -> DataFrame:
    """How often two products are in one basket, and how much more often than by chance.

    One row per pair of barcodes (item_a the smaller) that a basket holds:
    ``baskets`` with both, ``support`` (of all baskets), ``confidence_ab`` and
    ``confidence_ba`` (of those with item_a, or item_b) and ``lift``.
    Quantities and repeated lines do not matter; lines without a basket or
    barcode do not count.

    A basket with more than ``share`` products is dealt over several tasks,
    each pairing a share of its products with all others.
    """
    held = lines.select("basket_id", F.col("item_barcode").alias("item")).where("basket_id IS NOT NULL AND item IS NOT NULL").distinct()
    shares = held.groupBy("basket_id").agg(F.ceil(F.count(F.lit(1)) / share).alias("shares"))
    sized = held.join(shares, "basket_id")
    one = sized.select("basket_id", F.pmod(F.xxhash64("item"), "shares").alias("share"), F.col("item").alias("item_a"))
    two = sized.select("basket_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"), F.col("item").alias("item_b"))
    pairs = one.join(two, ["basket_id", "share"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
    totals = held.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    everything = held.agg(F.count_distinct("basket_id").alias("all"))  # one row
    n, a, b, both = F.col("all"), F.col("in_a"), F.col("in_b"), F.col("baskets")
    return (
        pairs.join(totals.select(F.col("item").alias("item_a"), F.col("n").alias("in_a")), "item_a")
        .join(totals.select(F.col("item").alias("item_b"), F.col("n").alias("in_b")), "item_b")
        .crossJoin(F.broadcast(everything))
        .select("item_a", "item_b", "baskets", (both / n).alias("support"), (both / a).alias("confidence_ab"),
                (both / b).alias("confidence_ba"), ((both / a) / (b / n)).alias("lift"))
    )
