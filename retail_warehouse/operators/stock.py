"""Catalog and stock: sellable products, sales, restocking and valuation.

Stock is an immutable snapshot: every operation returns a new DataFrame of
stock rows and never updates rows in place. Sales are aggregated per
(shop, barcode) before they meet the stock rows, so the join sees one row
per product a shop sold, however many lines sold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C
from retail_warehouse.operators.billing import distinct_lines
from retail_warehouse.operators.ranking import top_k_per_group

LOW_STOCK_THRESHOLD = 4
RESTOCK_DELIVERY = 15
SMALLEST_SIZE = 36
LARGEST_SIZE = 46


def low_stock(stock: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Stock rows below the threshold; null quantities are not low."""
    return stock.where(F.col("product_quantity") < threshold)


def restocked(quantity: Column, threshold: int = LOW_STOCK_THRESHOLD, delivery: int = RESTOCK_DELIVERY) -> Column:
    """One delivery added to a quantity below the threshold; null stays null."""
    return F.when(quantity < threshold, quantity + delivery).otherwise(quantity)


def restock(stock: DataFrame, threshold: int = LOW_STOCK_THRESHOLD, delivery: int = RESTOCK_DELIVERY) -> DataFrame:
    """Every row below the threshold gets one delivery, even if it stays low."""
    return stock.withColumn("product_quantity", restocked(F.col("product_quantity"), threshold, delivery))


def sellable_stock(stock: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stock above zero joined to its catalog model on shoe_id."""
    models = catalog.select("shoe_id", "shoe_brand", "shoe_model_name", "shoe_category", "shoe_price", "currency")
    return (
        stock.where((F.col("product_quantity") > 0) & F.col("shoe_id").isNotNull())
        .join(models, "shoe_id", "inner")
        .select("shop_code", "product_id", "shoe_id", "shoe_size", "product_quantity",
                "shoe_brand", "shoe_model_name", "shoe_category", "shoe_price", "currency")
    )


def expand_size_grid(catalog: DataFrame, smallest: int = SMALLEST_SIZE, largest: int = LARGEST_SIZE) -> DataFrame:
    """Every distinct model in every whole size from smallest to largest."""
    return (
        catalog.where(F.col("shoe_id").isNotNull()).select("shoe_id").distinct()
        .select("shoe_id", F.explode(F.sequence(F.lit(smallest), F.lit(largest))).alias("shoe_size"))
    )


def sold_units(baskets: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Units sold per (shop_code, item_barcode) over distinct lines of all baskets."""
    lines = distinct_lines(basket_lines).select("basket_id", "item_barcode", "quantity")
    shop_of = baskets.select("basket_id", "shop_code")
    return (
        lines.join(shop_of, "basket_id", "inner")
        .groupBy("shop_code", "item_barcode")
        .agg(F.sum("quantity").cast("bigint").alias("sold"))
    )


def _with_sold(stock: DataFrame, sold: DataFrame) -> DataFrame:
    s = sold.withColumnRenamed("item_barcode", "product_id")
    return stock.join(s, ["shop_code", "product_id"], "left").withColumn(
        "sold", F.coalesce(F.col("sold"), F.lit(0).cast("bigint"))
    )


def apply_sales(stock: DataFrame, baskets: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Stock after sold units are subtracted; it may go negative."""
    s = _with_sold(stock, sold_units(baskets, basket_lines))
    return s.select(
        "shop_code", "product_id", "sold",
        (F.col("product_quantity") - F.col("sold")).cast("int").alias("product_quantity"),
    )


def restock_cycle(
    stock: DataFrame, baskets: DataFrame, basket_lines: DataFrame,
    threshold: int = LOW_STOCK_THRESHOLD, delivery: int = RESTOCK_DELIVERY,
) -> DataFrame:
    """One batch of sales, then one delivery to every row left below the threshold."""
    s = _with_sold(stock, sold_units(baskets, basket_lines))
    after_sales = (F.col("product_quantity") - F.col("sold")).cast("int")
    return s.select(
        "shop_code", "product_id",
        F.col("product_quantity").alias("old_quantity"),
        "sold",
        restocked(after_sales, threshold, delivery).cast("int").alias("new_quantity"),
        # The full new snapshot row, for writers.
        "shoe_id", "shoe_size",
    )


def sample_products(sellable: DataFrame, n: int = 5, seed: str = "0") -> DataFrame:
    """Up to n sellable products per shop, repeatably: smallest MD5 of seed + product_id."""
    h = F.md5(F.concat(F.lit(seed), F.col("product_id")))
    picked = top_k_per_group(
        sellable.select("shop_code", "product_id", h.alias("h")),
        ["shop_code"], [F.col("h"), F.col("product_id")], n, "pick",
    )
    return picked.select("shop_code", "product_id", F.col("pick").cast("int").alias("pick"))


def stock_valuation(sellable: DataFrame) -> DataFrame:
    """Goods on hand per shop and currency at catalog prices."""
    priced = sellable.where(F.col("shoe_price").isNotNull())
    return priced.groupBy("shop_code", "currency").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        F.sum(F.col("product_quantity") * F.col("shoe_price")).cast(C.MONEY).alias("value"),
    )


def stock_cover_days(stock: DataFrame, baskets: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Days of sales each stock row covers at its average daily sales.

    The sales period (first to last sale date, inclusive) is one number for
    the whole input; it is computed first and passed as a literal.
    """
    span = baskets.agg(F.min(F.to_date("sold_at")).alias("a"), F.max(F.to_date("sold_at")).alias("b")).first()
    days = (span["b"] - span["a"]).days + 1 if span["a"] is not None else None
    s = _with_sold(stock, sold_units(baskets, basket_lines))
    daily = F.col("sold") / F.lit(days) if days else F.lit(None).cast("double")
    return s.select(
        "shop_code", "product_id", "product_quantity", "sold",
        daily.cast("double").alias("daily"),
        F.when((F.col("sold") != 0) & F.col("product_quantity").isNotNull(),
               F.col("product_quantity") / daily).cast("double").alias("cover_days"),
    )


def replay_stock_history(
    stock: DataFrame, baskets: DataFrame, basket_lines: DataFrame,
    threshold: int = LOW_STOCK_THRESHOLD, delivery: int = RESTOCK_DELIVERY,
) -> DataFrame:
    """Replay sales hour by hour, restocking low rows after every hour.

    Hours are the distinct sale hours of all baskets, numbered in time order
    (a small table of at most 24 rows per day). Each stock row folds over
    its own sale hours only: between two of them no sale happens, so the
    hours in the gap can only add deliveries, which a closed form counts.
    The fold runs inside one row with ``aggregate``; rows never meet each
    other, so there is no per-hour loop over the whole table.
    """
    hours = baskets.select(C.truncate_time("hour", "sold_at").alias("hour")).distinct()
    numbered_hours = hours.withColumn("h", F.row_number().over(Window.orderBy("hour")).cast("bigint"))
    total_hours = hours.count()

    lines = distinct_lines(basket_lines).select("basket_id", "item_barcode", "quantity")
    sales = (
        lines.join(baskets.select("basket_id", "shop_code", C.truncate_time("hour", "sold_at").alias("hour")), "basket_id")
        .join(numbered_hours, "hour")
        .groupBy("shop_code", F.col("item_barcode").alias("product_id"), "h")
        .agg(F.sum("quantity").cast("bigint").alias("sold"))
        .groupBy("shop_code", "product_id")
        .agg(F.array_sort(F.collect_list(F.struct("h", "sold"))).alias("events"))
    )
    s = stock.join(sales, ["shop_code", "product_id"], "left")
    q0 = F.col("product_quantity").cast("bigint")
    T, D = F.lit(threshold).cast("bigint"), F.lit(delivery).cast("bigint")

    def gap(state, hours_in_gap):
        """Hours with no sale: record the quantity once, then deliveries until not low."""
        q = state["q"]
        need = F.when(q < T, F.ceil((T - q) / D)).otherwise(F.lit(0)).cast("bigint")
        r = F.least(need, hours_in_gap)
        return F.struct(
            (q + r * D).alias("q"),
            (state["restocks"] + r).alias("restocks"),
            F.when(hours_in_gap > 0, F.least(state["minq"], q)).otherwise(state["minq"]).alias("minq"),
            state["last"].alias("last"),
        )

    def step(state, ev):
        g = gap(state, ev["h"] - state["last"] - 1)
        q = g["q"] - ev["sold"]
        low = q < T
        return F.struct(
            F.when(low, q + D).otherwise(q).alias("q"),
            (g["restocks"] + F.when(low, 1).otherwise(0)).alias("restocks"),
            F.least(g["minq"], q).alias("minq"),
            ev["h"].alias("last"),
        )

    big = F.lit(2 ** 62).cast("bigint")
    start = F.struct(q0.alias("q"), F.lit(0).cast("bigint").alias("restocks"), big.alias("minq"),
                     F.lit(0).cast("bigint").alias("last"))
    events = F.coalesce(F.col("events"), F.array().cast("array<struct<h:bigint,sold:bigint>>"))
    folded = F.aggregate(events, start, step)
    final = gap(folded, F.lit(total_hours).cast("bigint") - folded["last"])
    return s.select(
        "shop_code", "product_id",
        F.when(q0.isNotNull(), final["q"]).cast("int").alias("final_quantity"),
        F.when(q0.isNotNull(), final["restocks"]).otherwise(F.lit(0)).cast("int").alias("restocks"),
        F.when(q0.isNotNull(), F.when(final["minq"] == big, q0).otherwise(final["minq"])).cast("int").alias("min_quantity"),
    )


# Reference SQL (DuckDB, tables as views under their names) of the stock
# operations, used to test them.
TYPED_CATALOG_CTE = r"""
catalog AS (
  SELECT nullif(shoe_id, '') AS shoe_id, nullif(shoe_brand, '') AS shoe_brand,
         nullif(shoe_model_name, '') AS shoe_model_name, nullif(shoe_category, '') AS shoe_category,
         CASE WHEN regexp_full_match(replace(trim(shoe_price), ',', '.'), '[+-]?[0-9]+(\.[0-9]{1,2})?')
              THEN CAST(replace(trim(shoe_price), ',', '.') AS DECIMAL(10,2)) END AS shoe_price,
         nullif(currency, '') AS currency
  FROM (SELECT DISTINCT * FROM shoe_catalog)
),
sold AS (
  SELECT b.shop_code, l.item_barcode, sum(l.quantity) AS sold
  FROM (SELECT DISTINCT * FROM basket_lines) l JOIN baskets b USING (basket_id)
  GROUP BY 1, 2
)"""

READ_CATALOG_CSV_SQL = "WITH" + TYPED_CATALOG_CTE + " SELECT * FROM catalog"

LOW_STOCK_SQL = "SELECT * FROM stock_levels WHERE product_quantity < 4"

RESTOCK_SQL = """
SELECT product_id, shoe_id, shoe_size,
       CASE WHEN product_quantity < 4 THEN product_quantity + 15 ELSE product_quantity END AS product_quantity,
       shop_code
FROM stock_levels"""

SELLABLE_STOCK_SQL = "WITH" + TYPED_CATALOG_CTE + """
SELECT s.shop_code, s.product_id, s.shoe_id, s.shoe_size, s.product_quantity,
       c.shoe_brand, c.shoe_model_name, c.shoe_category, c.shoe_price, c.currency
FROM stock_levels s JOIN catalog c ON s.shoe_id = c.shoe_id
WHERE s.product_quantity > 0"""

EXPAND_SIZE_GRID_SQL = "WITH" + TYPED_CATALOG_CTE + """
SELECT shoe_id, CAST(unnest(range(36, 47)) AS INTEGER) AS shoe_size
FROM (SELECT DISTINCT shoe_id FROM catalog WHERE shoe_id IS NOT NULL)"""

APPLY_SALES_SQL = "WITH" + TYPED_CATALOG_CTE + """
SELECT s.shop_code, s.product_id, coalesce(d.sold, 0) AS sold,
       CAST(s.product_quantity - coalesce(d.sold, 0) AS INTEGER) AS product_quantity
FROM stock_levels s LEFT JOIN sold d ON d.shop_code = s.shop_code AND d.item_barcode = s.product_id"""

RESTOCK_CYCLE_SQL = "WITH" + TYPED_CATALOG_CTE + """
SELECT s.shop_code, s.product_id, s.product_quantity AS old_quantity, coalesce(d.sold, 0) AS sold,
       CAST(CASE WHEN s.product_quantity - coalesce(d.sold, 0) < 4 THEN s.product_quantity - coalesce(d.sold, 0) + 15
                 ELSE s.product_quantity - coalesce(d.sold, 0) END AS INTEGER) AS new_quantity
FROM stock_levels s LEFT JOIN sold d ON d.shop_code = s.shop_code AND d.item_barcode = s.product_id"""

SAMPLE_PRODUCTS_SQL = "WITH" + TYPED_CATALOG_CTE + """,
sellable AS (
  SELECT s.shop_code, s.product_id FROM stock_levels s JOIN catalog c ON s.shoe_id = c.shoe_id
  WHERE s.product_quantity > 0)
SELECT shop_code, product_id, CAST(pick AS INTEGER) AS pick FROM (
  SELECT shop_code, product_id,
         row_number() OVER (PARTITION BY shop_code ORDER BY md5('0' || product_id), product_id) AS pick
  FROM sellable) WHERE pick <= 5"""

STOCK_VALUATION_SQL = "WITH" + TYPED_CATALOG_CTE + """
SELECT s.shop_code, c.currency, count(*) AS products, sum(s.product_quantity) AS units,
       CAST(sum(s.product_quantity * c.shoe_price) AS DECIMAL(18,2)) AS value
FROM stock_levels s JOIN catalog c ON s.shoe_id = c.shoe_id
WHERE s.product_quantity > 0 AND c.shoe_price IS NOT NULL
GROUP BY 1, 2"""

STOCK_COVER_DAYS_SQL = "WITH" + TYPED_CATALOG_CTE + """,
span AS (SELECT date_diff('day', min(CAST(sold_at AS DATE)), max(CAST(sold_at AS DATE))) + 1 AS days FROM baskets)
SELECT s.shop_code, s.product_id, s.product_quantity, coalesce(d.sold, 0) AS sold,
       coalesce(d.sold, 0) / span.days AS daily,
       CASE WHEN coalesce(d.sold, 0) <> 0 AND s.product_quantity IS NOT NULL
            THEN s.product_quantity / (coalesce(d.sold, 0) / span.days) END AS cover_days
FROM stock_levels s CROSS JOIN span
LEFT JOIN sold d ON d.shop_code = s.shop_code AND d.item_barcode = s.product_id"""
