"""Sales analytics over till baskets: brands, sizes, basket shapes, trends.

Every report groups distinct basket lines, joined to their basket for the
shop, with one aggregation (partial aggregation on the map side first), and
divides by a group total computed the same way rather than with a window
over a whole shop.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C
from retail_warehouse.operators.billing import distinct_lines

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREND_ORIGIN = "2025-01-01"


def _shop_lines(baskets: DataFrame, basket_lines: DataFrame) -> DataFrame:
    return distinct_lines(basket_lines).join(baskets.select("basket_id", "shop_code", "sold_at"), "basket_id", "inner")


def _line_revenue():
    return (F.col("quantity") * F.col("price_ind").cast(C.MONEY))


def brand_share_per_shop(baskets: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Units, revenue and revenue share of each brand within each shop."""
    per_brand = _shop_lines(baskets, basket_lines).groupBy("shop_code", "item_brand").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.coalesce(F.sum(_line_revenue()), F.lit(0)).cast(C.MONEY).alias("revenue"),
    )
    totals = per_brand.groupBy("shop_code").agg(F.sum("revenue").alias("shop_revenue"))
    return per_brand.join(totals, "shop_code").select(
        "shop_code", "item_brand", "units", "revenue",
        F.when(F.col("shop_revenue") != 0, F.col("revenue").cast("double") / F.col("shop_revenue").cast("double"))
        .alias("share"),
    )


def cross_shop_item_overlap(baskets: DataFrame, basket_lines: DataFrame, min_shops: int = 2) -> DataFrame:
    """Barcodes sold by at least ``min_shops`` shops."""
    per_item = _shop_lines(baskets, basket_lines).groupBy("item_barcode").agg(
        F.count_distinct("shop_code").alias("shops"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("basket_id").alias("baskets"),
    )
    return per_item.where(F.col("shops") >= min_shops)


def size_demand_by_model(basket_lines: DataFrame) -> DataFrame:
    """Units per size within each model (brand, name), and the size's share."""
    per_size = distinct_lines(basket_lines).groupBy("item_brand", "item_name", "item_size").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    model = ["item_brand", "item_name"]
    totals = per_size.groupBy(*model).agg(F.sum("units").alias("model_units"))
    a, b = per_size.alias("a"), totals.alias("b")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in model]
    return a.join(b, cond, "inner").select(
        "a.item_brand", "a.item_name", "a.item_size", "a.units",
        F.when(F.col("b.model_units") != 0, F.col("a.units") / F.col("b.model_units")).alias("share"),
    )


def basket_size_distribution(baskets: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Number of baskets per document kind and count of distinct lines."""
    counts = distinct_lines(basket_lines).groupBy("basket_id").agg(F.count_distinct("line_no").alias("lines"))
    return (
        baskets.select("basket_id", "doc_kind").join(counts, "basket_id", "left")
        .groupBy("doc_kind", F.coalesce("lines", F.lit(0)).cast("int").alias("lines"))
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


def basket_values(baskets: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Value of each basket with lines: sum of quantity x unit price."""
    return _shop_lines(baskets, basket_lines).groupBy("shop_code", "basket_id").agg(
        F.sum(_line_revenue()).cast(C.MONEY).alias("value")
    )


def approx_basket_value_quantiles(baskets: DataFrame, basket_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket value per shop.

    ``percentile_approx`` keeps a bounded-size summary per shop (rank error
    about 1/accuracy), so a shop with most of the baskets costs no more
    memory than a small one.
    """
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    per_shop = basket_values(baskets, basket_lines).where(F.col("value").isNotNull()).groupBy("shop_code").agg(
        F.count(F.lit(1)).alias("baskets"), q.alias("q")
    )
    return per_shop.select(
        "shop_code", "baskets",
        F.col("q")[0].cast(C.MONEY).alias("p50"),
        F.col("q")[1].cast(C.MONEY).alias("p90"),
        F.col("q")[2].cast(C.MONEY).alias("p99"),
    )


def _frequent(batches, counters: int):
    """Summary of one partition: at most ``counters`` barcodes with their units, and a row with all units."""
    kept, everything = pa.table({"item_barcode": pa.array([], pa.string()), "units": pa.array([], pa.int64())}), 0
    for batch in batches:
        everything += pc.sum(batch.column("units")).as_py() or 0
        kept = pa.concat_tables([kept, pa.table(batch.columns, schema=kept.schema)])
        kept = kept.group_by("item_barcode").aggregate([("units", "sum")]).select([0, 1]).rename_columns(kept.schema.names)
        if len(kept) > counters:
            # Taking the same amount from more than ``counters`` barcodes at once bounds what each can lose.
            least = int(np.partition(kept.column("units").to_numpy(), -counters - 1)[-counters - 1])
            kept = kept.set_column(1, "units", pc.subtract(kept.column("units"), least))
            kept = kept.filter(pc.greater(kept.column("units"), 0))
    yield from kept.append_column("all_units", pa.array([0] * len(kept), pa.int64())).to_batches()
    yield pa.RecordBatch.from_pydict({"item_barcode": [None], "units": [0], "all_units": [everything]}, pa.schema(
        [("item_barcode", pa.string()), ("units", pa.int64()), ("all_units", pa.int64())]))


def approx_item_frequency(basket_lines: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Barcodes selling at least about ``support`` of all units, found in one scan.

    Each partition of the distinct lines keeps a Misra-Gries summary of
    2 / ``error`` barcodes, however many it sees, and the summaries add up.
    An estimate is never above the true units and at most ``error`` / 2 of
    all units below them. A barcode is reported when its estimate reaches
    ``support - error / 2``, so every barcode at ``support`` is listed and
    none below ``support - error``. Quantities must not be negative; a null
    quantity counts 0 and lines without a barcode count only in the total.
    """
    counters = math.ceil(2 / error)
    lines = distinct_lines(basket_lines).select("item_barcode", F.coalesce("quantity", F.lit(0)).cast("bigint").alias("units"))
    summaries = lines.mapInArrow(lambda batches: _frequent(batches, counters), "item_barcode string, units bigint, all_units bigint")
    per_item = summaries.groupBy("item_barcode").agg(F.sum("units").alias("units_estimate"), F.sum("all_units").alias("all_units"))
    # The row without a barcode carries the total; only barcodes near the limit are compared with it.
    total = per_item.agg(F.sum("all_units")).scalar()
    return per_item.where(F.col("item_barcode").isNotNull() & (F.col("units_estimate") > 0)
                          & (F.col("units_estimate") >= total * (support - error / 2))).select("item_barcode", "units_estimate")


def revenue_trend_per_shop(baskets: DataFrame, basket_lines: DataFrame, origin: str = TREND_ORIGIN) -> DataFrame:
    """Least-squares line through each shop's daily revenue.

    Days without sales count 0 between the first and last sale day. Their
    terms vanish from the sums of y and d*y, and the sums of d and d^2 over a
    run of whole days have closed forms, so no calendar of zero days is
    generated.
    """
    d = F.datediff(F.to_date("sold_at"), F.lit(origin).cast("date"))
    span = baskets.groupBy("shop_code").agg(F.min(d).alias("d0"), F.max(d).alias("d1"))
    daily = (
        _shop_lines(baskets, basket_lines)
        .groupBy("shop_code", d.alias("d"))
        .agg(F.coalesce(F.sum(_line_revenue()), F.lit(0)).cast("double").alias("y"))
        .groupBy("shop_code")
        .agg(F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("d")).alias("sdy"))
    )
    s = span.join(daily, "shop_code", "left").select(
        "shop_code", "d0", "d1",
        F.coalesce("sy", F.lit(0.0)).alias("sy"), F.coalesce("sdy", F.lit(0.0)).alias("sdy"),
    )
    n = (F.col("d1") - F.col("d0") + 1).cast("double")

    def sq(m):
        m = m.cast("double")
        return m * (m + 1) * (2 * m + 1) / 6

    sd = n * (F.col("d0") + F.col("d1")).cast("double") / 2
    sdd = sq(F.col("d1")) - sq(F.col("d0") - 1)
    denom = n * sdd - sd * sd
    slope = F.when(n > 1, (n * F.col("sdy") - sd * F.col("sy")) / denom)
    intercept = F.when(n > 1, (F.col("sy") - slope * sd) / n).otherwise(F.col("sy"))
    return s.select("shop_code", n.cast("int").alias("days"), slope.alias("slope"), intercept.alias("intercept"))


def forecast_item_demand(
    baskets: DataFrame, basket_lines: DataFrame, stock: DataFrame, history_weeks: int = 8, horizon_weeks: int = 4
) -> DataFrame:
    """Weekly units forecast per shop and product, with stock cover.

    Every product that a shop stocks or ever sold gets a row for each of the
    next ``horizon_weeks`` weeks. The forecast is its mean weekly units over
    the last ``history_weeks`` full weeks of the data (weeks without sales
    count 0), so that a product no longer sold is forecast 0;
    ``weeks_of_cover`` divides the current stock by it. The week of the
    newest sale counts only if that sale was on its Sunday.
    """
    lines = _shop_lines(baskets, basket_lines)
    newest = F.max("sold_at").cast("date")
    end = F.lit(baskets.agg(F.date_trunc("week", F.date_add(newest, 1)).cast("date").alias("end")).first()["end"])
    rate = lines.groupBy("shop_code", F.col("item_barcode").alias("product_id")).agg(
        (F.coalesce(F.sum(F.when(
            (F.col("sold_at") >= F.date_sub(end, 7 * history_weeks)) & (F.col("sold_at") < end), F.col("quantity"))),
            F.lit(0)) / F.lit(history_weeks)).cast("double").alias("weekly_units"))
    with_stock = rate.join(stock.select("shop_code", "product_id", "product_quantity"), ["shop_code", "product_id"], "full")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks)))
    units = F.coalesce("weekly_units", F.lit(0.0))
    return with_stock.select(
        "shop_code", "product_id", ahead.alias("weeks_ahead"), units.alias("forecast_units"), "product_quantity",
        F.when(units > 0, F.col("product_quantity") / units).alias("weeks_of_cover"),
    ).withColumn("week_start", F.date_add(end, (F.col("weeks_ahead") - 1) * 7))


# Reference SQL (DuckDB, tables as views under their names) of the sales
# reports, used to test them.
BRAND_SHARE_PER_SHOP_SQL = """
WITH per_brand AS (
  SELECT b.shop_code, l.item_brand, sum(l.quantity) AS units,
         CAST(coalesce(sum(l.quantity * CAST(l.price_ind AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue
  FROM (SELECT DISTINCT * FROM basket_lines) l JOIN baskets b USING (basket_id)
  GROUP BY 1, 2)
SELECT shop_code, item_brand, units, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY shop_code) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY shop_code) AS DOUBLE) END AS share
FROM per_brand"""

CROSS_SHOP_ITEM_OVERLAP_SQL = """
SELECT l.item_barcode, count(DISTINCT b.shop_code) AS shops, sum(l.quantity) AS units,
       count(DISTINCT l.basket_id) AS baskets
FROM (SELECT DISTINCT * FROM basket_lines) l JOIN baskets b USING (basket_id)
GROUP BY 1 HAVING count(DISTINCT b.shop_code) >= 2"""

SIZE_DEMAND_BY_MODEL_SQL = """
WITH per_size AS (
  SELECT item_brand, item_name, item_size, sum(quantity) AS units
  FROM (SELECT DISTINCT * FROM basket_lines) GROUP BY 1, 2, 3)
SELECT item_brand, item_name, item_size, units,
       CASE WHEN sum(units) OVER (PARTITION BY item_brand, item_name) <> 0
            THEN units / sum(units) OVER (PARTITION BY item_brand, item_name) END AS share
FROM per_size"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT b.doc_kind, CAST(coalesce(c.lines, 0) AS INTEGER) AS lines, count(*) AS baskets
FROM baskets b LEFT JOIN (SELECT basket_id, count(DISTINCT line_no) AS lines
                          FROM basket_lines GROUP BY 1) c USING (basket_id)
GROUP BY 1, 2"""

REVENUE_TREND_PER_SHOP_SQL = """
WITH span AS (
  SELECT shop_code, min(CAST(sold_at AS DATE)) AS d0, max(CAST(sold_at AS DATE)) AS d1 FROM baskets GROUP BY 1),
daily AS (
  SELECT b.shop_code, CAST(b.sold_at AS DATE) AS day,
         sum(l.quantity * CAST(l.price_ind AS DECIMAL(18,2))) AS y
  FROM (SELECT DISTINCT * FROM basket_lines) l JOIN baskets b USING (basket_id) GROUP BY 1, 2),
grid AS (
  SELECT s.shop_code, CAST(g.day AS DATE) AS day
  FROM span s, LATERAL unnest(generate_series(CAST(s.d0 AS TIMESTAMP), CAST(s.d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS g(day)),
pts AS (
  SELECT g.shop_code, date_diff('day', DATE '2025-01-01', g.day) AS d, CAST(coalesce(d.y, 0) AS DOUBLE) AS y
  FROM grid g LEFT JOIN daily d ON d.shop_code = g.shop_code AND d.day = g.day)
SELECT shop_code, CAST(count(*) AS INTEGER) AS days,
       CASE WHEN count(*) > 1 THEN regr_slope(y, d) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, d) ELSE max(y) END AS intercept
FROM pts GROUP BY 1"""
