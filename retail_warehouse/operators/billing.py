"""Shop side: till baskets to numbered, priced documents.

A basket (one sale) becomes a receipt or an invoice. Lines are priced with
exact decimal arithmetic, documents are numbered per shop and type in time
order, and lines are nested under their header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C

# Receipt VAT rate, and the factor the shops use to get a net price from a
# gross one (gross - 0.23 x gross, not gross / 1.23).
RECEIPT_VAT = "0.23"
NET_FACTOR = "0.77"
INVOICE_VAT_TEXT = "23%"
INVOICE_UNIT = "Szt."

# Document id prefix of each document kind.
DOCUMENT_PREFIX = {"receipt": "GR-", "invoice": "INV-"}
DOCUMENT_TIME_FORMAT = "yyyy-MM-dd;HH:mm:ss"


def distinct_lines(basket_lines: DataFrame) -> DataFrame:
    """Basket lines with identical repeated rows counted once."""
    return basket_lines.distinct()


def number_documents(baskets: DataFrame) -> DataFrame:
    """Document number and id of each basket, per shop and kind in time order.

    Numbering a whole shop's year in one window would put that shop in one
    task. Instead baskets are counted per (shop, kind, day); a small window
    over those counts gives each day's starting offset, and a row number
    within the day completes the position.
    """
    b = baskets.select("basket_id", "shop_code", "doc_kind", "sold_at", F.to_date("sold_at").alias("day"))
    grp = ["shop_code", "doc_kind"]
    per_day = b.groupBy(*grp, "day").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*grp).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*grp, "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_day = Window.partitionBy(*grp, "day").orderBy("sold_at", "basket_id")
    numbered = b.withColumn("pos", F.row_number().over(in_day)).join(offsets, [*grp, "day"], "left").select(
        "basket_id", "shop_code", "doc_kind", "sold_at",
        (F.col("offset") + F.col("pos")).cast("bigint").alias("doc_no"),
    )
    return numbered.select(
        "basket_id", "shop_code", "doc_kind", "doc_no",
        document_id(F.col("doc_kind"), F.col("sold_at"), F.col("doc_no")).alias("document_id"),
    )


def document_id(kind: Column, sold_at: Column, doc_no: Column) -> Column:
    prefix = None
    for k, p in DOCUMENT_PREFIX.items():
        prefix = (F.when if prefix is None else prefix.when)(kind == k, F.lit(p))
    return F.concat(prefix, F.date_format(sold_at, DOCUMENT_TIME_FORMAT), F.lit("-"), doc_no.cast("string"))


def label_items(basket_lines: DataFrame) -> DataFrame:
    return distinct_lines(basket_lines).select(
        "basket_id", "line_no",
        C.receipt_label("item_name", "item_brand", "item_size").alias("receipt_label"),
        C.invoice_label("item_name", "item_brand", "item_size").alias("invoice_label"),
    )


def format_addresses(shops: DataFrame, baskets: DataFrame) -> DataFrame:
    shop_rows = shops.select(
        F.lit("shop").alias("kind"),
        F.col("shop_code").alias("owner"),
        C.vendor_address("street", "num_of_addr", "city", "country").alias("address"),
    )
    buyer_rows = baskets.where(F.col("buyer").isNotNull()).select(
        F.lit("buyer").alias("kind"),
        F.col("basket_id").cast("string").alias("owner"),
        C.buyer_address("buyer.address", "buyer.country").alias("address"),
    )
    return shop_rows.unionByName(buyer_rows)


def _lines_of_kind(baskets: DataFrame, basket_lines: DataFrame, kind: str) -> DataFrame:
    ids = baskets.where(F.col("doc_kind") == kind).select("basket_id")
    return distinct_lines(basket_lines).join(ids, "basket_id", "left_semi")


def price_receipt_lines(baskets: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Receipt lines: total = quantity x unit price, exactly; VAT rate 0.23."""
    lines = _lines_of_kind(baskets, basket_lines, "receipt")
    price = F.col("price_ind").cast(C.MONEY)
    return lines.select(
        "basket_id", "line_no", "item_barcode",
        F.col("quantity").alias("item_quantity"),
        price.alias("price_ind"),
        (price * F.col("quantity")).cast(C.MONEY).alias("total_value"),
        F.lit(RECEIPT_VAT).cast(C.RATE).alias("item_vat"),
        "currency",
        # Kept for assembling documents.
        "item_name", "item_brand", "item_size",
    )


def net_from_gross(gross: Column) -> Column:
    """Net unit price: gross - 0.23 x gross, rounded to cents half away from zero."""
    return F.round(gross.cast(C.MONEY) * F.lit(NET_FACTOR).cast("decimal(3,2)"), 2).cast(C.MONEY)


def price_invoice_lines(baskets: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Invoice lines: net unit price from gross, then net and gross values."""
    lines = _lines_of_kind(baskets, basket_lines, "invoice")
    gross = F.col("price_ind").cast(C.MONEY)
    net = net_from_gross(gross)
    qty = F.col("quantity")
    return lines.select(
        "basket_id", "line_no", "item_barcode",
        F.lit(INVOICE_UNIT).alias("item_meta_quantity"),
        qty.alias("item_quantity"),
        net.alias("price_ind_net"),
        (net * qty).cast(C.MONEY).alias("value_net"),
        gross.alias("price_ind_gross"),
        (gross * qty).cast(C.MONEY).alias("value_gross"),
        F.lit(INVOICE_VAT_TEXT).alias("item_vat"),
        "currency",
        "item_name", "item_brand", "item_size",
    )


def _money_sum(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(C.MONEY)


def _with_shop(baskets: DataFrame, shops: DataFrame, kind: str) -> DataFrame:
    """Baskets of one kind whose shop is known, with the shop's identity."""
    shop = shops.select(
        "shop_code", "vendor_name", "vendor_vat", "vendor_eori", "vendor_regon",
        C.vendor_address("street", "num_of_addr", "city", "country").alias("vendor_address"),
    )
    numbers = number_documents(baskets).select("basket_id", "document_id")
    return (
        baskets.where(F.col("doc_kind") == kind)
        .join(shop, "shop_code", "inner")
        .join(numbers, "basket_id", "left")
    )


RECEIPT_ITEM_NAMES = [
    "item_name_brand_size", "item_barcode", "item_quantity", "price_ind", "total_value", "item_vat", "currency",
]
INVOICE_ITEM_NAMES = [
    "item_name_brand_size", "item_barcode", "item_meta_quantity", "item_quantity", "price_ind_net",
    "value_net", "price_ind_gross", "value_gross", "item_vat", "currency",
]


def assemble_receipts(baskets: DataFrame, basket_lines: DataFrame, shops: DataFrame) -> DataFrame:
    """One receipt per receipt basket of a known shop, lines nested in order."""
    priced = price_receipt_lines(baskets, basket_lines).withColumn(
        "item_name_brand_size", C.receipt_label("item_name", "item_brand", "item_size")
    )
    entry = F.struct(F.col("line_no"), *[F.col(n) for n in RECEIPT_ITEM_NAMES])
    nested = priced.groupBy("basket_id").agg(
        F.array_sort(F.collect_list(entry)).alias("_items"),
        _money_sum("total_value").alias("value_sum"),
        F.array_sort(F.collect_set("currency")).alias("currencies"),
    )
    heads = _with_shop(baskets, shops, "receipt")
    out = heads.join(nested, "basket_id", "left")
    items = F.transform(F.col("_items"), lambda it: F.struct(*[it.getField(n).alias(n) for n in RECEIPT_ITEM_NAMES]))
    return out.select(
        "basket_id",
        F.col("document_id").alias("receipt_id"),
        "receipt_barcode",
        F.col("sold_at").alias("receipt_date"),
        "vendor_vat", "vendor_name", "vendor_address",
        F.coalesce(items, F.array().cast(f"array<struct<{_struct_ddl(priced, RECEIPT_ITEM_NAMES)}>>")).alias("items"),
        F.coalesce(F.col("value_sum"), F.lit(0).cast(C.MONEY)).alias("value_sum"),
        F.coalesce(F.col("currencies"), F.array().cast("array<string>")).alias("currencies"),
        "cash_reg_id",
    )


def assemble_invoices(baskets: DataFrame, basket_lines: DataFrame, shops: DataFrame) -> DataFrame:
    """One invoice per invoice basket of a known shop: buyer, lines, net and gross sums."""
    priced = price_invoice_lines(baskets, basket_lines).withColumn(
        "item_name_brand_size", C.invoice_label("item_name", "item_brand", "item_size")
    )
    entry = F.struct(F.col("line_no"), *[F.col(n) for n in INVOICE_ITEM_NAMES])
    nested = priced.groupBy("basket_id").agg(
        F.array_sort(F.collect_list(entry)).alias("_items"),
        _money_sum("value_net").alias("value_sum_net"),
        _money_sum("value_gross").alias("value_sum_gross"),
        F.array_sort(F.collect_set("currency")).alias("currencies"),
    )
    heads = _with_shop(baskets, shops, "invoice")
    out = heads.join(nested, "basket_id", "left")
    items = F.transform(F.col("_items"), lambda it: F.struct(*[it.getField(n).alias(n) for n in INVOICE_ITEM_NAMES]))
    buyer = F.when(
        F.col("buyer").isNotNull(),
        F.struct(
            F.col("buyer.buyer_name").alias("buyer_name"),
            F.col("buyer.buyer_vat").alias("buyer_vat"),
            F.col("buyer.buyer_eori").alias("buyer_eori"),
            F.col("buyer.buyer_regon").alias("buyer_regon"),
            C.buyer_address("buyer.address", "buyer.country").alias("address"),
        ),
    )
    return out.select(
        "basket_id",
        F.col("document_id").alias("invoice_id"),
        F.col("sold_at").alias("invoice_date"),
        "vendor_name", "vendor_vat", "vendor_eori", "vendor_regon", "vendor_address",
        buyer.alias("buyer"),
        F.coalesce(items, F.array().cast(f"array<struct<{_struct_ddl(priced, INVOICE_ITEM_NAMES)}>>")).alias("items"),
        F.coalesce(F.col("value_sum_net"), F.lit(0).cast(C.MONEY)).alias("value_sum_net"),
        F.coalesce(F.col("value_sum_gross"), F.lit(0).cast(C.MONEY)).alias("value_sum_gross"),
        "addit_notes",
        F.coalesce(F.col("currencies"), F.array().cast("array<string>")).alias("currencies"),
    )


def _struct_ddl(df: DataFrame, names: list[str]) -> str:
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    return ",".join(f"{n}:{types[n]}" for n in names)


# Reference SQL (DuckDB, tables as views under their names) of the pricing
# and numbering rules, used to test them.
NUMBER_DOCUMENTS_SQL = """
SELECT basket_id, shop_code, doc_kind, doc_no,
       CASE doc_kind WHEN 'receipt' THEN 'GR-' WHEN 'invoice' THEN 'INV-' END
         || strftime(sold_at, '%Y-%m-%d;%H:%M:%S') || '-' || CAST(doc_no AS VARCHAR) AS document_id
FROM (SELECT *, row_number() OVER (PARTITION BY shop_code, doc_kind ORDER BY sold_at, basket_id) AS doc_no
      FROM baskets)"""

LABEL_ITEMS_SQL = """
SELECT basket_id, line_no,
       concat_ws('|', item_name, item_brand, CAST(item_size AS VARCHAR)) AS receipt_label,
       concat_ws(';', item_name, item_brand, CAST(item_size AS VARCHAR)) AS invoice_label
FROM (SELECT DISTINCT * FROM basket_lines)"""

FORMAT_ADDRESSES_SQL = r"""
SELECT 'shop' AS kind, shop_code AS owner,
       nullif(concat_ws(' ', street, num_of_addr, city, country), '') AS address
FROM shops
UNION ALL
SELECT 'buyer', CAST(basket_id AS VARCHAR),
       nullif(concat_ws(', ', regexp_replace(buyer.address, '\r?\n', ', ', 'g'), buyer.country), '')
FROM baskets WHERE buyer IS NOT NULL"""

PRICE_RECEIPT_LINES_SQL = """
SELECT l.basket_id, l.line_no, l.item_barcode, l.quantity AS item_quantity,
       CAST(l.price_ind AS DECIMAL(18,2)) AS price_ind,
       CAST(CAST(l.price_ind AS DECIMAL(18,2)) * l.quantity AS DECIMAL(18,2)) AS total_value,
       CAST(0.23 AS DECIMAL(5,4)) AS item_vat, l.currency
FROM (SELECT DISTINCT * FROM basket_lines) l
WHERE l.basket_id IN (SELECT basket_id FROM baskets WHERE doc_kind = 'receipt')"""

PRICE_INVOICE_LINES_SQL = """
SELECT basket_id, line_no, item_barcode, 'Szt.' AS item_meta_quantity, quantity AS item_quantity,
       net AS price_ind_net, CAST(net * quantity AS DECIMAL(18,2)) AS value_net,
       gross AS price_ind_gross, CAST(gross * quantity AS DECIMAL(18,2)) AS value_gross,
       '23%' AS item_vat, currency
FROM (
  SELECT *, CAST(price_ind AS DECIMAL(18,2)) AS gross,
         CAST(round(CAST(price_ind AS DECIMAL(18,2)) * CAST(0.77 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS net
  FROM (SELECT DISTINCT * FROM basket_lines)
  WHERE basket_id IN (SELECT basket_id FROM baskets WHERE doc_kind = 'invoice'))"""


def number_lines(basket_lines: DataFrame) -> DataFrame:
    """Position of each distinct line within its basket, from 1, in line_no order.

    The window is per basket, so it never holds more than one basket's lines.
    """
    w = Window.partitionBy("basket_id").orderBy("line_no", "item_barcode")
    return distinct_lines(basket_lines).select(
        "basket_id", "line_no", F.row_number().over(w).cast("int").alias("position")
    )

NUMBER_LINES_SQL = """
SELECT basket_id, line_no, CAST(row_number() OVER (PARTITION BY basket_id ORDER BY line_no, item_barcode) AS INTEGER)
       AS position
FROM (SELECT DISTINCT * FROM basket_lines)"""
