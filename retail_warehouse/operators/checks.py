"""Constraint checks: keys, uniqueness, not-null and foreign keys.

Each rule is one aggregation or one anti-join; all rules are stacked into
one result, so a clean input gives an empty table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_text(cols) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, table: str, cols: list[str], rule: str) -> DataFrame:
    """Key values (all parts non-null) held by more than one row."""
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return (
        present.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                F.lit(",".join(cols)).alias("columns"), _key_text(cols).alias("value"), "rows")
    )


def null_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """One row per column that has nulls: how many rows lack it."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("columns"), F.col(c).alias("rows")) for c in cols
    ])).alias("x")).select("x.*")
    return stacked.where(F.col("rows") > 0).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), "columns",
        F.lit(None).cast("string").alias("value"), F.col("rows").cast("bigint").alias("rows"),
    )


def check_keys(tables: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, unique and not-null violations of the shop tables and dimensions."""
    parts = []

    def pk(name, cols):
        parts.append(duplicate_keys(tables[name], name, cols, "primary_key"))
        parts.append(null_counts(tables[name], name, cols))

    pk("shoe_catalog", ["shoe_id"])
    parts.append(null_counts(tables["shoe_catalog"], "shoe_catalog", ["shoe_model_name", "shoe_price"]))
    pk("stock_levels", ["shop_code", "product_id"])
    pk("client_accounts", ["client_id"])
    parts.append(duplicate_keys(tables["client_accounts"], "client_accounts", ["shop_code", "client_email"], "unique"))
    parts.append(null_counts(tables["client_accounts"], "client_accounts",
                             ["client_first_name", "client_last_name", "client_email"]))
    pk("baskets", ["basket_id"])
    pk("basket_lines", ["basket_id", "line_no"])
    for name, key in (("dim_item", "item_id"), ("dim_vendor", "vendor_id"), ("dim_buyer", "buyer_id")):
        parts.append(duplicate_keys(dims[name], name, [key], "unique"))
    return reduce(DataFrame.unionByName, parts)


def orphans(children: list[tuple[DataFrame, str]], cols: list[str], parent: DataFrame,
            parent_cols: list[str]) -> DataFrame:
    """Non-null references of child tables with no parent row.

    ``children`` are (table, name) pairs that all reference the same parent
    key through ``cols``; their references are stacked and anti-joined once.
    """
    names = [f"k{i}" for i in range(len(cols))]
    refs = None
    for child, child_name in children:
        r = child.select(F.lit(f"{child_name}.{','.join(cols)}").alias("relation"),
                         *[F.col(c).alias(n) for c, n in zip(cols, names)])
        for n in names:
            r = r.where(F.col(n).isNotNull())
        refs = r if refs is None else refs.unionByName(r)
    keys = parent.select(*[F.col(c).alias(n) for c, n in zip(parent_cols, names)]).distinct()
    return (
        refs.join(keys, names, "left_anti")
        .groupBy("relation", *names).agg(F.count(F.lit(1)).alias("rows"))
        .select("relation", _key_text(names).alias("value"), "rows")
    )


def warehouse_orphans(w: dict[str, DataFrame]) -> DataFrame:
    """Fact references with no dimension row, and lines with no header."""
    facts = ("fact_receipt", "fact_receipt_item", "fact_invoice", "fact_invoice_item")
    parts = [
        orphans([(w[n], n) for n in facts], ["vendor_id"], w["dim_vendor"], ["vendor_id"]),
        orphans([(w["fact_invoice"], "fact_invoice")], ["buyer_id"], w["dim_buyer"], ["buyer_id"]),
        orphans([(w[n], n) for n in ("fact_receipt_item", "fact_invoice_item")], ["item_id"],
                w["dim_item"], ["item_id"]),
        orphans([(w["fact_receipt_item"], "fact_receipt_item")], ["vendor_id", "receipt_id"],
                w["fact_receipt"], ["vendor_id", "receipt_id"]),
        orphans([(w["fact_invoice_item"], "fact_invoice_item")], ["vendor_id", "invoice_id"],
                w["fact_invoice"], ["vendor_id", "invoice_id"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def shop_orphans(s: dict[str, DataFrame]) -> DataFrame:
    """Shop-table references with no parent: models, baskets and shops."""
    with_shop = ("stock_levels", "client_accounts", "baskets", "landing_files", "shop_archives")
    return reduce(DataFrame.unionByName, [
        orphans([(s["stock_levels"], "stock_levels")], ["shoe_id"], s["shoe_catalog"], ["shoe_id"]),
        orphans([(s["basket_lines"], "basket_lines")], ["basket_id"], s["baskets"], ["basket_id"]),
        orphans([(s[n], n) for n in with_shop], ["shop_code"], s["shops"], ["shop_code"]),
    ])


def check_foreign_keys(warehouse: dict[str, DataFrame], shop: dict[str, DataFrame]) -> DataFrame:
    """References with no parent in the warehouse and in the shop tables."""
    return warehouse_orphans(warehouse).unionByName(shop_orphans(shop))
