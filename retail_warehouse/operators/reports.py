"""Consolidated reports over the warehouse tables.

Reports aggregate facts first and only then attach dimension names, so the
join sees one row per group instead of one per document. Dimension joins
are left to adaptive execution, which broadcasts a side only when its
measured size is under the broadcast threshold and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C
from retail_warehouse.operators.ranking import top_k_per_group


def _money_sum(c) -> F.Column:
    """Sum of money with nulls skipped and 0 over nothing."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(C.MONEY)


def daily_revenue_per_shop(fact_receipt: DataFrame, fact_invoice: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """What each shop sold each day over receipts and invoices.

    Receipts and invoices are stacked and grouped once; a null vendor or
    date forms its own group. revenue = receipt_value + invoice_gross.
    """
    stacked = fact_receipt.select(
        "vendor_id",
        F.col("receipt_date").alias("sale_date"),
        F.lit(1).alias("is_receipt"),
        F.col("value_sum").alias("receipt_value"),
        F.lit(0).alias("is_invoice"),
        F.lit(None).cast(C.MONEY).alias("invoice_gross"),
    ).unionByName(
        fact_invoice.select(
            "vendor_id",
            F.col("invoice_date").alias("sale_date"),
            F.lit(0).alias("is_receipt"),
            F.lit(None).cast(C.MONEY).alias("receipt_value"),
            F.lit(1).alias("is_invoice"),
            F.col("value_sum_gross").alias("invoice_gross"),
        )
    )
    daily = stacked.groupBy("vendor_id", "sale_date").agg(
        F.sum("is_receipt").cast("bigint").alias("receipts"),
        _money_sum("receipt_value").alias("receipt_value"),
        F.sum("is_invoice").cast("bigint").alias("invoices"),
        _money_sum("invoice_gross").alias("invoice_gross"),
    )
    names = dim_vendor.select("vendor_id", "vendor_name")
    return daily.join(names, "vendor_id", "left").select(
        "vendor_id", "vendor_name", "sale_date", "receipts", "receipt_value", "invoices", "invoice_gross",
        (F.col("receipt_value") + F.col("invoice_gross")).cast(C.MONEY).alias("revenue"),
    )


def monthly_vat_summary(fact_receipt: DataFrame, fact_invoice: DataFrame) -> DataFrame:
    """Invoiced net, gross and VAT plus receipt takings per shop and month."""
    stacked = fact_invoice.select(
        "vendor_id",
        F.trunc("invoice_date", "month").alias("month"),
        F.lit(1).alias("is_invoice"),
        F.col("value_sum_net").alias("net"),
        F.col("value_sum_gross").alias("gross"),
        F.lit(0).alias("is_receipt"),
        F.lit(None).cast(C.MONEY).alias("receipt_gross"),
    ).unionByName(
        fact_receipt.select(
            "vendor_id",
            F.trunc("receipt_date", "month").alias("month"),
            F.lit(0).alias("is_invoice"),
            F.lit(None).cast(C.MONEY).alias("net"),
            F.lit(None).cast(C.MONEY).alias("gross"),
            F.lit(1).alias("is_receipt"),
            F.col("value_sum").alias("receipt_gross"),
        )
    )
    m = stacked.groupBy("vendor_id", "month").agg(
        F.sum("is_invoice").cast("bigint").alias("invoices"),
        _money_sum("net").alias("net"),
        _money_sum("gross").alias("gross"),
        F.sum("is_receipt").cast("bigint").alias("receipts"),
        _money_sum("receipt_gross").alias("receipt_gross"),
    )
    return m.select(
        "vendor_id", "month", "invoices", "net", "gross",
        (F.col("gross") - F.col("net")).cast(C.MONEY).alias("vat"),
        "receipts", "receipt_gross",
    )


def _sold_lines(fact_receipt_item: DataFrame, fact_invoice_item: DataFrame) -> DataFrame:
    return fact_receipt_item.select(
        "vendor_id", "item_id", "item_quantity",
        F.col("price_ind").alias("unit_gross"),
        F.col("total_value").alias("line_gross"),
    ).unionByName(
        fact_invoice_item.select(
            "vendor_id", "item_id", "item_quantity",
            F.col("price_ind_gross").alias("unit_gross"),
            F.col("value_gross").alias("line_gross"),
        )
    )


def top_items_per_shop(
    fact_receipt_item: DataFrame, fact_invoice_item: DataFrame, dim_item: DataFrame, k: int = 10
) -> DataFrame:
    """Each shop's k best-selling items by units (ties by item id).

    Units are aggregated per (vendor, item) before ranking, and the ranking
    keeps k candidates per hashed bucket of a shop before the final order.
    """
    per_item = (
        _sold_lines(fact_receipt_item, fact_invoice_item)
        .where(F.col("vendor_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("vendor_id", "item_id")
        .agg(
            F.coalesce(F.sum("item_quantity"), F.lit(0)).cast("bigint").alias("units"),
            _money_sum("line_gross").alias("revenue"),
        )
    )
    top = top_k_per_group(per_item, ["vendor_id"], [F.col("units").desc(), F.col("item_id").asc()], k)
    return top.join(dim_item.select("item_id", "item_name_brand_size"), "item_id", "left").select(
        "vendor_id", F.col("rank").cast("int").alias("rank"), "item_id", "item_name_brand_size", "units", "revenue"
    )


def price_spread_by_item(fact_receipt_item: DataFrame, fact_invoice_item: DataFrame) -> DataFrame:
    """Least and greatest unit gross price of each item across shops."""
    lines = _sold_lines(fact_receipt_item, fact_invoice_item).where(
        F.col("item_id").isNotNull() & F.col("unit_gross").isNotNull()
    )
    return lines.groupBy("item_id").agg(
        F.min("unit_gross").alias("min_price"),
        F.max("unit_gross").alias("max_price"),
        F.count_distinct("vendor_id").alias("shops"),
        F.count(F.lit(1)).alias("lines"),
    )


def buyer_revenue_ranking(fact_invoice: DataFrame, dim_buyer: DataFrame, k: int = 20) -> DataFrame:
    """Top k invoice buyers per month by gross value (ties by buyer id)."""
    per_buyer = (
        fact_invoice.where(F.col("buyer_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy(F.trunc("invoice_date", "month").alias("month"), "buyer_id")
        .agg(F.count(F.lit(1)).alias("invoices"), _money_sum("value_sum_gross").alias("gross"))
    )
    top = top_k_per_group(per_buyer, ["month"], [F.col("gross").desc(), F.col("buyer_id").asc()], k)
    return top.join(dim_buyer.select("buyer_id", "buyer_name"), "buyer_id", "left").select(
        "month", F.col("rank").cast("int").alias("rank"), "buyer_id", "buyer_name", "invoices", "gross"
    )


def approx_distinct_buyers(fact_invoice: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct buyers per shop and month (HyperLogLog++).

    The sketch is a fixed-size partial aggregate, so the cost stays flat no
    matter how many buyers a shop has.
    """
    return (
        fact_invoice.where(
            F.col("vendor_id").isNotNull() & F.col("buyer_id").isNotNull() & F.col("invoice_date").isNotNull()
        )
        .groupBy("vendor_id", F.trunc("invoice_date", "month").alias("month"))
        .agg(F.approx_count_distinct("buyer_id", relative_error).cast("double").alias("buyers_estimate"))
    )


def document_total_mismatches(chosen_receipts: DataFrame, chosen_invoices: DataFrame) -> DataFrame:
    """Documents whose written header totals disagree with their lines.

    A check is skipped when the header total or any added line amount is
    null; a document without lines sums to 0.
    """

    def line_sum(items, field):
        amounts = F.transform(items, lambda it: it.getField(field))
        has_null = F.exists(amounts, lambda a: a.isNull())
        total = F.aggregate(amounts, F.lit(0).cast("decimal(28,2)"), lambda acc, a: (acc + a).cast("decimal(28,2)"))
        return F.when(~has_null, total.cast(C.MONEY))

    def check(df, doc_type, name, header, field):
        return df.select(
            F.lit(doc_type).alias("doc_type"),
            C.key64_unless_all_null("vendor_vat", "vendor_name").alias("vendor_id"),
            F.col("doc_id").alias("document_id"),
            F.lit(name).alias("check"),
            F.col(header).alias("header"),
            line_sum(F.col("items"), field).alias("lines"),
        ).where(F.col("header").isNotNull() & F.col("lines").isNotNull() & (F.col("header") != F.col("lines")))

    return (
        check(chosen_receipts, "receipt", "value_sum", "value_sum", "total_value")
        .unionByName(check(chosen_invoices, "invoice", "net", "value_sum_net", "value_net"))
        .unionByName(check(chosen_invoices, "invoice", "gross", "value_sum_gross", "value_gross"))
    )


def invoice_vat_check(fact_invoice_item: DataFrame, rate: str = "0.77") -> DataFrame:
    """Invoice lines whose net unit price or line values break the shops' arithmetic."""
    gross, net, qty = F.col("price_ind_gross"), F.col("price_ind_net"), F.col("item_quantity")
    rules = [
        ("net_unit", F.round(gross * F.lit(rate).cast("decimal(3,2)"), 2), net, [gross]),
        ("net_value", net * qty, F.col("value_net"), [net, qty]),
        ("gross_value", gross * qty, F.col("value_gross"), [gross, qty]),
    ]
    out = None
    for name, expected, found, inputs in rules:
        present = found.isNotNull()
        for c in inputs:
            present = present & c.isNotNull()
        part = fact_invoice_item.where(present).select(
            "vendor_id", "invoice_id", "line_no",
            F.lit(name).alias("rule"),
            expected.cast(C.MONEY).alias("expected"),
            found.cast(C.MONEY).alias("found"),
        ).where(F.col("expected") != F.col("found"))
        out = part if out is None else out.unionByName(part)
    return out


def currency_mix_report(chosen_receipts: DataFrame, chosen_invoices: DataFrame) -> DataFrame:
    """Documents mixing currencies or whose header codes disagree with their lines."""

    def part(df, doc_type, total):
        line_codes = F.array_sort(F.array_distinct(F.filter(
            F.transform("items", lambda it: it.getField("currency")), lambda c: c.isNotNull())))
        return df.select(
            F.lit(doc_type).alias("doc_type"),
            C.key64_unless_all_null("vendor_vat", "vendor_name").alias("vendor_id"),
            F.col("doc_id").alias("document_id"),
            C.currency_codes("currency").alias("header_codes"),
            F.when(F.size(line_codes) > 0, F.array_join(line_codes, ",")).alias("line_codes"),
            F.col(total).alias("total"),
        ).where(
            F.col("header_codes").contains(",") | ~F.col("header_codes").eqNullSafe(F.col("line_codes"))
        )

    return part(chosen_receipts, "receipt", "value_sum").unionByName(
        part(chosen_invoices, "invoice", "value_sum_gross")
    )


def vendor_address_history(chosen_receipts: DataFrame, chosen_invoices: DataFrame) -> DataFrame:
    """Validity intervals of each vendor address seen on documents.

    Addresses are collapsed per vendor first (one row per distinct address),
    so the ordering window runs over a vendor's few addresses, not its
    documents.
    """
    cols = ["vendor_vat", "vendor_name", "vendor_address", "doc_ts"]
    seen = (
        chosen_receipts.select(*cols).unionByName(chosen_invoices.select(*cols))
        .where(F.col("vendor_address").isNotNull() & F.col("doc_ts").isNotNull()
               & (F.col("vendor_vat").isNotNull() | F.col("vendor_name").isNotNull()))
        .groupBy(C.key64("vendor_vat", "vendor_name").alias("vendor_id"), "vendor_address")
        .agg(F.min("doc_ts").alias("first_seen"), F.max("doc_ts").alias("last_seen"))
    )
    w = Window.partitionBy("vendor_id").orderBy("first_seen", "vendor_address")
    nxt = F.lead("first_seen").over(w)
    return seen.select(
        "vendor_id", "vendor_address", "first_seen", "last_seen",
        F.col("first_seen").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )
