"""Data-quality reports over parsed documents and EDIFACT messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C
from retail_warehouse.operators.warehouse import DOC_KEY, _format_rank
from retail_warehouse.sources import documents as D

# Numeric fields of each document type and the rule their text must meet.
RECEIPT_NUMBERS = {"value_sum": "money"}
RECEIPT_LINE_NUMBERS = {"item_quantity": "quantity", "price_ind": "money", "total_value": "money"}
INVOICE_NUMBERS = {"value_sum_net": "money", "value_sum_gross": "money"}
INVOICE_LINE_NUMBERS = {
    "item_quantity": "quantity", "price_ind_net": "money", "value_net": "money",
    "price_ind_gross": "money", "value_gross": "money",
}
SHAPE = {"quantity": C.QUANTITY_SHAPE, "money": C.MONEY_SHAPE}


def coerce_numbers(parsed: DataFrame) -> DataFrame:
    """Numeric fields whose written text is not a valid number.

    One row per failing field: file_id, field (``items.`` for line fields),
    line_no (null for header fields) and the text as written.
    """
    parts = []
    for doc, header, lines in (("receipt", RECEIPT_NUMBERS, RECEIPT_LINE_NUMBERS),
                               ("invoice", INVOICE_NUMBERS, INVOICE_LINE_NUMBERS)):
        d = F.col(doc)
        checks = [
            F.struct(F.lit(f).alias("field"), F.lit(None).cast("int").alias("line_no"), d.getField(f).alias("text"),
                     d.getField(f).rlike(SHAPE[rule]).alias("valid"))
            for f, rule in header.items()
        ]
        line_checks = F.flatten(F.transform(
            d.getField("items"),
            lambda it, i: F.array(*[
                F.struct(F.lit(f"items.{f}").alias("field"), (i + 1).cast("int").alias("line_no"),
                         it.getField(f).alias("text"), it.getField(f).rlike(SHAPE[rule]).alias("valid"))
                for f, rule in lines.items()
            ]),
        ))
        parts.append(
            parsed.where(d.isNotNull())
            .select("file_id", F.inline(F.concat(F.array(*checks), line_checks)))
            .where(F.col("text").isNotNull() & ~F.col("valid"))
            .select("file_id", "field", "line_no", "text")
        )
    return reduce(DataFrame.unionByName, parts)


def _doc_values(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("receipt").isNotNull() | F.col("invoice").isNotNull()).select(
        "file_id",
        F.coalesce(F.col("receipt.receipt_date"), F.col("invoice.invoice_date")).alias("date_text"),
        F.coalesce(F.col("receipt.currency"), F.col("invoice.currency")).alias("currency_text"),
    )


def parse_document_dates(parsed: DataFrame) -> DataFrame:
    return _doc_values(parsed).select("file_id", "date_text", C.parse_document_time("date_text").alias("doc_ts"))


def normalize_currencies(parsed: DataFrame) -> DataFrame:
    return _doc_values(parsed).select("file_id", "currency_text", C.currency_codes("currency_text").alias("currency_code"))


def edifact_segment_count_check(routed_text: DataFrame) -> DataFrame:
    """EDIFACT messages whose UNT count or reference disagrees with the message."""
    msgs = routed_text.where((F.col("doc_type") == "invoice") & (F.col("format") == "edifact")).select(
        "file_id", D.edifact_segments("text").alias("segs")
    )
    tags = F.transform("segs", lambda s: F.split(s, r"\+").getItem(0))
    unh = F.array_position(tags, "UNH")
    unt_from_end = F.array_position(F.reverse(tags), "UNT")
    with_pos = msgs.select(
        "file_id", "segs", unh.alias("unh"),
        F.when(unt_from_end > 0, F.size("segs") - unt_from_end + 1).alias("unt"),
    ).where((F.col("unh") > 0) & F.col("unt").isNotNull())
    unh_seg, unt_seg = F.element_at("segs", F.col("unh").cast("int")), F.element_at("segs", F.col("unt").cast("int"))
    declared_text = F.get(F.split(unt_seg, r"\+"), 1)
    checked = with_pos.select(
        "file_id",
        F.when(declared_text.rlike("^[0-9]+$"), declared_text.try_cast("int")).alias("declared"),
        (F.col("unt") - F.col("unh") + 1).cast("int").alias("actual"),
        F.coalesce(F.get(F.split(unh_seg, r"\+"), 1) == F.get(F.split(unt_seg, r"\+"), 2), F.lit(False)).alias("ids_match"),
    )
    return checked.where(F.col("declared").isNull() | (F.col("declared") != F.col("actual")) | ~F.col("ids_match"))


def _comparable(docs: DataFrame) -> DataFrame:
    """Copies of both types with the fields compared between copies as text."""
    r, i = F.col("receipt"), F.col("invoice")
    is_receipt = F.col("doc_type") == "receipt"
    totals = F.when(is_receipt, F.to_json(F.struct(r.getField("value_sum").alias("value_sum")))).otherwise(
        F.to_json(F.struct(i.getField("value_sum_net").alias("net"), i.getField("value_sum_gross").alias("gross"))))

    def lines_of(items, price):
        return F.to_json(F.struct(
            F.size(items).alias("n"),
            F.transform(items, lambda it: F.struct(
                it.getField("item_barcode").alias("b"), it.getField("item_quantity").alias("q"),
                it.getField(price).alias("p"))).alias("l"),
        ))

    lines = F.when(is_receipt, lines_of(r.getField("items"), "price_ind")).otherwise(
        lines_of(i.getField("items"), "price_ind_gross"))
    buyer = i.getField("buyer")
    return docs.select(
        *DOC_KEY, "file_id", "format", "modified_at",
        F.struct(
            F.col("doc_ts").cast("string").alias("doc_ts"),
            F.coalesce(r.getField("vendor_address"), i.getField("vendor_address")).alias("vendor_address"),
            totals.alias("totals"),
            lines.alias("lines"),
            i.getField("addit_notes").alias("addit_notes"),
            F.when(buyer.isNotNull(), F.to_json(F.struct(
                buyer.getField("buyer_name"), buyer.getField("buyer_vat"), buyer.getField("address")))).alias("buyer"),
        ).alias("v"),
    )


COMPARED_FIELDS = ("doc_ts", "vendor_address", "totals", "lines", "addit_notes", "buyer")


def format_copy_conflicts(docs: DataFrame) -> DataFrame:
    """Copies of a document that differ from the chosen copy, field by field.

    The chosen copy of each key is found with one aggregation (as in
    deduplication) and joined back to the copies of keys with two or more;
    nulls compare equal.
    """
    copies = _comparable(docs)
    chosen = copies.groupBy(*DOC_KEY).agg(
        F.min(F.struct(_format_rank(F.col("format")).alias("r"), F.col("modified_at").alias("m"),
                       F.col("file_id").alias("fid"), F.col("v").alias("v"))).alias("c"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") >= 2)
    a, b = copies.alias("a"), chosen.alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in DOC_KEY]
    joined = a.join(b, cond, "inner").where(F.col("a.file_id") != F.col("b.c.fid"))
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"a.v.{f}").eqNullSafe(F.col(f"b.c.v.{f}")), F.lit(f)) for f in COMPARED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return joined.select(*[F.col(f"a.{k}").alias(k) for k in DOC_KEY], F.col("a.file_id").alias("file_id"),
                         F.explode(diffs).alias("field"))
