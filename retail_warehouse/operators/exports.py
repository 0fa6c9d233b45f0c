"""Rendering documents as the shops' files: JSON, XML and EDIFACT.

Files are built as text with column expressions (``to_json``, ``concat``,
``array_join`` over ``transform``), so rendering runs in the JVM next to the
data and each basket is rendered independently, without any shuffle beyond
the one that nests its lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C
from retail_warehouse.operators import billing as B

# Extension written for each format.
EXTENSION = {"json": "json", "xml": "xml", "edifact": "edi"}
# Formats each document kind is written in.
FORMATS_OF_KIND = {"receipt": ("json", "xml"), "invoice": ("xml", "edifact")}
FILE_TIME_FORMAT = "yyyy_MM_dd__HH_mm_ss"


def export_file_name(kind: Column, sold_at: Column, basket_id: Column, fmt: str) -> Column:
    """``<kind>_<yyyy_MM_dd__HH_mm_ss>_<basket_id>.<ext>``: unique, no colons."""
    return F.concat(
        kind, F.lit("_"), F.date_format(sold_at, FILE_TIME_FORMAT), F.lit("_"),
        basket_id.cast("string"), F.lit("." + EXTENSION[fmt]),
    )


def name_export_files(baskets: DataFrame) -> DataFrame:
    parts = []
    for kind, formats in FORMATS_OF_KIND.items():
        for fmt in formats:
            parts.append(
                baskets.where(F.col("doc_kind") == kind).select(
                    "basket_id", F.lit(fmt).alias("format"),
                    export_file_name(F.col("doc_kind"), F.col("sold_at"), F.col("basket_id"), fmt).alias("file_name"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def sanitize_edifact_fields(baskets: DataFrame, shops: DataFrame) -> DataFrame:
    """Free-text fields of invoice baskets made safe for EDIFACT."""
    shop = shops.select(
        "shop_code", "vendor_name",
        C.vendor_address("street", "num_of_addr", "city", "country").alias("vendor_address"),
    )
    numbers = B.number_documents(baskets).select("basket_id", "document_id")
    inv = (
        baskets.where(F.col("doc_kind") == "invoice")
        .join(shop, "shop_code", "left")
        .join(numbers, "basket_id", "left")
    )
    return inv.select(
        "basket_id",
        C.edifact_safe("document_id").alias("document_id"),
        C.edifact_safe("vendor_name").alias("vendor_name"),
        C.edifact_safe("vendor_address").alias("vendor_address"),
        C.edifact_safe("buyer.buyer_name").alias("buyer_name"),
        C.edifact_safe(C.buyer_address("buyer.address", "buyer.country")).alias("buyer_address"),
        C.edifact_safe("addit_notes").alias("addit_notes"),
    )


def _document_time(c) -> Column:
    return F.date_format(C._col(c), B.DOCUMENT_TIME_FORMAT)


# ---------------------------------------------------------------- receipts


def _receipt_fields(r: DataFrame) -> DataFrame:
    """Every receipt value as the text the files carry."""
    items = F.transform(
        "items",
        lambda it: F.struct(
            it.getField("item_name_brand_size").alias("item_name_brand_size"),
            it.getField("item_barcode").alias("item_barcode"),
            it.getField("item_quantity").cast("string").alias("item_quantity"),
            C.money_text(it.getField("price_ind")).alias("price_ind"),
            C.money_text(it.getField("total_value")).alias("total_value"),
            F.when(it.getField("item_vat").isNotNull(), F.lit(B.RECEIPT_VAT)).alias("item_vat"),
            it.getField("currency").alias("currency"),
        ),
    )
    return r.select(
        "basket_id", "receipt_date",
        F.col("receipt_id"),
        F.col("receipt_barcode"),
        _document_time("receipt_date").alias("receipt_date_text"),
        "vendor_vat", "vendor_name", "vendor_address",
        items.alias("items"),
        C.total_text("value_sum").alias("value_sum"),
        C.currency_set_text("currencies").alias("currency"),
        "cash_reg_id",
    )


def receipt_json_content() -> Column:
    """JSON text of a receipt from the columns of ``_receipt_fields``."""
    doc = F.struct(
        F.col("receipt_id"), F.col("receipt_barcode"), F.col("receipt_date_text").alias("receipt_date"),
        F.col("vendor_vat"), F.col("vendor_name"), F.col("vendor_address"), F.col("items"),
        F.col("value_sum"), F.col("currency"), F.col("cash_reg_id"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false", "pretty": "true"})


def export_receipts_json(baskets: DataFrame, basket_lines: DataFrame, shops: DataFrame) -> DataFrame:
    r = _receipt_fields(B.assemble_receipts(baskets, basket_lines, shops))
    return r.select(
        "basket_id",
        export_file_name(F.lit("receipt"), F.col("receipt_date"), F.col("basket_id"), "json").alias("file_name"),
        receipt_json_content().alias("content"),
    )


def _xml(tag: str, c) -> Column:
    return C.xml_element(tag, c)


XML_DECLARATION = "<?xml version='1.0' encoding='utf-8'?>\n"


def receipt_xml_content() -> Column:
    """XML text of a receipt from the columns of ``_receipt_fields``."""
    item_xml = F.transform(
        "items",
        lambda it: F.concat(
            F.lit("\t\t<Item>\n"),
            *[F.concat(F.lit("\t\t\t"), _xml(n, it.getField(n)), F.lit("\n")) for n in B.RECEIPT_ITEM_NAMES],
            F.lit("\t\t</Item>\n"),
        ),
    )
    items = F.when(F.size("items") > 0, F.concat(F.lit("\t<Items>\n"), F.array_join(item_xml, ""), F.lit("\t</Items>\n"))) \
        .otherwise(F.lit("\t<Items />\n"))
    header = [
        ("ReceiptID", "receipt_id"), ("ReceiptBarcode", "receipt_barcode"), ("ReceiptDate", "receipt_date_text"),
        ("VendorVAT", "vendor_vat"), ("VendorName", "vendor_name"), ("VendorAddress", "vendor_address"),
    ]
    trailer = [("ValueSum", "value_sum"), ("Currency", "currency"), ("CashRegisterID", "cash_reg_id")]
    body = F.concat(
        F.lit(XML_DECLARATION + "<Receipt>\n"),
        *[F.concat(F.lit("\t"), _xml(t, c), F.lit("\n")) for t, c in header],
        items,
        *[F.concat(F.lit("\t"), _xml(t, c), F.lit("\n")) for t, c in trailer],
        F.lit("</Receipt>\n"),
    )
    return body


def export_receipts_xml(baskets: DataFrame, basket_lines: DataFrame, shops: DataFrame) -> DataFrame:
    r = _receipt_fields(B.assemble_receipts(baskets, basket_lines, shops))
    return r.select(
        "basket_id",
        export_file_name(F.lit("receipt"), F.col("receipt_date"), F.col("basket_id"), "xml").alias("file_name"),
        receipt_xml_content().alias("content"),
    )


# ---------------------------------------------------------------- invoices


def _invoice_fields(i: DataFrame) -> DataFrame:
    items = F.transform(
        "items",
        lambda it: F.struct(
            it.getField("item_name_brand_size").alias("item_name_brand_size"),
            it.getField("item_barcode").alias("item_barcode"),
            it.getField("item_meta_quantity").alias("item_meta_quantity"),
            it.getField("item_quantity").cast("string").alias("item_quantity"),
            C.money_text(it.getField("price_ind_net")).alias("price_ind_net"),
            C.money_text(it.getField("value_net")).alias("value_net"),
            C.money_text(it.getField("price_ind_gross")).alias("price_ind_gross"),
            C.money_text(it.getField("value_gross")).alias("value_gross"),
            it.getField("item_vat").alias("item_vat"),
            it.getField("currency").alias("currency"),
        ),
    )
    return i.select(
        "basket_id", "invoice_date",
        "invoice_id",
        _document_time("invoice_date").alias("invoice_date_text"),
        "vendor_name", "vendor_vat", "vendor_eori", "vendor_regon", "vendor_address",
        "buyer",
        items.alias("items"),
        C.total_text("value_sum_net").alias("value_sum_net"),
        C.total_text("value_sum_gross").alias("value_sum_gross"),
        "addit_notes",
        C.currency_set_text("currencies").alias("currency"),
    )


INVOICE_ITEM_TAGS = [
    ("ItemNameBrandSize", "item_name_brand_size"), ("ItemBarcode", "item_barcode"),
    ("ItemMetaQuantity", "item_meta_quantity"), ("ItemQuantity", "item_quantity"),
    ("PriceIndNet", "price_ind_net"), ("ValueNet", "value_net"), ("PriceIndGross", "price_ind_gross"),
    ("ValueGross", "value_gross"), ("ItemVAT", "item_vat"), ("Currency", "currency"),
]
BUYER_TAGS = [
    ("BuyerName", "buyer_name"), ("BuyerVAT", "buyer_vat"), ("BuyerEORI", "buyer_eori"),
    ("BuyerREGON", "buyer_regon"), ("Address", "address"),
]


def invoice_xml_content() -> Column:
    """XML text of an invoice from the columns of ``_invoice_fields``."""
    item_xml = F.transform(
        "items",
        lambda it: F.concat(
            F.lit("\t\t<Item>\n"),
            *[F.concat(F.lit("\t\t\t"), _xml(t, it.getField(n)), F.lit("\n")) for t, n in INVOICE_ITEM_TAGS],
            F.lit("\t\t</Item>\n"),
        ),
    )
    items = F.when(F.size("items") > 0, F.concat(F.lit("\t<Items>\n"), F.array_join(item_xml, ""), F.lit("\t</Items>\n"))) \
        .otherwise(F.lit("\t<Items />\n"))
    buyer = F.when(
        F.col("buyer").isNotNull(),
        F.concat(
            F.lit("\t<Buyer>\n"),
            *[F.concat(F.lit("\t\t"), _xml(t, F.col("buyer").getField(n)), F.lit("\n")) for t, n in BUYER_TAGS],
            F.lit("\t</Buyer>\n"),
        ),
    ).otherwise(F.lit("\t<Buyer />\n"))
    head = [
        ("InvoiceID", "invoice_id"), ("InvoiceDate", "invoice_date_text"), ("VendorName", "vendor_name"),
        ("VendorVAT", "vendor_vat"), ("VendorEORI", "vendor_eori"), ("VendorREGON", "vendor_regon"),
        ("VendorAddress", "vendor_address"),
    ]
    tail = [
        ("ValueSumNet", "value_sum_net"), ("ValueSumGross", "value_sum_gross"),
        ("AdditionalNotes", "addit_notes"), ("Currency", "currency"),
    ]
    body = F.concat(
        F.lit(XML_DECLARATION + "<Invoice>\n"),
        *[F.concat(F.lit("\t"), _xml(t, c), F.lit("\n")) for t, c in head],
        buyer,
        items,
        *[F.concat(F.lit("\t"), _xml(t, c), F.lit("\n")) for t, c in tail],
        F.lit("</Invoice>\n"),
    )
    return body


def export_invoices_xml(baskets: DataFrame, basket_lines: DataFrame, shops: DataFrame) -> DataFrame:
    i = _invoice_fields(B.assemble_invoices(baskets, basket_lines, shops))
    return i.select(
        "basket_id",
        export_file_name(F.lit("invoice"), F.col("invoice_date"), F.col("basket_id"), "xml").alias("file_name"),
        invoice_xml_content().alias("content"),
    )


def _seg(*parts) -> Column:
    """One EDIFACT segment: the parts concatenated and closed by '."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts], F.lit("'"))


def invoice_edifact_content() -> Column:
    """EDIFACT INVOIC message of an invoice from the columns of ``_invoice_fields``.

    Segments: UNH, BGM, DTM, NAD+SU, NAD+BY (with a buyer), CUX, eight per
    line (LIN IMD QTY PRI MOA PRI MOA TAX), MOA+77, MOA+79, FTX (with notes)
    and UNT, whose count includes UNH and UNT. Every value is passed through
    ``edifact_safe``.
    """
    s = C.edifact_safe
    doc_id = s("invoice_id")
    b = F.col("buyer")
    line_segments = F.transform(
        "items",
        lambda it, k: F.array(
            _seg("LIN+", (k + 1).cast("string"), "++", s(it.getField("item_barcode")), ":SRV"),
            _seg("IMD+F++", s(it.getField("item_name_brand_size"))),
            _seg("QTY+47:", s(it.getField("item_quantity")), ":", s(it.getField("item_meta_quantity"))),
            _seg("PRI+AAA:", s(it.getField("price_ind_net"))),
            _seg("MOA+203:", s(it.getField("value_net"))),
            _seg("PRI+AAB:", s(it.getField("price_ind_gross"))),
            _seg("MOA+39:", s(it.getField("value_gross"))),
            _seg("TAX+7+", s(it.getField("item_vat")), ":VAT"),
        ),
    )
    has_notes = F.col("addit_notes").isNotNull() & (F.col("addit_notes") != "")
    before_unt = F.concat(
        F.array(
            _seg("UNH+", doc_id, "+INVOIC:D:96A:UN:1.1"),
            _seg("BGM+380+", doc_id, "+9"),
            _seg("DTM+137:", s("invoice_date_text"), ":102"),
            _seg("NAD+SU+", s("vendor_vat"), "::VAT++", s("vendor_name"), "+", s("vendor_address"),
                 "+++++", s("vendor_eori"), ":", s("vendor_regon")),
        ),
        F.when(
            b.isNotNull(),
            F.array(_seg("NAD+BY+", s(b.getField("buyer_vat")), "::VAT++", s(b.getField("buyer_name")), "+",
                         s(b.getField("address")), "+++++", s(b.getField("buyer_eori")), ":",
                         s(b.getField("buyer_regon")))),
        ).otherwise(F.array().cast("array<string>")),
        F.array(_seg("CUX+2:", s("currency"), ":9")),
        F.flatten(line_segments),
        F.array(_seg("MOA+77:", s("value_sum_net")), _seg("MOA+79:", s("value_sum_gross"))),
        F.when(has_notes, F.array(_seg("FTX+AAI+++", s("addit_notes")))).otherwise(F.array().cast("array<string>")),
    )
    with_unt = F.concat(
        before_unt,
        F.array(_seg("UNT+", (F.size(before_unt) + 1).cast("string"), "+", doc_id)),
    )
    return F.array_join(with_unt, "\n")


def export_invoices_edifact(baskets: DataFrame, basket_lines: DataFrame, shops: DataFrame) -> DataFrame:
    """EDIFACT INVOIC messages, one per invoice basket, text exact."""
    i = _invoice_fields(B.assemble_invoices(baskets, basket_lines, shops))
    return i.select(
        "basket_id",
        export_file_name(F.lit("invoice"), F.col("invoice_date"), F.col("basket_id"), "edifact").alias("file_name"),
        invoice_edifact_content().alias("content"),
    )


# ---------------------------------------------------------------- all formats


def export_documents(
    baskets: DataFrame, basket_lines: DataFrame, shops: DataFrame, formats=("json", "xml", "edifact")
) -> DataFrame:
    """Every basket once per requested format its kind supports.

    Returns basket_id, format, file_name and content, plus shop_code,
    doc_kind and sold_at for writers that partition the files. Unknown
    formats are ignored. Each document kind is assembled once and rendered
    in all its requested formats from the same rows.
    """
    wanted = [f for f in ("json", "xml", "edifact") if f in set(formats)]
    renderers = {
        "receipt": {"json": receipt_json_content, "xml": receipt_xml_content},
        "invoice": {"xml": invoice_xml_content, "edifact": invoice_edifact_content},
    }
    frames = []
    for kind, by_format in renderers.items():
        fmts = [f for f in wanted if f in by_format]
        if not fmts:
            continue
        if kind == "receipt":
            fields = _receipt_fields(B.assemble_receipts(baskets, basket_lines, shops))
            ts = "receipt_date"
        else:
            fields = _invoice_fields(B.assemble_invoices(baskets, basket_lines, shops))
            ts = "invoice_date"
        files = F.array(*[
            F.struct(
                F.lit(f).alias("format"),
                export_file_name(F.lit(kind), F.col(ts), F.col("basket_id"), f).alias("file_name"),
                by_format[f]().alias("content"),
            )
            for f in fmts
        ])
        frames.append(fields.select("basket_id", F.inline(files)))
    meta = baskets.select("basket_id", "shop_code", "doc_kind", "sold_at")
    if not frames:
        return meta.where(F.lit(False)).select(
            "basket_id", F.lit(None).cast("string").alias("format"),
            F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("string").alias("content"),
            "shop_code", "doc_kind", "sold_at",
        )
    return reduce(DataFrame.unionByName, frames).join(meta, "basket_id", "inner")


# Reference SQL (DuckDB, tables as views under their names) of file naming
# and EDIFACT text sanitizing, used to test them.
NAME_EXPORT_FILES_SQL = """
SELECT basket_id, format,
       doc_kind || '_' || strftime(sold_at, '%Y_%m_%d__%H_%M_%S') || '_' || CAST(basket_id AS VARCHAR) || '.' ||
       CASE format WHEN 'json' THEN 'json' WHEN 'xml' THEN 'xml' ELSE 'edi' END AS file_name
FROM (SELECT *, unnest(CASE doc_kind WHEN 'receipt' THEN ['json', 'xml'] WHEN 'invoice' THEN ['xml', 'edifact']
                       ELSE [] END) AS format FROM baskets)"""

SANITIZE_EDIFACT_FIELDS_SQL = r"""
WITH numbered AS (
  SELECT basket_id, 'INV-' || strftime(sold_at, '%Y-%m-%d;%H:%M:%S') || '-' ||
         CAST(row_number() OVER (PARTITION BY shop_code, doc_kind ORDER BY sold_at, basket_id) AS VARCHAR) AS document_id
  FROM baskets WHERE doc_kind = 'invoice')
SELECT b.basket_id,
       translate(coalesce(n.document_id, ''), '''+:', '???') AS document_id,
       translate(coalesce(s.vendor_name, ''), '''+:', '???') AS vendor_name,
       translate(coalesce(nullif(concat_ws(' ', s.street, s.num_of_addr, s.city, s.country), ''), ''), '''+:', '???')
         AS vendor_address,
       translate(coalesce(b.buyer.buyer_name, ''), '''+:', '???') AS buyer_name,
       translate(coalesce(nullif(concat_ws(', ', regexp_replace(b.buyer.address, '\r?\n', ', ', 'g'), b.buyer.country), ''), ''),
                 '''+:', '???') AS buyer_address,
       translate(coalesce(b.addit_notes, ''), '''+:', '???') AS addit_notes
FROM baskets b JOIN numbered n USING (basket_id) LEFT JOIN shops s ON s.shop_code = b.shop_code"""
