"""Readers of landed receipts and invoices.

One scan of the routed landing files parses every supported pair in a
single projection: a ``CASE`` on the format evaluates only the matching
parser for each row, so JSON, XML and EDIFACT files share one pass over the
content column. The result keeps each document as an all-text "wire"
struct (``receipt`` or ``invoice``), exactly as written; typed views are
derived from it, and reports about unreadable numbers read the same text.

JSON and XML go through Spark's native ``from_json`` and ``from_xml``.
EDIFACT is split into segments and elements with array functions; the line
groups are cut out between ``LIN`` segments with an indexed ``transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_warehouse.functions import columns as C
from retail_warehouse.sources.landing import document_format_of, document_type_of, route_landing_files

# Field names of the receipt documents and their lines, as the JSON keys.
RECEIPT_FIELDS = (
    "receipt_id", "receipt_barcode", "receipt_date", "vendor_vat", "vendor_name",
    "vendor_address", "items", "value_sum", "currency", "cash_reg_id",
)
RECEIPT_ITEM_FIELDS = (
    "item_name_brand_size", "item_barcode", "item_quantity", "price_ind",
    "total_value", "item_vat", "currency",
)
# XML tags of a receipt header, in document order, and the field each gives.
RECEIPT_XML_TAGS = {
    "ReceiptID": "receipt_id",
    "ReceiptBarcode": "receipt_barcode",
    "ReceiptDate": "receipt_date",
    "VendorVAT": "vendor_vat",
    "VendorName": "vendor_name",
    "VendorAddress": "vendor_address",
    "ValueSum": "value_sum",
    "Currency": "currency",
    "CashRegisterID": "cash_reg_id",
}

INVOICE_FIELDS = (
    "invoice_id", "invoice_date", "vendor_name", "vendor_vat", "vendor_eori",
    "vendor_regon", "vendor_address", "buyer", "items", "value_sum_net",
    "value_sum_gross", "addit_notes", "currency",
)
BUYER_FIELDS = ("buyer_name", "buyer_vat", "buyer_eori", "buyer_regon", "address")
INVOICE_ITEM_FIELDS = (
    "item_name_brand_size", "item_barcode", "item_meta_quantity", "item_quantity",
    "price_ind_net", "value_net", "price_ind_gross", "value_gross", "item_vat", "currency",
)
# XML tags of an invoice and the field each gives.
INVOICE_XML_TAGS = {
    "InvoiceID": "invoice_id",
    "InvoiceDate": "invoice_date",
    "VendorName": "vendor_name",
    "VendorVAT": "vendor_vat",
    "VendorEORI": "vendor_eori",
    "VendorREGON": "vendor_regon",
    "VendorAddress": "vendor_address",
    "ValueSumNet": "value_sum_net",
    "ValueSumGross": "value_sum_gross",
    "AdditionalNotes": "addit_notes",
    "Currency": "currency",
}
BUYER_XML_TAGS = {
    "BuyerName": "buyer_name",
    "BuyerVAT": "buyer_vat",
    "BuyerEORI": "buyer_eori",
    "BuyerREGON": "buyer_regon",
    "Address": "address",
}
INVOICE_ITEM_XML_TAGS = {
    "ItemNameBrandSize": "item_name_brand_size",
    "ItemBarcode": "item_barcode",
    "ItemMetaQuantity": "item_meta_quantity",
    "ItemQuantity": "item_quantity",
    "PriceIndNet": "price_ind_net",
    "ValueNet": "value_net",
    "PriceIndGross": "price_ind_gross",
    "ValueGross": "value_gross",
    "ItemVAT": "item_vat",
    "Currency": "currency",
}

CORRUPT = "_corrupt_record"


def _strings(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


RECEIPT_ITEM_WIRE = _strings(RECEIPT_ITEM_FIELDS)
RECEIPT_WIRE = T.StructType(
    [
        T.StructField(n, T.ArrayType(RECEIPT_ITEM_WIRE) if n == "items" else T.StringType())
        for n in RECEIPT_FIELDS
    ]
)
INVOICE_ITEM_WIRE = _strings(INVOICE_ITEM_FIELDS)

_JSON_RECEIPT_SCHEMA = T.StructType(RECEIPT_WIRE.fields + [T.StructField(CORRUPT, T.StringType())])


def _xml_schema(header_tags: dict, items_tags: list[str], buyer_tags: list[str] | None) -> T.StructType:
    fields = []
    for tag in header_tags:
        fields.append(T.StructField(tag, T.StringType()))
    fields.append(
        T.StructField("Items", T.StructType([T.StructField("Item", T.ArrayType(_strings(items_tags)))]))
    )
    if buyer_tags is not None:
        fields.append(T.StructField("Buyer", _strings(buyer_tags)))
    fields.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(fields)


_XML_RECEIPT_SCHEMA = _xml_schema(RECEIPT_XML_TAGS, list(RECEIPT_ITEM_FIELDS), None)
_XML_INVOICE_SCHEMA = _xml_schema(INVOICE_XML_TAGS, list(INVOICE_ITEM_XML_TAGS), list(BUYER_XML_TAGS))

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
}


def _one_json_object(text: Column) -> Column:
    """Whether the text is one well-formed JSON value with nothing after it."""
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.coalesce(F.array_size(listed) <= 1, F.lit(False))


def _one_xml_root(text: Column, root: str) -> Column:
    """Whether the text is one ``root`` element, with only a prolog before and
    comments or instructions after it. The formats nest no second element of
    the root's name, so the first closing tag ends the document.

    Nearly all documents have no comment, CDATA or DOCTYPE and end with their
    only closing tag; those are told by searches for plain text.
    """
    body = F.substring_index(text, f"</{root}", 1)
    plain = (
        ~text.contains("<!")
        & text.rlike(rf"^\s*+(?:<\?[^?]*+\?>\s*+)?<{root}>")
        & F.substring_index(text, f"</{root}", -1).rlike(r"^\s*+>\s*+$")
        & (F.octet_length(body) + F.octet_length(F.substring_index(text, f"</{root}", -1)) + len(f"</{root}") == F.octet_length(text))
        & ~body.rlike(rf"<{root}[\s/]")
    )
    return F.when(plain, F.lit(True)).otherwise(_one_xml_root_of_any(text, root))


def _one_xml_root_of_any(text: Column, root: str) -> Column:
    bare = F.regexp_replace(text, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>", "")
    after = F.regexp_replace(bare, rf"(?s)^.*?(?:</{root}\s*>|<{root}(?:\s[^>]*)?/>)", "")
    return bare.rlike(
        rf"(?s)^\s*(?:<\?.*?\?>\s*)*(?:<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>\s*)?(?:<\?.*?\?>\s*)*<{root}[\s/>]"
    ) & after.rlike(r"(?s)^\s*(?:<\?.*?\?>\s*)*$")


def _null_struct_to_null(s: Column, names) -> Column:
    """A struct whose fields are all null (an empty element) becomes null."""
    all_null = None
    for n in names:
        cond = s.getField(n).isNull()
        all_null = cond if all_null is None else all_null & cond
    return F.when(s.isNotNull() & ~all_null, s)


def _blank_fields(s: Column, names) -> list[Column]:
    return [C.blank_to_null(s.getField(n)).alias(n) for n in names]


def _items(arr: Column, names) -> Column:
    """Lines with empty text turned to null; a missing list becomes empty."""
    cleaned = F.transform(arr, lambda it: F.struct(*_blank_fields(it, names)))
    return F.coalesce(cleaned, F.array().cast(T.ArrayType(_strings(names))))


def _receipt_from_json(j: Column) -> tuple[Column, Column]:
    """Wire receipt and corrupt flag from a parsed JSON struct column."""
    wire = F.struct(
        *[
            _items(j.getField("items"), RECEIPT_ITEM_FIELDS).alias("items")
            if n == "items"
            else C.blank_to_null(j.getField(n)).alias(n)
            for n in RECEIPT_FIELDS
        ]
    )
    return wire, j.getField(CORRUPT).isNotNull()


def _exact(tags: Column, tag: str, value: Column) -> Column:
    """The value only when the document has an element named exactly ``tag``.

    Spark's XML reader matches element names regardless of case; names in
    these documents are case-sensitive, so a field whose exact tag is absent
    stays null. ``tags`` is null for a document whose element names all
    match a known name exactly (or no known name at all), the usual case,
    and then nothing is looked up.
    """
    return F.when(tags.isNull() | F.array_contains(tags, tag), value)


def _receipt_from_xml(x: Column, tags: Column) -> tuple[Column, Column]:
    by_field = {f: _exact(tags, tag, C.blank_to_null(x.getField(tag))) for tag, f in RECEIPT_XML_TAGS.items()}
    items = F.transform(
        x.getField("Items").getField("Item"),
        lambda it: F.struct(*[_exact(tags, n, C.blank_to_null(it.getField(n))).alias(n) for n in RECEIPT_ITEM_FIELDS]),
    )
    has_items = tags.isNull() | (F.array_contains(tags, "Items") & F.array_contains(tags, "Item"))
    by_field["items"] = F.coalesce(F.when(has_items, items), F.array().cast(T.ArrayType(RECEIPT_ITEM_WIRE)))
    wire = F.struct(*[by_field[n].alias(n) for n in RECEIPT_FIELDS])
    return wire, x.getField(CORRUPT).isNotNull()


def _invoice_from_xml(x: Column, tags: Column) -> tuple[Column, Column]:
    by_field = {f: _exact(tags, tag, C.blank_to_null(x.getField(tag))) for tag, f in INVOICE_XML_TAGS.items()}
    b = x.getField("Buyer")
    buyer = F.struct(*[_exact(tags, tag, C.blank_to_null(b.getField(tag))).alias(f)
                       for tag, f in BUYER_XML_TAGS.items()])
    by_field["buyer"] = _null_struct_to_null(F.when(b.isNotNull() & (tags.isNull() | F.array_contains(tags, "Buyer")), buyer),
                                             BUYER_FIELDS)
    items = F.transform(
        x.getField("Items").getField("Item"),
        lambda it: F.struct(
            *[_exact(tags, tag, C.blank_to_null(it.getField(tag))).alias(f) for tag, f in INVOICE_ITEM_XML_TAGS.items()]
        ),
    )
    has_items = tags.isNull() | (F.array_contains(tags, "Items") & F.array_contains(tags, "Item"))
    by_field["items"] = F.coalesce(F.when(has_items, items), F.array().cast(T.ArrayType(INVOICE_ITEM_WIRE)))
    wire = F.struct(*[by_field[n].alias(n) for n in INVOICE_FIELDS])
    return wire, x.getField(CORRUPT).isNotNull()


# Every element name the receipt and invoice readers look for.
KNOWN_XML_TAGS = sorted(
    {"Receipt", "Invoice", "Items", "Item", "Buyer"} | set(RECEIPT_XML_TAGS) | set(RECEIPT_ITEM_FIELDS)
    | set(INVOICE_XML_TAGS) | set(BUYER_XML_TAGS) | set(INVOICE_ITEM_XML_TAGS)
)


def xml_tags_if_case_differs(text) -> Column:
    """Element names of an XML text, or null when none differs only in case
    from a name the readers look for."""
    known = rf"(?:{'|'.join(KNOWN_XML_TAGS)})(?![A-Za-z0-9_.-])"
    odd = C._col(text).rlike(rf"<(?=[A-Za-z_])(?!{known})(?i:{known})")
    return F.when(odd, F.array_distinct(F.regexp_extract_all(C._col(text), F.lit(r"<([A-Za-z_][A-Za-z0-9_.-]*)"), 1)))


# ---------------------------------------------------------------- EDIFACT


def edifact_segments(text) -> Column:
    """Segments of an EDIFACT message: split on the terminator ' and the
    white space after it. Newlines inside free text stay in their segment."""
    body = F.regexp_replace(C._col(text), r"^\s+", "")
    return F.filter(F.split(body, r"'\s*"), lambda s: s != F.lit(""))


def _component(seg: Column, e: int, c: int | None = None) -> Column:
    """Element e of a segment (the tag is element 0) as written, or its component c."""
    element = F.get(F.split(seg, r"\+"), e)
    return element if c is None else F.get(F.split(element, ":"), c)


def _element(seg: Column, e: int, c: int) -> Column:
    """Component c of element e of a segment; null if it is empty."""
    return C.blank_to_null(_component(seg, e, c))


def _last(segs: Column, *prefixes: str) -> Column:
    def match(s):
        cond = None
        for p in prefixes:
            m = s.startswith(p)
            cond = m if cond is None else cond | m
        return cond

    return F.try_element_at(F.filter(segs, match), F.lit(-1))


def edifact_closed(text) -> Column:
    """The message ends with a UNT segment closed by ', white space aside."""
    return C._col(text).rlike(r"(?s)(^|')\s*UNT\+[^']*'\s*$")


def _edifact_line_starts(segs: Column) -> Column:
    """Positions of the LIN segments."""
    return F.filter(
        F.transform(segs, lambda s, i: F.when(s.startswith("LIN+"), i).otherwise(F.lit(-1))),
        lambda i: i >= 0,
    )


def _edifact_line_groups(segs: Column, lin_at: Column) -> Column:
    """Segments of each line: from one LIN up to the next (or the end).

    ``lin_at`` must be a column: an expression would run again for every line.
    """
    return F.transform(
        lin_at,
        lambda p, k: F.slice(segs, p + 1, F.coalesce(F.get(lin_at, k + 1), F.size(segs)) - p),
    )


# Header segments of an INVOIC message: the last one of each kind is read.
EDIFACT_HEADER_SEGMENTS = {
    "bgm": "BGM+",
    "dtm": "DTM+137:",
    "su": "NAD+SU+",
    "by": "NAD+BY+",
    "cux": "CUX+",
    "moa77": "MOA+77:",
    "moa79": "MOA+79:",
}


# Segments that ``edifact_header`` looks through.
EDIFACT_HEADER_PATTERN = "^(?:" + "|".join(
    p.replace("+", r"\+") for p in (*EDIFACT_HEADER_SEGMENTS.values(), "FTX+AAI+")) + ")"


def edifact_header(segs: Column) -> list[Column]:
    """The last header segment of each kind, and the first non-empty notes."""
    cols = [_last(segs, prefix).alias(f"seg_{name}") for name, prefix in EDIFACT_HEADER_SEGMENTS.items()]
    notes = F.try_element_at(
        F.filter(
            F.transform(F.filter(segs, lambda s: s.startswith("FTX+AAI+")), lambda s: _element(s, 4, 0)),
            lambda n: n.isNotNull(),
        ),
        F.lit(1),
    )
    return cols + [notes.alias("seg_notes")]


def _invoice_from_edifact(seg, groups: Column) -> Column:
    """Wire invoice from a message's header segments and its line groups.

    ``seg(name)`` gives the column of a header segment (see
    ``edifact_header``). The last segment of a kind wins for each field,
    except the notes, where the first non-empty FTX wins. Lines carry no
    currency; they take the header's when it names exactly one.
    """
    line_currency = F.when(~seg("codes").contains(","), seg("codes"))
    # Each step reads finished fields of the one before: inside a lambda an
    # expression that is used twice also runs twice.
    written = F.transform(
        groups,
        lambda g: F.struct(
            _component(_last(g, "IMD+"), 3, 0).alias("item_name_brand_size"),
            _component(_last(g, "LIN+"), 3, 0).alias("item_barcode"),
            F.split(_component(_last(g, "QTY+47:"), 1), ":").alias("quantity"),
            _component(_last(g, "PRI+AAA:"), 1, 1).alias("price_ind_net"),
            _component(_last(g, "MOA+203:"), 1, 1).alias("value_net"),
            _component(_last(g, "PRI+AAB:"), 1, 1).alias("price_ind_gross"),
            _component(_last(g, "MOA+39:", "MOA+124:"), 1, 1).alias("value_gross"),
            _component(_last(g, "TAX+7+"), 2, 0).alias("item_vat"),
        ),
    )
    items = F.transform(written, lambda w: F.struct(*[
        line_currency.alias(n) if n == "currency"
        else C.blank_to_null(F.get(w.getField("quantity"), 2 if n == "item_meta_quantity" else 1)).alias(n)
        if n in ("item_meta_quantity", "item_quantity")
        else C.blank_to_null(w.getField(n)).alias(n)
        for n in INVOICE_ITEM_FIELDS
    ]))
    su, by = seg("su"), seg("by")
    buyer = F.struct(
        _element(by, 4, 0).alias("buyer_name"),
        _element(by, 2, 0).alias("buyer_vat"),
        _element(by, 10, 0).alias("buyer_eori"),
        _element(by, 10, 1).alias("buyer_regon"),
        _element(by, 5, 0).alias("address"),
    )
    return F.struct(
        C.repair_edifact_time(_element(seg("bgm"), 2, 0)).alias("invoice_id"),
        C.repair_edifact_time(_element(seg("dtm"), 1, 1)).alias("invoice_date"),
        _element(su, 4, 0).alias("vendor_name"),
        _element(su, 2, 0).alias("vendor_vat"),
        _element(su, 10, 0).alias("vendor_eori"),
        _element(su, 10, 1).alias("vendor_regon"),
        _element(su, 5, 0).alias("vendor_address"),
        _null_struct_to_null(F.when(by.isNotNull(), buyer), BUYER_FIELDS).alias("buyer"),
        items.alias("items"),
        _element(seg("moa77"), 1, 1).alias("value_sum_net"),
        _element(seg("moa79"), 1, 1).alias("value_sum_gross"),
        seg("notes").alias("addit_notes"),
        _element(seg("cux"), 1, 1).alias("currency"),
    )


# ---------------------------------------------------------------- all formats


def document_text(content) -> Column:
    """File content as text, without a leading byte-order mark."""
    return F.regexp_replace(C._col(content).cast("string"), "^\uFEFF", "")


def parse_landing_files(landing: DataFrame) -> DataFrame:
    """Route and parse landed files in one pass over their content.

    Returns one row per landed file: file_id, shop_code, file_name,
    modified_at, doc_type, format, ``receipt`` and ``invoice`` (the
    document as written, all text, for the matching type), ``doc_id`` and
    ``reject_reason`` (null for a loadable document). Reasons, first match
    wins: unknown_type, unknown_format, unsupported_combination, corrupt
    (not UTF-8, or not a well-formed document of its format) and no_id.

    Each parser output is its own column of one projection and is only
    evaluated for rows of its format; the fields are read from those
    columns in the next projection, so a document is parsed once.
    """
    routed = route_landing_files(landing)
    t, f = F.col("doc_type"), F.col("format")
    is_rj = (t == "receipt") & (f == "json")
    is_rx = (t == "receipt") & (f == "xml")
    is_ix = (t == "invoice") & (f == "xml")
    is_ie = (t == "invoice") & (f == "edifact")
    meta = ["file_id", "shop_code", "file_name", "modified_at", "doc_type", "format"]

    step1 = routed.select(
        *meta,
        F.col("reject_reason").alias("route_reason"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("utf8"),
        document_text("content").alias("text"),
    )
    ok = F.col("route_reason").isNull() & F.col("utf8")
    text = F.col("text")
    step2 = step1.select(
        *meta, "route_reason", "utf8",
        F.when(ok & is_rj, F.from_json(text, _JSON_RECEIPT_SCHEMA, _JSON_OPTIONS)).alias("rj"),
        F.when(ok & is_rx, F.from_xml(text, _XML_RECEIPT_SCHEMA, _XML_OPTIONS)).alias("rx"),
        F.when(ok & is_ix, F.from_xml(text, _XML_INVOICE_SCHEMA, _XML_OPTIONS)).alias("ix"),
        F.when(ok & (is_rx | is_ix), xml_tags_if_case_differs(text)).alias("tags"),
        F.when(ok & is_ie, edifact_segments(text)).alias("segs"),
        F.when(ok & is_rj, _one_json_object(text))
        .when(ok & is_rx, _one_xml_root(text, "Receipt"))
        .when(ok & is_ix, _one_xml_root(text, "Invoice"))
        .when(ok & is_ie, edifact_closed(text)).alias("shape_ok"),
    )
    segs = F.col("segs")
    parts = step2.select(
        "*",
        F.when(segs.isNotNull(), _edifact_line_starts(segs)).alias("lin_at"),
        F.when(segs.isNotNull(), F.filter(segs, lambda s: s.rlike(EDIFACT_HEADER_PATTERN))).alias("head"),
    )
    header = parts.select(
        *meta, "route_reason", "utf8", "rj", "rx", "ix", "tags", "shape_ok",
        segs.isNotNull().alias("edi"),
        F.when(segs.isNotNull(), _edifact_line_groups(segs, F.col("lin_at"))).alias("groups"),
        *edifact_header(F.col("head")),
    )
    step3 = fence(header.withColumn("seg_codes", C.currency_codes(_element(F.col("seg_cux"), 1, 1))))
    rj, rj_bad = _receipt_from_json(F.col("rj"))
    rx, rx_bad = _receipt_from_xml(F.col("rx"), F.col("tags"))
    ix, ix_bad = _invoice_from_xml(F.col("ix"), F.col("tags"))
    ie = _invoice_from_edifact(lambda name: F.col(f"seg_{name}"), F.col("groups"))
    step4 = step3.select(
        *meta, "route_reason", "utf8",
        F.when(F.col("rj").isNotNull(), rj).when(F.col("rx").isNotNull(), rx).alias("receipt"),
        F.when(F.col("ix").isNotNull(), ix).when(F.col("edi"), ie).alias("invoice"),
        F.when(F.col("rj").isNotNull(), rj_bad | ~F.col("shape_ok"))
        .when(F.col("rx").isNotNull(), rx_bad | ~F.col("shape_ok"))
        .when(F.col("ix").isNotNull(), ix_bad | ~F.col("shape_ok"))
        .when(F.col("edi"), ~F.col("shape_ok"))
        .otherwise(F.lit(True)).alias("bad"),
    )
    doc_id = F.coalesce(F.col("receipt.receipt_id"), F.col("invoice.invoice_id"))
    reason = (
        F.when(F.col("route_reason").isNotNull(), F.col("route_reason"))
        .when(~F.col("utf8") | F.col("bad"), F.lit("corrupt"))
        .when(C.is_blank(doc_id), F.lit("no_id"))
    )
    step5 = fence(step4.select(*meta, "receipt", "invoice", doc_id.alias("doc_id"), reason.alias("reject_reason")))
    return fence(step5.select(
        *meta,
        F.when(F.col("reject_reason").isNull(), F.col("receipt")).alias("receipt"),
        F.when(F.col("reject_reason").isNull(), F.col("invoice")).alias("invoice"),
        "doc_id", "reject_reason",
    ))


def fence(df: DataFrame) -> DataFrame:
    """The same rows, behind a one-row-per-row generator.

    The optimizer does not merge projections across a generator, so a large
    parsed struct is built once per row instead of being re-inlined into
    every expression that reads one of its fields.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def parse_landing_with_text(landing: DataFrame) -> DataFrame:
    """Routed landing rows with their content as text, for message checks."""
    return route_landing_files(landing).withColumn("text", document_text("content"))


# ---------------------------------------------------------------- typed views


def _typed_receipt_items(items: Column) -> Column:
    return F.transform(
        items,
        lambda it: F.struct(
            it.getField("item_name_brand_size").alias("item_name_brand_size"),
            it.getField("item_barcode").alias("item_barcode"),
            C.quantity_from_text(it.getField("item_quantity")).alias("item_quantity"),
            C.money_from_text(it.getField("price_ind")).alias("price_ind"),
            C.money_from_text(it.getField("total_value")).alias("total_value"),
            C.rate_from_text(it.getField("item_vat")).alias("item_vat"),
            it.getField("currency").alias("currency"),
        ),
    )


def _typed_invoice_items(items: Column) -> Column:
    return F.transform(
        items,
        lambda it: F.struct(
            it.getField("item_name_brand_size").alias("item_name_brand_size"),
            it.getField("item_barcode").alias("item_barcode"),
            it.getField("item_meta_quantity").alias("item_meta_quantity"),
            C.quantity_from_text(it.getField("item_quantity")).alias("item_quantity"),
            C.money_from_text(it.getField("price_ind_net")).alias("price_ind_net"),
            C.money_from_text(it.getField("value_net")).alias("value_net"),
            C.money_from_text(it.getField("price_ind_gross")).alias("price_ind_gross"),
            C.money_from_text(it.getField("value_gross")).alias("value_gross"),
            it.getField("item_vat").alias("item_vat"),
            it.getField("currency").alias("currency"),
        ),
    )


RECEIPT_COLUMNS = (
    "file_id", "shop_code", "receipt_id", "receipt_barcode", "receipt_date", "vendor_vat",
    "vendor_name", "vendor_address", "items", "value_sum", "currency", "cash_reg_id",
)
INVOICE_COLUMNS = (
    "file_id", "shop_code", "invoice_id", "invoice_date", "vendor_name", "vendor_vat",
    "vendor_eori", "vendor_regon", "vendor_address", "buyer", "items", "value_sum_net",
    "value_sum_gross", "addit_notes", "currency",
)


def typed_receipt(r: Column) -> list[Column]:
    """Typed fields of a wire receipt (all but the vendor key)."""
    return [
        *[r.getField(n).alias(n) for n in ("receipt_id", "receipt_barcode", "receipt_date", "vendor_address")],
        _typed_receipt_items(r.getField("items")).alias("items"),
        C.money_from_text(r.getField("value_sum")).alias("value_sum"),
        r.getField("currency").alias("currency"),
        r.getField("cash_reg_id").alias("cash_reg_id"),
    ]


def typed_invoice(i: Column) -> list[Column]:
    """Typed fields of a wire invoice (all but the vendor key)."""
    return [
        *[i.getField(n).alias(n) for n in ("invoice_id", "invoice_date", "vendor_eori", "vendor_regon",
                                             "vendor_address", "buyer")],
        _typed_invoice_items(i.getField("items")).alias("items"),
        C.money_from_text(i.getField("value_sum_net")).alias("value_sum_net"),
        C.money_from_text(i.getField("value_sum_gross")).alias("value_sum_gross"),
        i.getField("addit_notes").alias("addit_notes"),
        i.getField("currency").alias("currency"),
    ]


def typed_receipts(parsed: DataFrame) -> DataFrame:
    """Loadable receipts with typed numbers, plus format and arrival time."""
    r = F.col("receipt")
    return parsed.where(r.isNotNull()).select(
        "file_id", "shop_code", r.getField("vendor_vat").alias("vendor_vat"),
        r.getField("vendor_name").alias("vendor_name"), *typed_receipt(r), "format", "modified_at",
    )


def typed_invoices(parsed: DataFrame) -> DataFrame:
    """Loadable invoices with typed numbers, plus format and arrival time."""
    i = F.col("invoice")
    return parsed.where(i.isNotNull()).select(
        "file_id", "shop_code", i.getField("vendor_vat").alias("vendor_vat"),
        i.getField("vendor_name").alias("vendor_name"), *typed_invoice(i), "format", "modified_at",
    )


def _named(landing: DataFrame, doc_type: str, fmt: str) -> DataFrame:
    """Landing rows whose name routes them to one type and format; the
    filter reads names only, so other files are never parsed."""
    name = F.col("file_name")
    return landing.where((document_type_of(name) == doc_type) & (document_format_of(name) == fmt))


def read_receipts(landing: DataFrame, fmt: str) -> DataFrame:
    """Receipts of one format ('json' or 'xml') with the reader columns."""
    return typed_receipts(parse_landing_files(_named(landing, "receipt", fmt))).select(*RECEIPT_COLUMNS)


def read_invoices(landing: DataFrame, fmt: str) -> DataFrame:
    """Invoices of one format ('xml' or 'edifact') with the reader columns."""
    return typed_invoices(parse_landing_files(_named(landing, "invoice", fmt))).select(*INVOICE_COLUMNS)
