"""Star schema from parsed documents: dedupe, dimensions and facts.

Each document usually lands twice (two formats) and sometimes more often
(overlapping pulls). ``choose_copies`` keeps one copy per document key with a
single aggregation, whose partial (map-side) step already collapses copies
within each input partition, so even a document key holding a large share
of all rows does not land whole in one task.

Dimension and fact ids are hashes of natural keys (``key64``), so facts never
join to their dimensions to find an id: every table below is derived from
the chosen documents with narrow projections or one aggregation each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C
from retail_warehouse.sources import documents as D

# Preference between copies of one document: XML, then JSON, then EDIFACT
# (whose writer loses the characters ' + : of free text).
FORMAT_PREFERENCE = {"xml": 0, "json": 1, "edifact": 2}

DOC_KEY = ("doc_type", "vendor_vat", "vendor_name", "doc_id")


def _format_rank(fmt: Column) -> Column:
    expr = None
    for name, rank in FORMAT_PREFERENCE.items():
        expr = (F.when if expr is None else expr.when)(fmt == name, F.lit(rank))
    return expr.otherwise(F.lit(len(FORMAT_PREFERENCE)))


def documents(parsed: DataFrame, *extra: str) -> DataFrame:
    """Every loadable copy of both types in one projection of the parse, with ``extra`` columns of it.

    Columns: the document key, doc_ts, file_id, shop_code, format,
    modified_at, and the typed document as ``receipt`` or ``invoice`` (the
    other one null). Receipts and invoices come out of the same pass, so a
    build reads and parses the landing content once.
    """
    r, i = F.col("receipt"), F.col("invoice")
    return parsed.where(r.isNotNull() | i.isNotNull()).select(
        "doc_type",
        F.coalesce(r.getField("vendor_vat"), i.getField("vendor_vat")).alias("vendor_vat"),
        F.coalesce(r.getField("vendor_name"), i.getField("vendor_name")).alias("vendor_name"),
        "doc_id",
        C.parse_document_time(F.coalesce(r.getField("receipt_date"), i.getField("invoice_date"))).alias("doc_ts"),
        "file_id", "shop_code", "format", "modified_at", *extra,
        F.when(r.isNotNull(), F.struct(*D.typed_receipt(r))).alias("receipt"),
        F.when(i.isNotNull(), F.struct(*D.typed_invoice(i))).alias("invoice"),
    )


def reading_only(docs: DataFrame, *fields: str) -> DataFrame:
    """The same documents with every field null that is not named.

    Choosing copies sorts and moves whole documents; a report that reads few
    fields names them here and moves only those. Line fields are written
    ``items.<field>``; a name counts for both document types.
    """
    def kept(value: Column, kind, prefix: str = "") -> Column:
        return F.struct(*[
            F.transform(value[f.name], lambda line: kept(line, f.dataType.elementType, "items.")).alias(f.name)
            if f.name == "items"
            else (value[f.name] if prefix + f.name in fields else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in kind.fields
        ])

    return docs.withColumns({
        t: F.when(F.col(t).isNotNull(), kept(F.col(t), docs.schema[t].dataType)) for t in ("receipt", "invoice")})


COPY_COLUMNS = ("doc_ts", "file_id", "shop_code", "format", "modified_at")


def of_type(docs: DataFrame, doc_type: str) -> DataFrame:
    """Rows of one document type with the typed document's fields as columns."""
    extra = ["copies"] if "copies" in docs.columns else []
    return docs.where(F.col("doc_type") == doc_type).select(
        *DOC_KEY, *COPY_COLUMNS, *extra, f"{doc_type}.*"
    )


def receipt_documents(parsed: DataFrame) -> DataFrame:
    """Typed receipts with their document key, time and copy metadata."""
    return of_type(documents(parsed), "receipt")


def invoice_documents(parsed: DataFrame) -> DataFrame:
    """Typed invoices with their document key, time and copy metadata."""
    return of_type(documents(parsed), "invoice")


def choose_copies(docs: DataFrame, order: tuple[Column | str, ...] | None = None) -> DataFrame:
    """One row per document key (doc_type, vendor_vat, vendor_name, doc_id),
    nulls equal: the copy preferred by format, then earliest arrival, then
    smallest file id, or the first one by another ``order``, plus ``copies``,
    the number of parsed copies."""
    order = order or (_format_rank(F.col("format")), "modified_at", "file_id")
    payload = [c for c in docs.columns if c not in DOC_KEY]
    best = F.min(
        F.struct(
            *[C._col(c).alias(f"order_{i}") for i, c in enumerate(order)],
            F.struct(*payload).alias("doc"),
        )
    )
    chosen = docs.groupBy(*DOC_KEY).agg(best.alias("best"), F.count(F.lit(1)).alias("copies"))
    return chosen.select(*DOC_KEY, "best.doc.*", "copies")


def dedupe_documents(chosen: DataFrame) -> DataFrame:
    """The chosen file of each document of either type, and its number of copies."""
    return chosen.select(*DOC_KEY, F.col("file_id").alias("chosen_file_id"), "copies")


# ---------------------------------------------------------------- dimensions


def dim_item(chosen: DataFrame) -> DataFrame:
    """One row per barcode on any chosen line, with the smallest label."""
    def labels_of(doc_type):
        return F.transform(f"{doc_type}.items", lambda item: F.struct(
            item.getField("item_barcode").alias("item_barcode"), item.getField("item_name_brand_size").alias("label")))

    labels = chosen.select(F.inline(F.coalesce(labels_of("receipt"), labels_of("invoice")))).where(
        F.col("item_barcode").isNotNull()
    )
    return dim_item_from_state(labels.groupBy("item_barcode").agg(F.min("label").alias("item_name_brand_size")))


def dim_item_from_state(state: DataFrame) -> DataFrame:
    """Item rows from (item_barcode, item_name_brand_size); labels merge by min."""
    return state.select(C.key64("item_barcode").alias("item_id"), "item_name_brand_size", "item_barcode")


def _preference() -> Column:
    """Order among copies of one document: best format, earliest, smallest id."""
    return F.struct(
        (-_format_rank(F.col("format"))).alias("rank"),
        (-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            F.col("modified_at"))).alias("arrival"),
        (-F.col("file_id")).alias("file"),
    )


def dimension_state(rows: DataFrame, key: tuple[str, str], values: list[str]) -> DataFrame:
    """Per natural key, each value column as the struct that orders it.

    A column's state is the max of (has time, document time, document id,
    copy preference, value) over rows where it is not null, so the value
    read from it is the latest non-null one.
    """
    a, b = key
    rows = rows.where(F.col(a).isNotNull() | F.col(b).isNotNull())
    t = F.col("doc_ts")
    order = [t.isNotNull().alias("has_time"), t.alias("time"), F.col("doc_id").alias("tiebreak"),
             _preference().alias("pref")]
    aggs = [F.max(F.when(F.col(v).isNotNull(), F.struct(*order, F.col(v).alias("value")))).alias(v) for v in values]
    return rows.groupBy(*key).agg(*aggs)


def dimension_from_state(state: DataFrame, key: tuple[str, str], id_name: str, values: list[str]) -> DataFrame:
    a, b = key
    return state.select(C.key64(a, b).alias(id_name), *key, *[F.col(v).getField("value").alias(v) for v in values])


VENDOR_KEY = ("vendor_vat", "vendor_name")
VENDOR_VALUES = ["vendor_eori", "vendor_regon", "vendor_address"]
BUYER_KEY = ("buyer_vat", "buyer_name")
BUYER_VALUES = ["buyer_eori", "buyer_regon", "buyer_address"]


def vendor_rows(chosen: DataFrame) -> DataFrame:
    """Vendor columns of each chosen document; receipts name no EORI and REGON."""
    return chosen.select(
        *VENDOR_KEY,
        F.col("invoice.vendor_eori").alias("vendor_eori"),
        F.col("invoice.vendor_regon").alias("vendor_regon"),
        F.coalesce("receipt.vendor_address", "invoice.vendor_address").alias("vendor_address"),
        "doc_ts", "doc_id", "format", "modified_at", "file_id",
    )


def buyer_rows(chosen_invoices: DataFrame) -> DataFrame:
    return chosen_invoices.where(F.col("buyer").isNotNull()).select(
        F.col("buyer.buyer_name").alias("buyer_name"),
        F.col("buyer.buyer_vat").alias("buyer_vat"),
        F.col("buyer.buyer_eori").alias("buyer_eori"),
        F.col("buyer.buyer_regon").alias("buyer_regon"),
        F.col("buyer.address").alias("buyer_address"),
        "doc_ts", "doc_id", "format", "modified_at", "file_id",
    )


def vendor_state(chosen: DataFrame) -> DataFrame:
    return dimension_state(vendor_rows(chosen), VENDOR_KEY, VENDOR_VALUES)


def buyer_state(chosen_invoices: DataFrame) -> DataFrame:
    return dimension_state(buyer_rows(chosen_invoices), BUYER_KEY, BUYER_VALUES)


def dim_vendor_from_state(state: DataFrame) -> DataFrame:
    d = dimension_from_state(state, VENDOR_KEY, "vendor_id", VENDOR_VALUES)
    return d.select("vendor_id", "vendor_name", "vendor_vat", "vendor_eori", "vendor_regon", "vendor_address")


def dim_buyer_from_state(state: DataFrame) -> DataFrame:
    d = dimension_from_state(state, BUYER_KEY, "buyer_id", BUYER_VALUES)
    return d.select("buyer_id", "buyer_name", "buyer_vat", "buyer_eori", "buyer_regon", "buyer_address")


def dim_vendor(chosen: DataFrame) -> DataFrame:
    """One row per (vendor_vat, vendor_name) with its newest address and tax ids."""
    return dim_vendor_from_state(vendor_state(chosen))


def dim_buyer(chosen_invoices: DataFrame) -> DataFrame:
    """One row per (buyer_vat, buyer_name) with its newest address and tax ids."""
    return dim_buyer_from_state(buyer_state(chosen_invoices))


# ---------------------------------------------------------------- facts


def _vendor_id() -> Column:
    return C.key64_unless_all_null("vendor_vat", "vendor_name").alias("vendor_id")


def fact_receipt(chosen_receipts: DataFrame) -> DataFrame:
    return chosen_receipts.select(
        _vendor_id(),
        "receipt_id",
        "receipt_barcode",
        F.to_date("doc_ts").alias("receipt_date"),
        "value_sum",
        C.currency_codes("currency").alias("currency_code"),
        "cash_reg_id",
    )


def fact_receipt_item(chosen_receipts: DataFrame) -> DataFrame:
    lines = chosen_receipts.select(
        _vendor_id(), "receipt_id", F.to_date("doc_ts").alias("receipt_date"),
        F.posexplode("items").alias("pos", "item"),
    )
    return lines.select(
        "vendor_id", "receipt_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "receipt_date",
        F.when(F.col("item.item_barcode").isNotNull(), C.key64("item.item_barcode")).alias("item_id"),
        F.col("item.item_quantity").alias("item_quantity"),
        F.col("item.price_ind").alias("price_ind"),
        F.col("item.total_value").alias("total_value"),
        F.col("item.item_vat").alias("item_vat"),
    )


def fact_invoice(chosen_invoices: DataFrame) -> DataFrame:
    return chosen_invoices.select(
        _vendor_id(),
        "invoice_id",
        F.to_date("doc_ts").alias("invoice_date"),
        F.when(
            F.col("buyer").isNotNull(), C.key64_unless_all_null("buyer.buyer_vat", "buyer.buyer_name")
        ).alias("buyer_id"),
        "value_sum_net",
        "value_sum_gross",
        "addit_notes",
        C.currency_codes("currency").alias("currency"),
    )


def fact_invoice_item(chosen_invoices: DataFrame) -> DataFrame:
    lines = chosen_invoices.select(
        _vendor_id(), "invoice_id", F.to_date("doc_ts").alias("invoice_date"),
        F.posexplode("items").alias("pos", "item"),
    )
    return lines.select(
        "vendor_id", "invoice_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "invoice_date",
        F.when(F.col("item.item_barcode").isNotNull(), C.key64("item.item_barcode")).alias("item_id"),
        *[F.col(f"item.{n}").alias(n) for n in (
            "item_meta_quantity", "item_quantity", "price_ind_net", "value_net",
            "price_ind_gross", "value_gross", "item_vat")],
    )


def collect_rejects(parsed: DataFrame) -> DataFrame:
    """Landed files the warehouse cannot load, one reason each."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "file_id", "shop_code", "file_name", F.col("reject_reason").alias("reason")
    )


TABLES = (
    "dim_item", "dim_vendor", "dim_buyer",
    "fact_receipt", "fact_receipt_item", "fact_invoice", "fact_invoice_item",
)


def star_schema(chosen: DataFrame) -> dict[str, DataFrame]:
    """The seven warehouse tables from the chosen copies of all documents."""
    chosen_receipts, chosen_invoices = of_type(chosen, "receipt"), of_type(chosen, "invoice")
    return {
        "dim_item": dim_item(chosen),
        "dim_vendor": dim_vendor(chosen),
        "dim_buyer": dim_buyer(chosen_invoices),
        "fact_receipt": fact_receipt(chosen_receipts),
        "fact_receipt_item": fact_receipt_item(chosen_receipts),
        "fact_invoice": fact_invoice(chosen_invoices),
        "fact_invoice_item": fact_invoice_item(chosen_invoices),
    }


class Warehouse:
    """Lazy handles on one landing input: parsed files, chosen copies, tables.

    Nothing runs until a table is used. ``persist`` keeps the parsed files
    and chosen copies for jobs that write several tables from one input.
    ``fields`` are the only document fields that are read, if given (see
    ``reading_only``).
    """

    def __init__(self, landing: DataFrame, fields: tuple[str, ...] | None = None):
        self.parsed = D.parse_landing_files(landing)
        self.fields = fields
        self._split(self._choose())

    def _choose(self) -> DataFrame:
        docs = documents(self.parsed)
        return choose_copies(docs if self.fields is None else reading_only(docs, *self.fields))

    def _split(self, chosen: DataFrame) -> None:
        self.chosen = chosen
        self.receipts = of_type(chosen, "receipt")
        self.invoices = of_type(chosen, "invoice")

    def persist(self, with_rejects: bool = True) -> "Warehouse":
        """Keep the chosen copies (and, for the reject list, the parse)."""
        from pyspark import StorageLevel

        if with_rejects:
            self.parsed = self.parsed.persist(StorageLevel.MEMORY_AND_DISK)
        self._split(self._choose().persist(StorageLevel.MEMORY_AND_DISK))
        return self

    def unpersist(self) -> None:
        for df in (self.chosen, self.parsed):
            df.unpersist()

    def tables(self) -> dict[str, DataFrame]:
        t = star_schema(self.chosen)
        t["rejects"] = collect_rejects(self.parsed)
        return t

    def table(self, name: str) -> DataFrame:
        return self.tables()[name]


# ---------------------------------------------------------------- building blocks as tables


def explode_receipt_lines(chosen_receipts: DataFrame) -> DataFrame:
    """One row per line of each chosen receipt; no row for an empty receipt."""
    return chosen_receipts.select(
        *DOC_KEY, F.posexplode("items").alias("pos", "item")
    ).select(*DOC_KEY, (F.col("pos") + 1).cast("int").alias("line_no"), "item.*")


def explode_invoice_lines(chosen_invoices: DataFrame) -> DataFrame:
    """One row per line of each chosen invoice; no row for an empty invoice."""
    return chosen_invoices.select(
        *DOC_KEY, F.posexplode("items").alias("pos", "item")
    ).select(*DOC_KEY, (F.col("pos") + 1).cast("int").alias("line_no"), "item.*")


def flatten_buyer(chosen_invoices: DataFrame) -> DataFrame:
    """Buyer fields of each chosen invoice lifted to columns."""
    return chosen_invoices.where(F.col("buyer").isNotNull()).select(
        *DOC_KEY,
        F.col("buyer.buyer_name").alias("buyer_name"),
        F.col("buyer.buyer_vat").alias("buyer_vat"),
        F.col("buyer.buyer_eori").alias("buyer_eori"),
        F.col("buyer.buyer_regon").alias("buyer_regon"),
        F.col("buyer.address").alias("buyer_address"),
    )


def union_formats(docs: DataFrame) -> DataFrame:
    """Every parsed copy of every document, duplicates kept, across formats."""
    return docs.select(*DOC_KEY, "format", "file_id", "shop_code", "modified_at", "doc_ts")


def union_document_types(chosen: DataFrame) -> DataFrame:
    """Vendor columns of receipts and invoices stacked; receipts lack EORI and REGON."""
    return vendor_rows(chosen).select(
        "vendor_vat", "vendor_name", "vendor_eori", "vendor_regon", "vendor_address", "doc_id", "doc_ts"
    )


def assign_surrogate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Each dimension row's natural key (parts joined by '|') and its id."""
    return (
        tables["dim_item"].select(F.lit("dim_item").alias("table_name"),
                                  F.col("item_barcode").alias("natural_key"), F.col("item_id").alias("id"))
        .unionByName(tables["dim_vendor"].select(
            F.lit("dim_vendor").alias("table_name"),
            F.concat_ws("|", "vendor_vat", "vendor_name").alias("natural_key"), F.col("vendor_id").alias("id")))
        .unionByName(tables["dim_buyer"].select(
            F.lit("dim_buyer").alias("table_name"),
            F.concat_ws("|", "buyer_vat", "buyer_name").alias("natural_key"), F.col("buyer_id").alias("id")))
    )


def format_document_dates(docs: DataFrame, pattern: str = "yyyy-MM-dd;HH:mm:ss") -> DataFrame:
    """Document times re-rendered in a pattern (null when the time was unreadable)."""
    return docs.select("file_id", "doc_type", "doc_id", "doc_ts", F.date_format("doc_ts", pattern).alias("doc_time_text"))
