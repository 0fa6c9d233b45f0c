"""Runnable jobs: each takes a session and the folder holding the input
tables (``<name>.parquet``) and returns the job's result as a DataFrame.

These are the entry points a scheduler or a notebook calls. Jobs that write
tables put them in a fresh folder under the session's shared work folder
(see ``session.shared_work_dir``) and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C
from retail_warehouse.operators import arrivals as AR
from retail_warehouse.operators import baskets as BA
from retail_warehouse.operators import billing as BL
from retail_warehouse.operators import checks as CH
from retail_warehouse.operators import clients as CL
from retail_warehouse.operators import exports as EX
from retail_warehouse.operators import numbering as NU
from retail_warehouse.operators import quality as Q
from retail_warehouse.operators import reports as R
from retail_warehouse.operators import sales as SA
from retail_warehouse.operators import stock as ST
from retail_warehouse.operators import transfers as TR
from retail_warehouse.operators import warehouse as W
from retail_warehouse.plans import build as B
from retail_warehouse.plans import hourly as HR
from retail_warehouse.plans import load as LD
from retail_warehouse.plans.store import WarehouseStore
from retail_warehouse.session import new_run_dir, shared_work_dir
from retail_warehouse.sources import archives as AZ
from retail_warehouse.sources import catalog as CAT
from retail_warehouse.sources import documents as D
from retail_warehouse.sources import landing as L


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _landing(spark, tables_dir):
    return L.spread_over_cores(table(spark, tables_dir, "landing_files"))


def _warehouse(spark, tables_dir, doc_type: str | None = None, fields: tuple[str, ...] | None = None) -> W.Warehouse:
    """Warehouse of all landed files, or of one document type: names tell the
    type, so files of the other one are never parsed. ``fields`` are the only
    document fields that are read, if given."""
    landing = table(spark, tables_dir, "landing_files")
    if doc_type:
        landing = landing.where(L.document_type_of("file_name") == doc_type)
    return W.Warehouse(L.spread_over_cores(landing), fields)


def _from_warehouse(spark, tables_dir, name, make, *fields: str) -> DataFrame:
    """A report over several warehouse tables, computed from one parse.

    The parsed files and chosen copies are persisted while the report is
    written to a fresh folder, then released; the written result is
    returned. Without this every table the report reads would scan and
    parse the landing content again. ``fields`` are the only document fields
    the report reads, if given; the others are neither moved nor kept.
    """
    wh = _warehouse(spark, tables_dir, fields=fields or None).persist(with_rejects=False)
    out = new_run_dir(spark, name)
    try:
        make(wh).write.parquet(out)
    finally:
        wh.unpersist()
    return spark.read.parquet(out)


# ---------------------------------------------------------------- landing and readers


def route_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.route_landing_files(_landing(spark, tables_dir)).select(
        "file_id", "shop_code", "doc_type", "format", "reject_reason"
    )


def read_receipts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_receipts(_landing(spark, tables_dir), "json")


def read_receipts_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_receipts(_landing(spark, tables_dir), "xml")


def read_invoices_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_invoices(_landing(spark, tables_dir), "xml")


def read_invoices_edifact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_invoices(_landing(spark, tables_dir), "edifact")


def collect_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _warehouse(spark, tables_dir).table("rejects")


def dedupe_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.dedupe_documents(_warehouse(spark, tables_dir).chosen)


# ---------------------------------------------------------------- warehouse tables


def dim_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _warehouse(spark, tables_dir).table("dim_item")


def dim_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _warehouse(spark, tables_dir).table("dim_vendor")


def dim_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _warehouse(spark, tables_dir, "invoice").table("dim_buyer")


def fact_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _warehouse(spark, tables_dir, "receipt").table("fact_receipt")


def fact_receipt_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _warehouse(spark, tables_dir, "receipt").table("fact_receipt_item")


def fact_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _warehouse(spark, tables_dir, "invoice").table("fact_invoice")


def fact_invoice_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _warehouse(spark, tables_dir, "invoice").table("fact_invoice_item")


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the seven tables and rejects; return their row counts."""
    out = new_run_dir(spark, "warehouse")
    paths = B.build_warehouse(_landing(spark, tables_dir), out)
    return B.table_counts(spark, paths)


# ---------------------------------------------------------------- reports


def daily_revenue_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    def make(wh):
        t = wh.tables()
        return R.daily_revenue_per_shop(t["fact_receipt"], t["fact_invoice"], t["dim_vendor"])

    return _from_warehouse(spark, tables_dir, "daily-revenue", make)


def monthly_vat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    def make(wh):
        t = wh.tables()
        return R.monthly_vat_summary(t["fact_receipt"], t["fact_invoice"])

    return _from_warehouse(spark, tables_dir, "monthly-vat", make)


def top_items_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    def make(wh):
        t = wh.tables()
        return R.top_items_per_shop(t["fact_receipt_item"], t["fact_invoice_item"], t["dim_item"])

    return _from_warehouse(spark, tables_dir, "top-items", make, "items.item_barcode", "items.item_name_brand_size",
                           "items.item_quantity", "items.total_value", "items.value_gross")


def price_spread_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    def make(wh):
        t = wh.tables()
        return R.price_spread_by_item(t["fact_receipt_item"], t["fact_invoice_item"])

    return _from_warehouse(spark, tables_dir, "price-spread", make)


def buyer_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    def make(wh):
        t = wh.tables()
        return R.buyer_revenue_ranking(t["fact_invoice"], t["dim_buyer"])

    return _from_warehouse(spark, tables_dir, "buyer-ranking", make)


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_buyers(_warehouse(spark, tables_dir, "invoice").table("fact_invoice"))


def document_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_warehouse(
        spark, tables_dir, "total-mismatches", lambda wh: R.document_total_mismatches(wh.receipts, wh.invoices),
        "value_sum", "value_sum_net", "value_sum_gross", "items.total_value", "items.value_net", "items.value_gross")


def invoice_vat_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.invoice_vat_check(_warehouse(spark, tables_dir, "invoice").table("fact_invoice_item"))


def currency_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_warehouse(
        spark, tables_dir, "currency-mix", lambda wh: R.currency_mix_report(wh.receipts, wh.invoices),
        "currency", "value_sum", "value_sum_gross", "items.currency")


def vendor_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_warehouse(
        spark, tables_dir, "address-history", lambda wh: R.vendor_address_history(wh.receipts, wh.invoices),
        "vendor_address")


# ---------------------------------------------------------------- shop side: documents


def _baskets(spark, tables_dir):
    return table(spark, tables_dir, "baskets"), table(spark, tables_dir, "basket_lines"), table(spark, tables_dir, "shops")


def number_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.number_documents(table(spark, tables_dir, "baskets"))


def label_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.label_items(table(spark, tables_dir, "basket_lines"))


def format_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.format_addresses(table(spark, tables_dir, "shops"), table(spark, tables_dir, "baskets"))


def price_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, lines, _ = _baskets(spark, tables_dir)
    return BL.price_receipt_lines(b, lines).select(
        "basket_id", "line_no", "item_barcode", "item_quantity", "price_ind", "total_value", "item_vat", "currency"
    )


def price_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, lines, _ = _baskets(spark, tables_dir)
    return BL.price_invoice_lines(b, lines).select(
        "basket_id", "line_no", "item_barcode", "item_meta_quantity", "item_quantity", "price_ind_net",
        "value_net", "price_ind_gross", "value_gross", "item_vat", "currency",
    )


def assemble_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.assemble_receipts(*_baskets(spark, tables_dir))


def assemble_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.assemble_invoices(*_baskets(spark, tables_dir))


def name_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EX.name_export_files(table(spark, tables_dir, "baskets"))


def sanitize_edifact_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EX.sanitize_edifact_fields(table(spark, tables_dir, "baskets"), table(spark, tables_dir, "shops"))


def export_receipts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EX.export_receipts_json(*_baskets(spark, tables_dir))


def export_receipts_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EX.export_receipts_xml(*_baskets(spark, tables_dir))


def export_invoices_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EX.export_invoices_xml(*_baskets(spark, tables_dir))


def export_invoices_edifact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EX.export_invoices_edifact(*_baskets(spark, tables_dir))


def export_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All files of all baskets, written into one folder per shop."""
    files = EX.export_documents(*_baskets(spark, tables_dir))
    out = new_run_dir(spark, "documents")
    files.write.partitionBy("shop_code").parquet(out)
    return spark.read.parquet(out).select("basket_id", "format", "file_name", "content")


# ---------------------------------------------------------------- shop side: stock and catalog


def _catalog(spark, tables_dir):
    return CAT.read_catalog_csv(table(spark, tables_dir, "shoe_catalog"))


def read_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog(spark, tables_dir)


def low_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.low_stock(table(spark, tables_dir, "stock_levels"))


def restock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.restock(table(spark, tables_dir, "stock_levels"))


def sellable_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.sellable_stock(table(spark, tables_dir, "stock_levels"), _catalog(spark, tables_dir))


def expand_size_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.expand_size_grid(_catalog(spark, tables_dir))


def apply_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, lines, _ = _baskets(spark, tables_dir)
    return ST.apply_sales(table(spark, tables_dir, "stock_levels"), b, lines)


def restock_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sales batch and restock; writes the new stock snapshot."""
    b, lines, _ = _baskets(spark, tables_dir)
    cycle = ST.restock_cycle(table(spark, tables_dir, "stock_levels"), b, lines)
    out = new_run_dir(spark, "stock")
    cycle.write.parquet(out)
    return spark.read.parquet(out).select("shop_code", "product_id", "old_quantity", "sold", "new_quantity")


def sample_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.sample_products(sellable_stock(spark, tables_dir))


def stock_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.stock_valuation(sellable_stock(spark, tables_dir))


def stock_cover_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, lines, _ = _baskets(spark, tables_dir)
    return ST.stock_cover_days(table(spark, tables_dir, "stock_levels"), b, lines)


def replay_stock_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, lines, _ = _baskets(spark, tables_dir)
    return ST.replay_stock_history(table(spark, tables_dir, "stock_levels"), b, lines)


def export_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed catalog as one CSV file and read its records back as text."""
    out = new_run_dir(spark, "catalog-csv")
    CAT.export_catalog_csv(_catalog(spark, tables_dir), out)
    return CAT.load_catalog_file(spark, out)


def seed_if_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed a new catalog table (missing at first) from the catalog file rows."""
    target = new_run_dir(spark, "catalog-table")
    return CAT.seed_if_empty(spark, target, _catalog(spark, tables_dir))


# ---------------------------------------------------------------- landing folder reports

# Defaults of the landing reports' parameters.
DEFAULT_CUTOFF = "2025-06-01 00:00:00"
DEFAULT_RUN_TIME = "2025-06-01 00:30:00"
DEFAULT_BACKFILL = ("2025-01-01 00:00:00", "2025-12-31 23:00:00")


def files_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AR.files_since(_landing(spark, tables_dir), DEFAULT_CUTOFF)


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AR.late_file_report(_landing(spark, tables_dir))


def duplicate_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AR.duplicate_landing_files(_landing(spark, tables_dir))


def hourly_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AR.hourly_file_arrivals(_landing(spark, tables_dir))


def landing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AR.landing_summary(_landing(spark, tables_dir))


def pull_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AR.pull_cutoffs(table(spark, tables_dir, "shops"), DEFAULT_RUN_TIME)


def backfill_missed_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run hour's selection written as its own partition; returns per-hour totals."""
    first, last = DEFAULT_BACKFILL
    selection = AR.backfill_selection(_landing(spark, tables_dir), table(spark, tables_dir, "shops"), first, last)
    out = new_run_dir(spark, "backfill")
    # An hour's rows are brought together first, so that it is one file and not one from every task.
    selection.hint("rebalance", "run_hour").write.partitionBy("run_hour").parquet(out)
    written = spark.read.parquet(out)
    return AR.backfill_missed_hours(written.withColumn("run_hour", written["run_hour"].cast("timestamp_ntz")))


# ---------------------------------------------------------------- stock transfers, numbering and baskets


def plan_stock_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.plan_stock_transfers(table(spark, tables_dir, "stock_levels"))


def missing_document_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_warehouse(spark, tables_dir, "missing-numbers", lambda wh: NU.missing_document_numbers(wh.chosen))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BA.items_bought_together(table(spark, tables_dir, "basket_lines"))


# ---------------------------------------------------------------- sales analytics


def brand_share_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, lines, _ = _baskets(spark, tables_dir)
    return SA.brand_share_per_shop(b, lines)


def cross_shop_item_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, lines, _ = _baskets(spark, tables_dir)
    return SA.cross_shop_item_overlap(b, lines)


def size_demand_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SA.size_demand_by_model(table(spark, tables_dir, "basket_lines"))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, lines, _ = _baskets(spark, tables_dir)
    return SA.basket_size_distribution(b, lines)


def approx_basket_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, lines, _ = _baskets(spark, tables_dir)
    return SA.approx_basket_value_quantiles(b, lines)


def approx_item_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SA.approx_item_frequency(table(spark, tables_dir, "basket_lines"))


def revenue_trend_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, lines, _ = _baskets(spark, tables_dir)
    return SA.revenue_trend_per_shop(b, lines)


def forecast_item_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, lines, _ = _baskets(spark, tables_dir)
    return SA.forecast_item_demand(b, lines, table(spark, tables_dir, "stock_levels"))


# ---------------------------------------------------------------- customers and buyers


def merge_client_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.merge_client_accounts(table(spark, tables_dir, "client_accounts"))


def client_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.client_segments(table(spark, tables_dir, "client_accounts"))


def link_buyer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer groups; the buyer dimension is written once."""
    out = new_run_dir(spark, "buyers")
    _warehouse(spark, tables_dir, "invoice").table("dim_buyer").write.parquet(out)
    return CL.link_buyer_identities(spark, spark.read.parquet(out))


# ---------------------------------------------------------------- document quality


def coerce_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.coerce_numbers(D.parse_landing_files(_landing(spark, tables_dir)))


def parse_document_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.parse_document_dates(D.parse_landing_files(_landing(spark, tables_dir)))


def normalize_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.normalize_currencies(D.parse_landing_files(_landing(spark, tables_dir)))


def edifact_segment_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.edifact_segment_count_check(D.parse_landing_with_text(_landing(spark, tables_dir)))


def format_copy_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies that differ from the chosen one; all copies are parsed once and written, since they are read twice."""
    docs = W.documents(D.parse_landing_files(_landing(spark, tables_dir)))
    out = new_run_dir(spark, "copies")
    W.reading_only(docs, "vendor_address", "value_sum", "value_sum_net", "value_sum_gross", "addit_notes", "buyer",
                   "items.item_barcode", "items.item_quantity", "items.price_ind", "items.price_ind_gross").write.parquet(out)
    return Q.format_copy_conflicts(spark.read.parquet(out))


# ---------------------------------------------------------------- constraint checks

SHOP_TABLES = ("shops", "shoe_catalog", "stock_levels", "client_accounts", "baskets", "basket_lines",
               "landing_files", "shop_archives")


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = {n: table(spark, tables_dir, n) for n in SHOP_TABLES}
    return _from_warehouse(spark, tables_dir, "key-checks", lambda wh: CH.check_keys(shop, wh.tables()),
                           "items.item_barcode", "buyer")


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = {n: table(spark, tables_dir, n) for n in SHOP_TABLES}
    return _from_warehouse(spark, tables_dir, "foreign-key-checks", lambda wh: CH.check_foreign_keys(wh.tables(), shop))


# ---------------------------------------------------------------- archives


def unpack_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of readable pulled archives; unreadable ones are listed apart."""
    out = new_run_dir(spark, "unpacked")
    expanded = AZ.expand_archives(table(spark, tables_dir, "shop_archives"))
    expanded.write.parquet(out)
    written = spark.read.parquet(out)
    AZ.unreadable_archives(written).write.parquet(f"{out}-unreadable")
    return AZ.unpack_archives(written)


def archive_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack pulled archives, build the warehouse from their distinct files,
    write it, and return one outcome row per pull."""
    archives = table(spark, tables_dir, "shop_archives")
    run = new_run_dir(spark, "archive-run")
    AZ.expand_archives(archives).write.parquet(f"{run}/expanded")
    expanded = spark.read.parquet(f"{run}/expanded")
    outcomes = AZ.archive_outcomes(archives, expanded)
    outcomes.write.parquet(f"{run}/pulls")
    landing = AZ.members_as_landing(AZ.unpack_archives(expanded), archives)
    B.build_warehouse(landing, f"{run}/warehouse")
    return spark.read.parquet(f"{run}/pulls")


def pack_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = EX.export_documents(*_baskets(spark, tables_dir))
    grouped = files.select(
        "shop_code",
        F.when(F.col("doc_kind") == "receipt", F.lit("receipts")).otherwise(F.lit("invoices")).alias("doc_type"),
        C.truncate_time("hour", "sold_at").alias("hour"),
        "file_name",
        F.encode("content", "UTF-8").alias("content"),
    )
    return AZ.pack_archives(grouped).drop("part")


def issue_sale_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both files of every basket (one folder per shop) and the updated stock."""
    b, lines, shops = _baskets(spark, tables_dir)
    run = new_run_dir(spark, "issue")
    files = EX.export_documents(b, lines, shops).select(
        "basket_id", "format", "file_name", F.encode("content", "UTF-8").alias("content"), "shop_code"
    )
    files.write.partitionBy("shop_code").parquet(f"{run}/files")
    ST.restock_cycle(table(spark, tables_dir, "stock_levels"), b, lines).write.parquet(f"{run}/stock")
    return spark.read.parquet(f"{run}/files").select("basket_id", "format", "file_name", "content")


# ---------------------------------------------------------------- loads

# Split time of the two-run load examples.
DEFAULT_SPLIT = "2025-07-01 00:00:00"


def _split_landing(spark, tables_dir):
    landing = _landing(spark, tables_dir)
    before = F.col("modified_at") < F.lit(DEFAULT_SPLIT).cast("timestamp_ntz")
    return landing.where(before), landing, landing.where(~before)


def _two_loads(spark, tables_dir, names):
    """Run 1 loads tables of the early files into an empty store, run 2 those
    of all files; returns what run 2 appended. Every file is parsed once."""
    store = new_run_dir(spark, "store")
    work = shared_work_dir(spark)
    W.documents(D.parse_landing_files(_landing(spark, tables_dir))).write.parquet(f"{store}-documents")
    docs = spark.read.parquet(f"{store}-documents")
    for i, copies in enumerate((docs.where(F.col("modified_at") < F.lit(DEFAULT_SPLIT).cast("timestamp_ntz")), docs)):
        W.choose_copies(copies).write.parquet(f"{store}-chosen-{i}")
        appended = LD.load_tables(spark, W.star_schema(spark.read.parquet(f"{store}-chosen-{i}")), store, work, names)
    return appended


def load_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension ids appended by a second load over all files after a first
    load of the files that arrived before the split time."""
    appended = _two_loads(spark, tables_dir, LD.DIMENSIONS)
    ids = {"dim_item": "item_id", "dim_vendor": "vendor_id", "dim_buyer": "buyer_id"}
    return reduce(DataFrame.unionByName, [
        appended[n].select(F.lit(n).alias("table_name"), F.col(c).alias("id")) for n, c in ids.items()
    ])


def load_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys appended by the second of the two loads of ``load_dimensions``
    (all tables are loaded, dimensions first)."""
    appended = _two_loads(spark, tables_dir, LD.LOAD_ORDER)
    doc = {"fact_receipt": "receipt_id", "fact_invoice": "invoice_id",
           "fact_receipt_item": "receipt_id", "fact_invoice_item": "invoice_id"}
    return reduce(DataFrame.unionByName, [
        appended[n].select(
            F.lit(n).alias("table_name"), "vendor_id", F.col(c).alias("document_id"),
            (F.col("line_no") if n.endswith("_item") else F.lit(None)).cast("int").alias("line_no"),
        )
        for n, c in doc.items()
    ])


def merge_dimension_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot from early files, merged with the rest; returns the new dim_vendor."""
    early_files, _, late_files = _split_landing(spark, tables_dir)
    run = new_run_dir(spark, "snapshots")
    LD.dimension_snapshot(W.Warehouse(early_files)).write.parquet(f"{run}/v1")
    LD.merge_snapshots(spark.read.parquet(f"{run}/v1"), LD.dimension_snapshot(W.Warehouse(late_files))).write.parquet(f"{run}/v2")
    merged = LD.dimensions_from_snapshot(spark.read.parquet(f"{run}/v2"))
    for name, dimension in merged.items():
        dimension.write.parquet(f"{run}/{name}")
    return spark.read.parquet(f"{run}/dim_vendor")


# Tasks that archive requests are spread over; each waits for its shops in turn.
PULL_TASKS = 64


def pull_shop_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request each shop's archive since the previous hour, on the executors.

    Answers are written to a fresh folder as pulled archives (payload kept
    only for status 200); requests that failed or got another status are
    also written apart as the pull log. Returns one row per request with
    its status, error text and payload size.
    """
    requests = AR.pull_cutoffs(table(spark, tables_dir, "shops"), DEFAULT_RUN_TIME)
    out = new_run_dir(spark, "pulls")
    AZ.pull_shop_archives(requests.repartition(PULL_TASKS), timeout=10.0).write.parquet(out)
    pulled = spark.read.parquet(out)
    pulled.where(F.col("http_status").isNull() | (F.col("http_status") != 200)).drop("payload") \
        .write.parquet(f"{out}-failed")
    return pulled.select(
        "shop_code", "doc_type", "cutoff", "url", "http_status", "error",
        F.length("payload").cast("bigint").alias("payload_bytes"),
    )


def hourly_shop_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly job over all recorded runs, into an empty store; returns every stored document.

    Shops are asked through their recorded answers, whose addresses name the
    hour they were asked for: the one before the run.
    """
    responses = table(spark, tables_dir, "pull_responses")
    asked_since = C.zoneless_time(F.element_at(F.split("url", "/"), -1), "yyyyMMdd'T'HHmmss")
    hours = responses.select((asked_since + F.expr("INTERVAL 1 HOUR")).alias("h")).where("h IS NOT NULL").distinct().orderBy("h").collect()
    store = WarehouseStore(spark, new_run_dir(spark, "hourly"))
    for r in hours:
        HR.run_hourly(store, table(spark, tables_dir, "shops"), r["h"], HR.recorded_answers(responses))
    return HR.stored_documents(store)


# ---------------------------------------------------------------- building blocks


def explode_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.explode_receipt_lines(_warehouse(spark, tables_dir, "receipt").receipts)


def explode_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.explode_invoice_lines(_warehouse(spark, tables_dir, "invoice").invoices)


def flatten_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.flatten_buyer(_warehouse(spark, tables_dir, "invoice").invoices)


def union_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.union_formats(W.documents(D.parse_landing_files(_landing(spark, tables_dir))))


def union_document_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.union_document_types(_warehouse(spark, tables_dir).chosen)


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _from_warehouse(spark, tables_dir, "surrogate-keys", lambda wh: W.assign_surrogate_keys(wh.tables()))


def format_document_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.format_document_dates(W.documents(D.parse_landing_files(_landing(spark, tables_dir))))


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.number_lines(table(spark, tables_dir, "basket_lines"))
