"""Loading warehouse tables into a stored warehouse, replay-safe.

The store is a folder of Parquet tables. Every table is appended with only
the keys it does not hold yet (a null-safe anti-join on its own key), so a
load that stopped after some of its writes can simply run again: missing
rows are added and nothing is doubled. Dimensions are written before facts
and headers before lines.

Dimension snapshots keep the values that each chosen document gives, with the
document's time; a new batch is merged into a new snapshot folder instead of
changing files in place.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.session import path_exists
from retail_warehouse.operators import warehouse as W
from retail_warehouse.plans.build import FACT_DATE

TABLE_KEYS = {
    "dim_item": ["item_id"],
    "dim_vendor": ["vendor_id"],
    "dim_buyer": ["buyer_id"],
    "fact_receipt": ["vendor_id", "receipt_id"],
    "fact_invoice": ["vendor_id", "invoice_id"],
    "fact_receipt_item": ["vendor_id", "receipt_id", "line_no"],
    "fact_invoice_item": ["vendor_id", "invoice_id", "line_no"],
    "rejects": ["file_id"],
}
DIMENSIONS = ("dim_item", "dim_vendor", "dim_buyer")
FACTS = ("fact_receipt", "fact_invoice", "fact_receipt_item", "fact_invoice_item")
LOAD_ORDER = DIMENSIONS + FACTS


def read_stored(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    return spark.read.parquet(f"{store}/{name}") if path_exists(spark, f"{store}/{name}") else None


def _month(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn("month", F.date_format(F.col(FACT_DATE[name]), "yyyy-MM"))


def append_new_keys(spark: SparkSession, df: DataFrame, store: str, name: str, staging: str) -> DataFrame:
    """Append the rows of ``df`` whose key the stored table lacks.

    Keys are compared with those of all months: a document without a date, or
    one whose date was corrected since, is stored once all the same. The scan
    of the store reads the key columns only.

    The new rows are written to ``staging`` first and appended from there,
    so the returned rows are exactly the appended ones even after the store
    has changed.
    """
    key = TABLE_KEYS[name]
    batch = _month(df, name) if name in FACT_DATE else df
    stored = read_stored(spark, store, name)
    if stored is not None:
        stored_keys = stored.select(*[F.col(k).alias(f"_s_{k}") for k in key]).distinct()
        cond = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in key]
        batch = batch.join(stored_keys, cond, "left_anti")
    batch.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    writer = staged.write.mode("append")
    if name in FACT_DATE:
        writer = writer.partitionBy("month")
    writer.parquet(f"{store}/{name}")
    return staged.drop("month") if name in FACT_DATE else staged


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], store: str, work: str,
                names=LOAD_ORDER) -> dict[str, DataFrame]:
    """Append new keys of each table in load order; returns the appended rows."""
    run = f"{work}/load-{uuid.uuid4().hex}"
    return {n: append_new_keys(spark, tables[n], store, n, f"{run}/{n}") for n in names if n in tables}


# ---------------------------------------------------------------- dimension snapshots


def dimension_snapshot(wh: W.Warehouse) -> DataFrame:
    """What the dimensions take from each chosen document: its vendor, buyer and item labels.

    A value must go again when its document gets a better copy without it, so
    a snapshot keeps values by document and not merely the newest ones.
    """
    def part(doc_type: str, *fields: str) -> Column:
        doc = F.col(doc_type)
        items = F.transform(doc["items"], lambda i: F.struct(i["item_barcode"].alias("item_barcode"), i["item_name_brand_size"].alias("item_name_brand_size")))
        return F.when(doc.isNotNull(), F.struct(*[doc[f].alias(f) for f in fields], items.alias("items"))).alias(doc_type)

    return wh.chosen.select(*W.DOC_KEY, *W.COPY_COLUMNS, part("receipt", "vendor_address"),
                            part("invoice", "vendor_eori", "vendor_regon", "vendor_address", "buyer"))


def merge_snapshots(*snapshots: DataFrame) -> DataFrame:
    """The snapshot of all inputs together: copies of one document are chosen from again."""
    return W.choose_copies(reduce(DataFrame.unionByName, snapshots)).drop("copies")


def dimensions_from_snapshot(snapshot: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_item": W.dim_item(snapshot),
        "dim_vendor": W.dim_vendor(snapshot),
        "dim_buyer": W.dim_buyer(W.of_type(snapshot, "invoice")),
    }
