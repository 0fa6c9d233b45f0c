"""Gaps in the running numbers of receipts and invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C

#: Numbers that one task compares at most.
RANGE = 100_000


def document_number(doc_id) -> Column:
    """The 1 to 18 digits after an id's last hyphen as a number, or null."""
    return F.regexp_extract(doc_id, r"-([0-9]{1,18})\z", 1).try_cast("bigint")


def missing_document_numbers(chosen: DataFrame, span: int = RANGE) -> DataFrame:
    """Runs of numbers that no document of a vendor and type has, between two that are present.

    Returns doc_type, vendor_id, first_missing, last_missing, ``missing``
    (how many), and the latest time of documents with the number before the
    gap and the earliest of those with the number after it. Several documents
    with one number count once; those without a vendor or number do not.

    A vendor's numbers are cut into ranges of ``span``, so that a large vendor
    is spread over many tasks; then only the first and last number of each
    range are compared across ranges.
    """
    vendor = ("doc_type", "vendor_id")
    numbers = (
        chosen.select("doc_type", C.key64_unless_all_null("vendor_vat", "vendor_name").alias("vendor_id"),
                      document_number("doc_id").alias("number"), "doc_ts")
        .where("vendor_id IS NOT NULL AND number IS NOT NULL")
        .groupBy(*vendor, "number").agg(F.min("doc_ts").alias("earliest"), F.max("doc_ts").alias("latest"))
    )

    def followed(df: DataFrame, *keys) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("number")
        return df.withColumn("next", F.lead(F.struct("number", "earliest")).over(order)).withColumn(
            "first", F.lag("number").over(order).isNull())

    within = followed(numbers, *vendor, F.floor(F.col("number") / span))
    borders = followed(within.where("first OR next IS NULL").withColumn("ends", F.col("next").isNull()).drop("next", "first"), *vendor)
    both = within.select(*vendor, "number", "latest", "next").union(
        borders.where("ends").select(*vendor, "number", "latest", "next"))
    return both.where("next.number > number + 1").select(
        *vendor, (F.col("number") + 1).alias("first_missing"), (F.col("next.number") - 1).alias("last_missing"),
        (F.col("next.number") - F.col("number") - 1).alias("missing"), F.col("latest").alias("issued_after"),
        F.col("next.earliest").alias("issued_before"))
