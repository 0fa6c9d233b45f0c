"""Laws of the warehouse build and of replay-safe loads, on the test tables."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retail_warehouse import jobs
from retail_warehouse.operators import checks, warehouse as W
from retail_warehouse.plans import load as LD
from retail_warehouse.session import shared_work_dir

TABLES = ("dim_item", "dim_vendor", "dim_buyer", "fact_receipt", "fact_receipt_item",
          "fact_invoice", "fact_invoice_item", "rejects")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landing(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/landing_files.parquet")


@pytest.fixture(scope="module")
def built(landing):
    wh = W.Warehouse(landing).persist()
    yield {n: rows(df) for n, df in wh.tables().items()}, wh
    wh.unpersist()


def test_facts_reference_existing_dimensions_and_headers(built):
    _, wh = built
    assert checks.warehouse_orphans(wh.tables()).count() == 0


def test_tables_do_not_depend_on_partitioning_or_file_order(built, landing):
    tables, _ = built
    shuffled = landing.repartition(7, "file_name").sortWithinPartitions(F.desc("file_id"))
    other = W.Warehouse(shuffled).tables()
    for name in TABLES:
        assert rows(other[name]) == tables[name], name


def test_identical_repeated_files_change_no_table(built, landing):
    tables, _ = built
    again = landing.select(
        (F.col("file_id") + 10_000_000).alias("file_id"), "shop_code", "path", "file_name",
        (F.col("modified_at") + F.expr("INTERVAL 1 DAY")).alias("modified_at"), "length", "content",
    )
    other = W.Warehouse(landing.unionByName(again)).tables()
    for name in TABLES:
        if name == "rejects":
            continue
        assert rows(other[name]) == tables[name], name


def test_second_load_appends_nothing_and_replay_adds_only_missing(spark, built, landing):
    tables, _ = built
    work = shared_work_dir(spark)
    split = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    early = W.Warehouse(landing.where(F.col("modified_at") < split)).tables()
    full = W.Warehouse(landing).tables()
    store = f"{work}/store-{uuid.uuid4().hex}"
    # A first run that stopped after the dimensions and receipt headers.
    LD.load_tables(spark, early, store, work, ("dim_item", "dim_vendor", "dim_buyer", "fact_receipt"))
    LD.load_tables(spark, full, store, work)
    again = LD.load_tables(spark, full, store, work)
    assert all(df.count() == 0 for df in again.values())
    for name in LD.LOAD_ORDER:
        stored = spark.read.parquet(f"{store}/{name}")
        if "month" in stored.columns:
            stored = stored.drop("month")
        key = LD.TABLE_KEYS[name]
        assert stored.count() == stored.select(*key).distinct().count(), name
        assert Counter(tuple(r) for r in stored.select(*key).collect()) == Counter(
            tuple(r) for r in full[name].select(*key).collect()), name


def test_snapshot_merge_equals_one_build(spark, built, landing):
    tables, _ = built
    split = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    early = W.Warehouse(landing.where(F.col("modified_at") < split))
    late = W.Warehouse(landing.where(F.col("modified_at") >= split))
    merged = LD.dimensions_from_snapshot(LD.merge_snapshots(LD.dimension_snapshot(early), LD.dimension_snapshot(late)))
    for name in ("dim_vendor", "dim_buyer", "dim_item"):
        assert rows(merged[name]) == tables[name], name
    twice = LD.merge_snapshots(LD.merge_snapshots(LD.dimension_snapshot(early), LD.dimension_snapshot(late)),
                               LD.dimension_snapshot(late))
    assert rows(LD.dimensions_from_snapshot(twice)["dim_vendor"]) == tables["dim_vendor"]


def test_daily_revenue_adds_up_to_document_totals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    daily = jobs.daily_revenue_per_shop(spark, folder)
    total = daily.agg(F.sum("revenue")).first()[0]
    r = jobs.fact_receipt(spark, folder).agg(F.sum("value_sum")).first()[0] or 0
    i = jobs.fact_invoice(spark, folder).agg(F.sum("value_sum_gross")).first()[0] or 0
    assert total == r + i


def test_facts_are_stored_once_whatever_their_month(spark, tmp_path):
    # Made-up receipts: one without a date, one whose date moves to another month.
    from datetime import datetime

    from retail_warehouse.plans import load

    key = load.TABLE_KEYS["fact_receipt"]
    date = load.FACT_DATE["fact_receipt"]
    kinds = {"vendor_id": "bigint"}
    ddl = ", ".join(f"{k} {kinds.get(k, 'string')}" for k in key) + f", {date} timestamp_ntz"

    def batch(*rows):
        return spark.createDataFrame([(*([1, name][:len(key)]), at) for name, at in rows], ddl)

    first = batch(("a", None), ("b", datetime(2025, 1, 31)))
    again = batch(("a", None), ("b", datetime(2025, 2, 1)), ("c", None))
    added = [load.append_new_keys(spark, df, str(tmp_path / "store"), "fact_receipt", str(tmp_path / f"s{i}")).count()
             for i, df in enumerate((first, again, again))]
    assert added == [2, 1, 0]
