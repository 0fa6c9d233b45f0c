"""Reports carry only the document fields they read; a run hour's selection is one file."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from retail_warehouse import jobs
from retail_warehouse.operators import warehouse as W
from retail_warehouse.session import shared_work_dir
from test_documents import RECEIPT_JSON, enc, landing_rows


def test_fields_not_read_are_null_and_keep_their_type(spark):
    landing = landing_rows(spark, [("receipt_2025_06_23__12_20_07.json", enc(RECEIPT_JSON))])
    whole, part = W.Warehouse(landing).chosen, W.Warehouse(landing, ("value_sum", "items.item_barcode")).chosen
    assert part.dtypes == whole.dtypes
    a, b = whole.first()["receipt"], part.first()["receipt"]
    assert b["value_sum"] == a["value_sum"] and b["vendor_address"] is None and part.first()["invoice"] is None
    assert [i["item_barcode"] for i in b["items"]] == [i["item_barcode"] for i in a["items"]]
    assert all(i["item_name_brand_size"] is None for i in b["items"])


def test_a_run_hour_is_written_as_one_file(spark, tmp_path):
    files = landing_rows(spark, [(f"receipt_2025_06_23__12_20_{i:02}.json", enc("{}")) for i in range(40)])
    files.withColumn("modified_at", F.lit(datetime(2025, 6, 23, 12, 30)).cast("timestamp_ntz")).repartition(8) \
        .write.parquet(f"{tmp_path}/landing_files.parquet")
    shop = files.first()["shop_code"]
    spark.createDataFrame([(shop, ["receipts"])], "shop_code string, doc_types array<string>").write.parquet(f"{tmp_path}/shops.parquet")
    root = shared_work_dir(spark).removeprefix("file:")
    before = {n for n in os.listdir(root) if n.startswith("backfill-")} if os.path.isdir(root) else set()
    assert [r["files"] for r in jobs.backfill_missed_hours(spark, str(tmp_path)).collect()] == [40]
    (made,) = {n for n in os.listdir(root) if n.startswith("backfill-")} - before
    hours = [d for d in os.listdir(f"{root}/{made}") if d.startswith("run_hour=")]
    assert len(hours) == 1 and sum(f.endswith(".parquet") for f in os.listdir(f"{root}/{made}/{hours[0]}")) == 1
