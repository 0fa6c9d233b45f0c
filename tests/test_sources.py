"""Loose landed files read with Spark's binaryFile source, and catalog files.

File contents below are made up for these tests.
"""

import json
import os
import tempfile
from decimal import Decimal

from retail_warehouse.sources import catalog as CAT
from retail_warehouse.sources import documents as D
from retail_warehouse.sources import landing as L
from test_documents import RECEIPT_JSON, RECEIPT_XML


def test_binary_file_folder_becomes_landing_rows(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/SHOP-A")
    with open(f"{root}/SHOP-A/receipt_2025_06_23__12_20_07.json", "w", encoding="utf-8") as f:
        f.write(RECEIPT_JSON)
    with open(f"{root}/SHOP-A/receipt_2025_06_23__12_20_07.xml", "w", encoding="utf-8") as f:
        f.write(RECEIPT_XML)
    with open(f"{root}/SHOP-A/notes.tmp", "wb") as f:
        f.write(b"\x00\x01")
    landing = L.landing_from_binary_files(spark, root)
    rows = {r["file_name"]: r for r in D.parse_landing_files(landing).collect()}
    assert set(rows) == {"receipt_2025_06_23__12_20_07.json", "receipt_2025_06_23__12_20_07.xml", "notes.tmp"}
    assert all(r["shop_code"] == "SHOP-A" for r in rows.values())
    assert rows["notes.tmp"]["reject_reason"] == "unknown_type"
    assert rows["receipt_2025_06_23__12_20_07.json"]["doc_id"] == json.loads(RECEIPT_JSON)["receipt_id"]


def test_catalog_csv_typing_and_round_trip(spark):
    # A made-up catalog with the dirt the shops' files carry.
    raw = spark.createDataFrame([
        ("id1", "Brandix", "Trail One", "Hiking", " 337,99 ", "EUR"),
        ("id1", "Brandix", "Trail One", "Hiking", " 337,99 ", "EUR"),
        ("id2", "", "Trail, \"Two\"", None, "12.345", None),
        ("id3", "BRANDIX", "Trail Three", "Work", "410.50", "USD"),
    ], "shoe_id string, shoe_brand string, shoe_model_name string, shoe_category string, shoe_price string, currency string")
    typed = {r["shoe_id"]: r for r in CAT.read_catalog_csv(raw).collect()}
    assert len(typed) == 3
    assert typed["id1"]["shoe_price"] == Decimal("337.99")
    assert typed["id2"]["shoe_brand"] is None and typed["id2"]["shoe_price"] is None
    assert typed["id3"]["currency"] == "USD"
    out = tempfile.mkdtemp(prefix="catalog-") + "/csv"
    CAT.export_catalog_csv(CAT.read_catalog_csv(raw), out)
    back = CAT.read_catalog_csv(CAT.load_catalog_file(spark, out))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in typed.values())
    without_currency = CAT.read_catalog_csv(raw.drop("currency"))
    assert {r["currency"] for r in without_currency.collect()} == {"EUR"}


def test_seed_only_fills_a_missing_or_empty_table(spark):
    seed = spark.createDataFrame([("id1", "B", "M", "C", Decimal("1.00"), "EUR")], CAT.CATALOG_DDL)
    other = spark.createDataFrame([("id9", "B", "M", "C", Decimal("9.00"), "EUR")], CAT.CATALOG_DDL)
    target = tempfile.mkdtemp(prefix="seed-") + "/catalog"
    first = sorted(tuple(r) for r in CAT.seed_if_empty(spark, target, seed).collect())
    second = sorted(tuple(r) for r in CAT.seed_if_empty(spark, target, other).collect())
    assert first == second == [("id1", "B", "M", "C", Decimal("1.00"), "EUR")]
