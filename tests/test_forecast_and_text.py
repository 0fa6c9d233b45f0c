"""Demand forecasts, customer segments and exact text exports on small made-up rows."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C
from retail_warehouse.operators import clients, sales
from retail_warehouse.sources import catalog


def test_forecast_covers_every_product_and_only_full_weeks(spark):
    baskets = spark.createDataFrame(
        [(1, "S1", datetime(2025, 3, 3, 9)), (2, "S1", datetime(2025, 3, 9, 20)), (3, "S1", datetime(2025, 3, 11, 9)),
         (4, "S1", datetime(2024, 1, 1, 9))], "basket_id bigint, shop_code string, sold_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(1, 1, "p1", 3), (2, 1, "p1", 1), (3, 1, "p1", 50), (4, 1, "old", 7)],
        "basket_id bigint, line_no int, item_barcode string, quantity int")
    stock = spark.createDataFrame([("S1", "p1", 6), ("S1", "unsold", 2)], "shop_code string, product_id string, product_quantity int")
    got = {(r["product_id"], r["weeks_ahead"]): (r["forecast_units"], r["weeks_of_cover"], r["week_start"])
           for r in sales.forecast_item_demand(baskets, lines, stock, history_weeks=2, horizon_weeks=2).collect()}
    assert got == {
        ("p1", 1): (2.0, 3.0, date(2025, 3, 10)), ("p1", 2): (2.0, 3.0, date(2025, 3, 17)),
        ("old", 1): (0.0, None, date(2025, 3, 10)), ("old", 2): (0.0, None, date(2025, 3, 17)),
        ("unsold", 1): (0.0, None, date(2025, 3, 10)), ("unsold", 2): (0.0, None, date(2025, 3, 17)),
    }


def test_segments_name_each_customer(spark):
    rows = [("c1", "S1", "Ann@x.pl", "PL", date(2020, 1, 1)), ("c2", "S2", " ann@x.pl", "DE", date(2024, 1, 1)),
            ("c3", "S1", "bo@x.pl", None, date(2023, 12, 1))]
    df = spark.createDataFrame(rows, "client_id string, shop_code string, client_email string, client_country string, "
                                     "client_acc_created_at date")
    got = {r["email"]: (r["account_age"], r["country"], r["reach"]) for r in clients.client_segments(df).collect()}
    assert got == {"ann@x.pl": ("loyal", "PL", "multi_shop"), "bo@x.pl": ("new", "unknown", "single_shop")}


def test_catalog_file_keeps_white_space_in_text(spark, tmp_path):
    row = ("s1", " Nike ", "Air\t", "run", Decimal("9.50"), "EUR")
    typed = spark.createDataFrame([row], catalog.CATALOG_DDL)
    catalog.export_catalog_csv(typed, str(tmp_path / "out"))
    back = spark.read.option("header", "true").csv(str(tmp_path / "out")).first()
    assert (back["shoe_brand"], back["shoe_model_name"]) == (" Nike ", "Air\t")


def test_price_with_a_tab_is_read(spark):
    raw = spark.createDataFrame([("s1", "B", "M", "C", "\t12,50 ", "EUR")],
                                "shoe_id string, shoe_brand string, shoe_model_name string, shoe_category string, "
                                "shoe_price string, currency string")
    assert catalog.read_catalog_csv(raw).first()["shoe_price"] == Decimal("12.50")


def test_carriage_return_survives_xml(spark):
    made = spark.createDataFrame([("a\r\nb",)], "t string").select(F.concat(F.lit("<r>"), C.xml_element("t", "t"), F.lit("</r>")).alias("x"))
    assert made.select(F.from_xml("x", "t string").alias("r")).first()["r"]["t"] == "a\r\nb"
