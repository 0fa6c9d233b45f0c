"""Readers on hand-written documents, and writer/reader round trips.

All documents below are made up for these tests: shop names, tax ids,
barcodes and notes are invented.
"""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_warehouse import jobs
from retail_warehouse.operators import exports, warehouse as W
from retail_warehouse.functions import columns as C
from retail_warehouse.sources import documents as D
from retail_warehouse.sources.landing import name_time

LANDING_DDL = (
    "file_id bigint, shop_code string, path string, file_name string, modified_at timestamp_ntz, "
    "length bigint, content binary"
)

RECEIPT_JSON = """{
    "receipt_id": "GR-2025-03-04;17:41:07-1",
    "receipt_barcode": "01234567",
    "receipt_date": "2025-03-04;17:41:07",
    "vendor_vat": "111-222-3333",
    "vendor_name": "Buty Żółw sp. z o.o.",
    "vendor_address": "ul. Testowa 1 Miasto Polska",
    "items": [
        {"item_name_brand_size": "Marsz|Podeszwa|39", "item_barcode": "0012345678905",
         "item_quantity": "2", "price_ind": "119.50", "total_value": "239.00", "item_vat": "0.23", "currency": "EUR"},
        {"item_name_brand_size": "Klapek|Podeszwa|44", "item_barcode": "0055500011127",
         "item_quantity": 1, "price_ind": "74.90", "total_value": "74.90", "item_vat": "0.23", "currency": "EUR"},
        {"item_name_brand_size": "Sznurek|Podeszwa|36", "item_barcode": "0098765432109",
         "item_quantity": 5, "price_ind": 12.25, "total_value": "61.25", "item_vat": "0.23", "currency": "EUR"}
    ],
    "value_sum": "375.15",
    "currency": "{'EUR'}",
    "cash_reg_id": "CASHREG-test"
}"""

RECEIPT_XML = """<?xml version='1.0' encoding='utf-8'?>
<Receipt>
\t<ReceiptID>GR-2025-03-04;17:41:07-1</ReceiptID>
\t<ReceiptBarcode>01234567</ReceiptBarcode>
\t<ReceiptDate>2025-03-04;17:41:07</ReceiptDate>
\t<VendorVAT>111-222-3333</VendorVAT>
\t<VendorName>Buty Żółw sp. z o.o.</VendorName>
\t<VendorAddress>ul. Testowa 1 Miasto Polska</VendorAddress>
\t<Items>
\t\t<Item>
\t\t\t<item_name_brand_size>Marsz|Podeszwa|39</item_name_brand_size>
\t\t\t<item_barcode>0012345678905</item_barcode>
\t\t\t<item_quantity>2 szt</item_quantity>
\t\t\t<price_ind>88.40</price_ind>
\t\t\t<total_value>88.40</total_value>
\t\t\t<item_vat>0.23</item_vat>
\t\t\t<currency>EUR</currency>
\t\t</Item>
\t</Items>
\t<ValueSum>88.40</ValueSum>
\t<Currency>{'EUR'}</Currency>
\t<CashRegisterID />
</Receipt>
"""

INVOICE_XML = """<?xml version='1.0' encoding='utf-8'?>
<Invoice>
\t<InvoiceID>INV-2025-02-30;10:00:00-7</InvoiceID>
\t<InvoiceDate>2025-02-30;10:00:00</InvoiceDate>
\t<VendorName>Obuwie A &amp; B</VendorName>
\t<VendorVAT>444-555-6666</VendorVAT>
\t<VendorEORI>EORI1</VendorEORI>
\t<VendorREGON>REGON1</VendorREGON>
\t<VendorAddress>ul. Próbna 2 Gród Polska</VendorAddress>
\t<Buyer />
\t<Items />
\t<ValueSumNet>0.0</ValueSumNet>
\t<ValueSumGross>0.0</ValueSumGross>
\t<AdditionalNotes>line one &lt;b&gt;
line two</AdditionalNotes>
\t<Currency>{'EUR', 'USD'}</Currency>
</Invoice>
"""

INVOICE_EDIFACT = "\n".join([
    "UNH+INV-2025-03-04;17?41?47-1+INVOIC:D:96A:UN:1.1'",
    "BGM+380+INV-2025-03-04;17?41?47-1+9'",
    "DTM+137:2025-03-04;17?41?47:102'",
    "NAD+SU+444-555-6666::VAT++Obuwie A & B+ul. Próbna 2 Gród Polska+++++EORI1:REGON1'",
    "NAD+BY+9990001112::VAT++Kupiec ?Test? S.A.+ul. Długa 3/4, 00-001 Miasto, Polska+++++PL123:456'",
    "CUX+2:{?EUR?}:9'",
    "LIN+1++0700445363066:SRV'",
    "IMD+F++Aero Walker;Quellt;37'",
    "QTY+47:3:Szt.'",
    "PRI+AAA:200.96'",
    "MOA+203:602.88'",
    "PRI+AAB:260.99'",
    "MOA+124:782.97'",
    "TAX+7+23%:VAT'",
    "MOA+77:602.88'",
    "MOA+79:782.97'",
    "FTX+AAI+++Note spanning",
    "two lines ending in ?'",
    "UNT+18+INV-2025-03-04;17?41?47-1'",
])


def landing_rows(spark, files):
    rows = [
        (i + 1, "SHOP-T", f"landing/SHOP-T/{name}", name, datetime(2025, 3, 4, 18, 0, i), len(body), body)
        for i, (name, body) in enumerate(files)
    ]
    return spark.createDataFrame(rows, LANDING_DDL)


def enc(text):
    return bytearray(text.encode("utf-8"))


@pytest.fixture(scope="module")
def parsed(spark):
    files = [
        ("receipt_2025_03_04__17_41_07.json", enc(RECEIPT_JSON)),
        ("receipt_2025_03_04__17_41_07.XML", enc(RECEIPT_XML)),
        ("invoice_2025_03_04__17:41:47.xml", enc(INVOICE_XML)),
        ("invoice_2025_03_04__17:41:47.edifact", enc(INVOICE_EDIFACT)),
        ("invoice_final.json", enc("{}")),
        ("receipt_2025_03_04__17_41_08.json", enc(RECEIPT_JSON[:200])),
        ("receipt_2025_03_04__17_41_09.json", enc(RECEIPT_JSON.replace("GR-2025-03-04;17:41:07-1", "  "))),
        ("scan 1.png", bytearray(b"\x89PNG\r\n\x1a\n\xff\xfe")),
        ("invoice_2025_03_04__17_41_10.edi", enc(INVOICE_EDIFACT.rsplit("\n", 1)[0])),
        ("receipt_2025_03_04__17_41_11.xml", bytearray(b"<Receipt>\xff\xfe</Receipt>")),
    ]
    return D.parse_landing_files(landing_rows(spark, files)).collect()


def by_file(rows, file_id):
    return next(r for r in rows if r["file_id"] == file_id)


def test_reject_reasons(parsed):
    reasons = {r["file_id"]: r["reject_reason"] for r in parsed}
    assert reasons == {
        1: None, 2: None, 3: None, 4: None,
        5: "unsupported_combination", 6: "corrupt", 7: "no_id", 8: "unknown_type", 9: "corrupt", 10: "corrupt",
    }


def test_json_receipt_keeps_text_and_reads_numbers(spark):
    df = landing_rows(spark, [("receipt_2025_03_04__17_41_07.json", enc(RECEIPT_JSON))])
    r = D.read_receipts(df, "json").collect()[0]
    assert r["receipt_barcode"] == "01234567"
    assert r["vendor_name"] == "Buty Żółw sp. z o.o."
    assert [i["item_barcode"] for i in r["items"]] == ["0012345678905", "0055500011127", "0098765432109"]
    assert [i["item_quantity"] for i in r["items"]] == [2, 1, 5]
    assert r["items"][2]["price_ind"] == Decimal("12.25")
    assert r["items"][0]["item_vat"] == Decimal("0.2300")
    assert r["value_sum"] == Decimal("375.15")
    assert r["currency"] == "{'EUR'}"


def test_xml_receipt_single_item_bad_quantity_and_empty_element(parsed):
    r = by_file(parsed, 2)["receipt"]
    assert len(r["items"]) == 1
    assert r["items"][0]["item_quantity"] == "2 szt"
    assert r["cash_reg_id"] is None


def test_xml_invoice_entities_empty_buyer_and_items(spark, parsed):
    i = by_file(parsed, 3)["invoice"]
    assert i["vendor_name"] == "Obuwie A & B"
    assert i["buyer"] is None
    assert i["items"] == []
    assert i["addit_notes"] == "line one <b>\nline two"


def test_edifact_invoice_fields(parsed):
    i = by_file(parsed, 4)["invoice"]
    assert i["invoice_id"] == "INV-2025-03-04;17:41:47-1"
    assert i["invoice_date"] == "2025-03-04;17:41:47"
    assert i["vendor_vat"] == "444-555-6666"
    assert i["vendor_eori"] == "EORI1" and i["vendor_regon"] == "REGON1"
    assert i["buyer"]["buyer_name"] == "Kupiec ?Test? S.A."
    assert i["buyer"]["buyer_regon"] == "456"
    line = i["items"][0]
    assert line["item_barcode"] == "0700445363066"
    assert line["item_quantity"] == "3" and line["item_meta_quantity"] == "Szt."
    assert line["value_gross"] == "782.97"
    assert line["currency"] == "EUR"
    assert i["addit_notes"] == "Note spanning\ntwo lines ending in ?"
    assert i["value_sum_gross"] == "782.97"


def test_impossible_date_keeps_document(spark):
    df = landing_rows(spark, [("invoice_2025_03_04__17:41:47.xml", enc(INVOICE_XML))])
    docs = W.invoice_documents(D.parse_landing_files(df)).collect()
    assert len(docs) == 1 and docs[0]["doc_ts"] is None


def test_xml_copy_wins_and_ids_from_two_vendors_stay_apart(spark):
    other_vendor = RECEIPT_JSON.replace("111-222-3333", "999-888-7777")
    df = landing_rows(spark, [
        ("receipt_2025_03_04__17_41_07.json", enc(RECEIPT_JSON)),
        ("receipt_2025_03_04__17_41_07.xml", enc(RECEIPT_XML)),
        ("receipt_2025_03_04__17_41_07_b.json", enc(other_vendor)),
    ])
    wh = W.Warehouse(df)
    chosen = {r["vendor_vat"]: r for r in W.dedupe_documents(wh.chosen).collect()}
    assert chosen["111-222-3333"]["chosen_file_id"] == 2
    assert chosen["111-222-3333"]["copies"] == 2
    assert chosen["999-888-7777"]["copies"] == 1


def _landing_from_exports(spark, tables_dir):
    files = jobs.export_documents(spark, tables_dir)
    return files.select(
        F.col("basket_id").alias("file_id"), F.lit("SHOP").alias("shop_code"), F.col("file_name").alias("path"),
        "file_name", F.lit(datetime(2025, 12, 31)).cast("timestamp_ntz").alias("modified_at"),
        F.length("content").cast("bigint").alias("length"), F.encode("content", "UTF-8").alias("content"),
    ).withColumn("file_id", F.col("file_id") * 10 + F.length("file_name") % 10)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_receipts_read_back_equal_assembled(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    landing = _landing_from_exports(spark, tables_dir)
    parsed = D.parse_landing_files(landing)
    assert parsed.where(F.col("reject_reason").isNotNull()).count() == 0
    back = D.typed_receipts(parsed)
    assembled = jobs.assemble_receipts(spark, tables_dir)

    def key(r):
        return (r["receipt_id"], r["vendor_vat"], r["value_sum"], tuple(
            (i["item_barcode"], i["item_quantity"], i["price_ind"], i["total_value"], i["item_name_brand_size"])
            for i in r["items"]))

    by_format = {}
    for r in back.collect():
        by_format.setdefault(r["format"], Counter())[key(r)] += 1
    want = Counter(key(r) for r in assembled.collect())
    assert by_format["json"] == want
    assert by_format["xml"] == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_invoices_read_back_equal_assembled(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    landing = _landing_from_exports(spark, tables_dir)
    back = D.typed_invoices(D.parse_landing_files(landing))
    assembled = jobs.assemble_invoices(spark, tables_dir)

    def key(r):
        return (r["invoice_id"], r["value_sum_net"], r["value_sum_gross"], len(r["items"]), tuple(
            (i["item_barcode"], i["item_quantity"], i["price_ind_net"], i["value_net"], i["value_gross"])
            for i in r["items"]))

    want = Counter(key(r) for r in assembled.collect())
    for fmt in ("xml", "edifact"):
        got = Counter(key(r) for r in back.where(F.col("format") == fmt).collect())
        assert got == want, fmt


def test_edifact_text_is_exact(spark):
    baskets = spark.createDataFrame(
        [(7, "SHOP-T", datetime(2025, 3, 4, 17, 41, 47), "invoice", "transfer", None, None,
          ("Kupiec 'A' + B: C", "9990001112", "PL123", "456", "ul. Długa 3/4\n00-001 Miasto", "Polska"),
          "Uwagi: 'x' + y")],
        "basket_id bigint, shop_code string, sold_at timestamp_ntz, doc_kind string, payment_method string, "
        "receipt_barcode string, cash_reg_id string, buyer struct<buyer_name:string,buyer_vat:string,"
        "buyer_eori:string,buyer_regon:string,address:string,country:string>, addit_notes string",
    )
    lines = spark.createDataFrame(
        [(7, 1, "Aero Walker", 37, "Quellt", "0700445363066", 3, Decimal("260.99"), "EUR")],
        "basket_id bigint, line_no int, item_name string, item_size int, item_brand string, item_barcode string, "
        "quantity int, price_ind decimal(10,2), currency string",
    )
    shops = spark.createDataFrame(
        [("SHOP-T", "Obuwie A+B", "444-555-6666", "EORI1", "REGON1", "ul. Próbna", "2", "Gród", "00-000", "Polska")],
        "shop_code string, vendor_name string, vendor_vat string, vendor_eori string, vendor_regon string, "
        "street string, num_of_addr string, city string, postal_code string, country string",
    )
    content = exports.export_invoices_edifact(baskets, lines, shops).collect()[0]["content"]
    assert content == "\n".join([
        "UNH+INV-2025-03-04;17?41?47-1+INVOIC:D:96A:UN:1.1'",
        "BGM+380+INV-2025-03-04;17?41?47-1+9'",
        "DTM+137:2025-03-04;17?41?47:102'",
        "NAD+SU+444-555-6666::VAT++Obuwie A?B+ul. Próbna 2 Gród Polska+++++EORI1:REGON1'",
        "NAD+BY+9990001112::VAT++Kupiec ?A? ? B? C+ul. Długa 3/4, 00-001 Miasto, Polska+++++PL123:456'",
        "CUX+2:{?EUR?}:9'",
        "LIN+1++0700445363066:SRV'",
        "IMD+F++Aero Walker;Quellt;37'",
        "QTY+47:3:Szt.'",
        "PRI+AAA:200.96'",
        "MOA+203:602.88'",
        "PRI+AAB:260.99'",
        "MOA+39:782.97'",
        "TAX+7+23%:VAT'",
        "MOA+77:602.88'",
        "MOA+79:782.97'",
        "FTX+AAI+++Uwagi? ?x? ? y'",
        "UNT+18+INV-2025-03-04;17?41?47-1'",
    ])


def test_xml_tags_match_case_exactly(spark):
    wrong_id = RECEIPT_XML.replace("<ReceiptID>", "<RECEIPTID>").replace("</ReceiptID>", "</RECEIPTID>")
    wrong_items = RECEIPT_XML.replace("<Items>", "<items>").replace("</Items>", "</items>")
    rows = D.parse_landing_files(landing_rows(spark, [
        ("receipt_2025_03_04__17_41_07.xml", enc(wrong_id)),
        ("receipt_2025_03_04__17_41_08.xml", enc(wrong_items)),
    ])).collect()
    assert by_file(rows, 1)["reject_reason"] == "no_id"
    assert by_file(rows, 2)["receipt"]["items"] == []


@pytest.mark.parametrize("change", [
    lambda t: t + " junk", lambda t: t + t, lambda t: t + ", {}", lambda t: t.replace('"', "'")])
def test_json_file_that_is_not_one_object_is_rejected(spark, change):
    rows = landing_rows(spark, [("receipt_2025_03_04__17_41_52.json", enc(change(RECEIPT_JSON)))])
    assert D.parse_landing_files(rows).first()["reject_reason"] == "corrupt"


@pytest.mark.parametrize("change, reason", [
    (lambda x: x + "left over", "corrupt"),
    (lambda x: x + "<", "corrupt"),
    (lambda x: x + "<Receipt><ReceiptID>GR-2</ReceiptID></Receipt>", "corrupt"),
    (lambda x: x + "\n<!-- printed twice --><?till done?>\n", None),
    (lambda x: x.replace("<Receipt>", "<!DOCTYPE Receipt>\n<Receipt>"), None),
    (lambda x: "<Receipt/>", "no_id"),
    (lambda x: "<Receipt/>left over", "corrupt"),
])
def test_xml_file_is_one_root_element(spark, change, reason):
    rows = landing_rows(spark, [("receipt_2025_03_04__17_41_07.xml", enc(change(RECEIPT_XML)))])
    assert D.parse_landing_files(rows).first()["reject_reason"] == reason


def test_document_times_do_not_depend_on_the_session_zone(spark):
    """Half past two does not exist in Warsaw on the night the clocks go forward."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        row = spark.createDataFrame([("2025-03-30;02:30:00", "receipt_2025_03_30__02_30_00.xml")], "t string, name string") \
            .select(C.parse_document_time("t").cast("string"), name_time("name").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2025-03-30 02:30:00", "2025-03-30 02:30:00")
