"""Edge cases of vendors, cutoffs and file names on rows built here.

Vendor names, tax ids and file names are made up for these tests.
"""
from decimal import Decimal

from retail_warehouse.operators import warehouse as W
from test_documents import INVOICE_EDIFACT, RECEIPT_JSON, enc, landing_rows


def test_vendor_moves_and_gains_tax_ids_from_a_later_invoice(spark):
    older = RECEIPT_JSON.replace("ul. Testowa 1 Miasto Polska", "ul. Stara 9 Miasto Polska").replace(
        "2025-03-04;17:41:07", "2025-01-02;08:00:00")
    assert older.count("2025-01-02;08:00:00") == 2  # its id and its date
    invoice = INVOICE_EDIFACT.replace("444-555-6666", "111-222-3333").replace(
        "Obuwie A & B", "Buty Żółw sp. z o.o.").replace("ul. Próbna 2 Gród Polska", "ul. Testowa 1 Miasto Polska")
    df = landing_rows(spark, [
        ("receipt_2025_01_02__08_00_00.json", enc(older)),
        ("receipt_2025_06_23__12_20_07.json", enc(RECEIPT_JSON)),
        ("invoice_2025_06_23__12_20_47.edi", enc(invoice)),
    ])
    vendors = W.Warehouse(df).table("dim_vendor").collect()
    assert len(vendors) == 1
    v = vendors[0]
    assert v["vendor_address"] == "ul. Testowa 1 Miasto Polska"
    assert (v["vendor_eori"], v["vendor_regon"]) == ("EORI1", "REGON1")


def test_total_and_vat_checks_flag_wrong_arithmetic(spark):
    from retail_warehouse.operators import reports

    wrong = INVOICE_EDIFACT.replace("MOA+77:602.88", "MOA+77:600.00").replace("PRI+AAA:200.96", "PRI+AAA:200.97")
    wh = W.Warehouse(landing_rows(spark, [("invoice_2025_06_23__12_20_47.edi", enc(wrong))]))
    mism = [(r["check"], r["header"], r["lines"]) for r in reports.document_total_mismatches(wh.receipts, wh.invoices).collect()]
    assert mism == [("net", Decimal("600.00"), Decimal("602.88"))]
    vat = {(r["rule"], r["expected"], r["found"]) for r in reports.invoice_vat_check(wh.table("fact_invoice_item")).collect()}
    assert vat == {("net_unit", Decimal("200.96"), Decimal("200.97")),
                   ("net_value", Decimal("602.91"), Decimal("602.88"))}


def test_copy_conflicts_and_segment_counts(spark):
    from retail_warehouse.operators import quality
    from retail_warehouse.sources import documents as D

    from test_documents import RECEIPT_XML

    moved = RECEIPT_JSON.replace("ul. Testowa 1 Miasto Polska", "ul. Inna 5 Miasto Polska")
    bad_count = INVOICE_EDIFACT.replace("UNT+18+", "UNT+17+")
    landing = landing_rows(spark, [
        ("receipt_2025_06_23__12_20_07.json", enc(moved)),
        ("receipt_2025_06_23__12_20_07.xml", enc(RECEIPT_XML)),
        ("invoice_2025_06_23__12_20_47.edi", enc(bad_count)),
    ])
    conflicts = {(r["file_id"], r["field"]) for r in
                 quality.format_copy_conflicts(W.documents(D.parse_landing_files(landing))).collect()}
    assert (1, "vendor_address") in conflicts and (1, "lines") in conflicts and (1, "totals") in conflicts
    assert all(fid == 1 for fid, _ in conflicts)
    counts = [tuple(r) for r in quality.edifact_segment_count_check(D.parse_landing_with_text(landing)).collect()]
    assert counts == [(3, 17, 18, True)]
