"""Stored warehouse: hourly runs, corrections and streamed folders, each stopped and repeated.

Shops, documents and answers below are made up for these tests.
"""

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retail_warehouse.operators import warehouse as W
from retail_warehouse.plans import load as LD
from retail_warehouse.session import new_run_dir
from test_documents import INVOICE_EDIFACT, enc, landing_rows

FACTS = ("fact_receipt", "fact_receipt_item", "fact_invoice", "fact_invoice_item")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landing(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/landing_files.parquet").repartition(8)


@pytest.fixture(scope="module")
def documents(spark, landing):
    path = new_run_dir(spark, "documents")
    W.documents(W.Warehouse(landing).parsed).write.parquet(path)
    return spark.read.parquet(path)


def _stops(store, monkeypatch):
    """The next commit writes its tables but stops before the version that names them."""
    def stop(version):
        raise KeyboardInterrupt
    monkeypatch.setattr(store, "_version_path", stop)


def test_a_value_goes_when_its_document_gets_a_better_copy(spark):
    xml = f"""<Invoice><InvoiceID>INV-2025-03-04;17:41:47-1</InvoiceID><InvoiceDate>2025-03-04;17:41:47</InvoiceDate>
    <VendorName>Obuwie A &amp; B</VendorName><VendorVAT>444-555-6666</VendorVAT><VendorEORI /><VendorREGON />
    <VendorAddress>ul. Próbna 2 Gród Polska</VendorAddress><Buyer /><Items /><ValueSumNet>0</ValueSumNet></Invoice>"""
    df = landing_rows(spark, [("invoice_2025_03_04__17_41_47.edi", enc(INVOICE_EDIFACT)), ("invoice_2025_03_04__17_41_47.xml", enc(xml))])
    early, late = (LD.dimension_snapshot(W.Warehouse(df.where(F.col("file_id") == i))) for i in (1, 2))
    assert LD.dimensions_from_snapshot(early)["dim_vendor"].first()["vendor_eori"] == "EORI1"
    merged, at_once = LD.dimensions_from_snapshot(LD.merge_snapshots(early, late)), W.Warehouse(df).tables()
    for name in ("dim_item", "dim_vendor", "dim_buyer"):
        assert rows(merged[name]) == rows(at_once[name]), name
    assert merged["dim_vendor"].first()["vendor_eori"] is None
