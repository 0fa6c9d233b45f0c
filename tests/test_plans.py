"""Physical plans: no cross products, no Python in the JVM pipelines, and
scans that read only the columns a job needs."""

import pytest

from retail_warehouse import jobs

NO_PYTHON = [
    "route_landing_files", "read_receipts_json", "read_invoices_edifact", "dedupe_documents", "dim_vendor",
    "fact_invoice_item", "collect_rejects", "number_documents", "export_invoices_edifact", "replay_stock_history",
    "sample_products", "files_since", "format_copy_conflicts", "vendor_address_history", "revenue_trend_per_shop",
]
NAMES_ONLY = ["route_landing_files", "files_since", "late_file_report", "landing_summary", "hourly_file_arrivals"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NO_PYTHON)
def test_jvm_only_and_no_cross_product(spark, tables_dir, name):
    plan = executed(getattr(jobs, name)(spark, tables_dir))
    assert not any(n in plan for n in PYTHON_NODES), name
    assert not any(n in plan for n in CROSS_NODES), name


@pytest.mark.parametrize("name", NAMES_ONLY)
def test_name_reports_never_read_file_contents(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and all("content" not in line for line in scans), scans


@pytest.mark.parametrize("name", ["dedupe_documents", "dim_vendor", "dim_item", "union_document_types"])
def test_documents_of_both_types_are_parsed_in_one_branch(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    assert executed(df).count("FileScan") == 1


@pytest.mark.parametrize("name", ["fact_receipt", "fact_invoice_item", "dim_buyer"])
def test_tables_of_one_type_filter_names_before_parsing(spark, tables_dir, name):
    plan = executed(getattr(jobs, name)(spark, tables_dir))
    below_exchange = plan[plan.rindex("Exchange"):]
    assert "Filter" in below_exchange and "StartsWith" in below_exchange
