"""Approximate reports stay within their stated error bounds (brute force)."""

import math
from collections import defaultdict

from retail_warehouse import jobs
from retail_warehouse.operators import sales


def test_quantiles_are_basket_values_of_allowed_rank(spark, tables_dir):
    b, lines, _ = jobs._baskets(spark, tables_dir)
    values = defaultdict(list)
    for r in sales.basket_values(b, lines).collect():
        values[r["shop_code"]].append(r["value"])
    for r in jobs.approx_basket_value_quantiles(spark, tables_dir).collect():
        vals = sorted(values[r["shop_code"]])
        n = len(vals)
        assert r["baskets"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r["shop_code"], q, got)
            assert any(abs(k / n - q) <= 0.01 for k in ranks) or got == vals[math.ceil(q * n) - 1]


def test_item_frequency_bounds(spark, tables_dir):
    lines = jobs.table(spark, tables_dir, "basket_lines").distinct().collect()
    units = defaultdict(int)
    for r in lines:
        units[r["item_barcode"]] += r["quantity"]
    n = sum(units.values())
    got = {r["item_barcode"]: r["units_estimate"] for r in jobs.approx_item_frequency(spark, tables_dir).collect()}
    for code, u in units.items():
        if u >= 0.001 * n:
            assert code in got
        if u < 0.0005 * n:
            assert code not in got
    assert all(abs(got[c] - units[c]) <= 0.0005 * n for c in got)


def test_distinct_buyers_within_five_percent(spark, tables_dir):
    facts = jobs.fact_invoice(spark, tables_dir).where("vendor_id IS NOT NULL AND buyer_id IS NOT NULL "
                                                       "AND invoice_date IS NOT NULL").collect()
    exact = defaultdict(set)
    for r in facts:
        exact[(r["vendor_id"], r["invoice_date"].replace(day=1))].add(r["buyer_id"])
    got = {(r["vendor_id"], r["month"]): r["buyers_estimate"] for r in jobs.approx_distinct_buyers(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_item_frequency_summaries_are_bounded_and_keep_their_bounds(spark):
    # Far more barcodes than a summary holds, one of them with a third of all units, and repeated lines.
    rows = [(i, 1, f"rare{i % 3000}", 1) for i in range(6000)]
    rows += [(10_000 + i, 1, "hot", 3) for i in range(1000)] + [(20_000 + i, 1, f"warm{i % 5}", 2) for i in range(500)]
    rows += [(1, 1, None, 7), (2, 9, "rare2", None)]
    lines = spark.createDataFrame(rows + rows[:300], "basket_id long, line_no int, item_barcode string, quantity int")
    units = defaultdict(int)
    for _, _, code, n in rows:
        units[code] += n or 0
    total, support, error = sum(units.values()), 0.015, 0.01
    got = {r[0]: r[1] for r in sales.approx_item_frequency(lines, support, error).collect()}
    assert set(got) == {"hot", *(f"warm{i}" for i in range(5))}
    assert all(units[c] - error / 2 * total <= n <= units[c] for c, n in got.items())
    assert sales.approx_item_frequency(lines.where("false"), support, error).count() == 0
