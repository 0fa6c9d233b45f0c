"""Stock, pricing and numbering on small rows built here, against brute force.

Shop codes, barcodes and quantities are made up for these tests.
"""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from retail_warehouse.operators import billing, clients, stock

STOCK_DDL = "product_id string, shoe_id string, shoe_size int, product_quantity int, shop_code string"
BASKET_DDL = "basket_id bigint, shop_code string, sold_at timestamp_ntz, doc_kind string"
LINE_DDL = (
    "basket_id bigint, line_no int, item_name string, item_size int, item_brand string, item_barcode string, "
    "quantity int, price_ind decimal(10,2), currency string"
)


def test_restock_examples(spark):
    rows = [(f"P{i}", "S", 40, q, "SHOP-A") for i, q in enumerate([4, 3, 0, -20, None])]
    out = stock.restock(spark.createDataFrame(rows, STOCK_DDL)).orderBy("product_id").collect()
    assert [r["product_quantity"] for r in out] == [4, 18, 15, -5, None]


def test_invoice_net_rounds_half_up_after_exact_product(spark):
    baskets = spark.createDataFrame([(1, "SHOP-A", datetime(2025, 1, 1, 10), "invoice")], BASKET_DDL)
    lines = spark.createDataFrame([
        (1, 1, "A", 40, "B", "0000000000001", 3, Decimal("260.99"), "EUR"),
        (1, 2, "A", 41, "B", "0000000000002", 1, Decimal("900.50"), "EUR"),
        (1, 2, "A", 41, "B", "0000000000002", 1, Decimal("900.50"), "EUR"),
    ], LINE_DDL)
    out = {r["line_no"]: r for r in billing.price_invoice_lines(baskets, lines).collect()}
    assert len(out) == 2
    assert out[1]["price_ind_net"] == Decimal("200.96")
    assert out[1]["value_net"] == Decimal("602.88")
    assert out[1]["value_gross"] == Decimal("782.97")
    assert out[2]["price_ind_net"] == Decimal("693.39")


def test_net_price_matches_decimal_rule_for_all_cent_ties(spark):
    prices = [Decimal(c) / 100 for c in range(1, 200001, 37)] + [Decimal("900.50"), Decimal("0.50")]
    df = spark.createDataFrame([(p,) for p in prices], "p decimal(18,2)")
    got = [r[0] for r in df.select(billing.net_from_gross(df["p"])).collect()]
    want = [(p * Decimal("0.77")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for p in prices]
    assert got == want


def _random_sales(seed=7):
    rnd = random.Random(seed)
    shops = ["SHOP-A", "SHOP-B"]
    products = [f"{i:013d}" for i in range(6)]
    stock_rows = [(p, "S", 40, rnd.choice([None, -3, 0, 2, 5, 9]), s) for s in shops for p in products]
    baskets, lines = [], []
    start = datetime(2025, 3, 1, 8)
    for b in range(40):
        shop = rnd.choice(shops)
        sold_at = start + timedelta(minutes=rnd.randrange(0, 60 * 30))
        baskets.append((b, shop, sold_at, rnd.choice(["receipt", "invoice"])))
        for n, p in enumerate(rnd.sample(products, rnd.randrange(0, 4)), start=1):
            row = (b, n, "Model", 40, "Brand", p, rnd.randrange(1, 6), Decimal("10.00"), "EUR")
            lines.append(row)
            if rnd.random() < 0.2:
                lines.append(row)
    return stock_rows, baskets, lines


def test_replay_stock_history_matches_hour_by_hour_loop(spark):
    stock_rows, baskets, lines = _random_sales()
    s = spark.createDataFrame(stock_rows, STOCK_DDL)
    b = spark.createDataFrame(baskets, BASKET_DDL)
    ln = spark.createDataFrame(lines, LINE_DDL)
    got = {(r["shop_code"], r["product_id"]): (r["final_quantity"], r["restocks"], r["min_quantity"])
           for r in stock.replay_stock_history(s, b, ln).collect()}

    shop_of = {bid: shop for bid, shop, _, _ in baskets}
    hour_of = {bid: t.replace(minute=0, second=0, microsecond=0) for bid, _, t, _ in baskets}
    sold = defaultdict(int)
    for bid, _, _, _, _, barcode, qty, _, _ in set(lines):
        sold[(hour_of[bid], shop_of[bid], barcode)] += qty
    hours = sorted(set(hour_of.values()))
    for shop, product in {(r[4], r[0]) for r in stock_rows}:
        q = next(r[3] for r in stock_rows if r[4] == shop and r[0] == product)
        if q is None:
            assert got[(shop, product)] == (None, 0, None)
            continue
        restocks, low = 0, q if not hours else None
        for h in hours:
            q -= sold[(h, shop, product)]
            low = q if low is None else min(low, q)
            if q < 4:
                q += 15
                restocks += 1
        assert got[(shop, product)] == (q, restocks, low)


def test_number_documents_counts_per_shop_and_kind_in_time_order(spark):
    _, baskets, _ = _random_sales()
    got = {r["basket_id"]: r["doc_no"] for r in billing.number_documents(spark.createDataFrame(baskets, BASKET_DDL)).collect()}
    groups = defaultdict(list)
    for bid, shop, t, kind in baskets:
        groups[(shop, kind)].append((t, bid))
    for members in groups.values():
        for pos, (_, bid) in enumerate(sorted(members), start=1):
            assert got[bid] == pos


def test_link_buyer_identities_equals_union_find(spark):
    # Made-up buyer records: shared tax ids and names written with other spacing link them.
    rows = [
        (1, "Alfa  S.A.", "111", None, None),
        (2, "alfa s.a.", None, "PL1", None),
        (3, "Beta", "222", "PL1", None),
        (4, "Gamma", None, None, "R9"),
        (5, "Delta", "333", None, "R9"),
        (6, None, None, None, None),
        (7, "Epsilon", "444", None, None),
    ]
    df = spark.createDataFrame(rows, "buyer_id bigint, buyer_name string, buyer_vat string, buyer_eori string, buyer_regon string")
    got = {r["buyer_id"]: (r["group_id"], r["group_size"]) for r in clients.link_buyer_identities(spark, df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1), 7: (7, 1)}


def test_a_long_chain_of_buyer_records_is_one_company(spark):
    # Made-up records: each shares one tax id with the next.
    rows = [(i, None, f"v{i // 2}", f"e{(i + 1) // 2}", None) for i in range(400)]
    df = spark.createDataFrame(rows, "buyer_id bigint, buyer_name string, buyer_vat string, buyer_eori string, buyer_regon string")
    got = clients.link_buyer_identities(spark, df).collect()
    assert len(got) == 400 and {(r["group_id"], r["group_size"]) for r in got} == {(0, 400)}


def test_sample_products_is_repeatable_and_capped(spark):
    stock_rows, _, _ = _random_sales()
    catalog = spark.createDataFrame([("S", "B", "M", "C", Decimal("1.00"), "EUR")],
                                    "shoe_id string, shoe_brand string, shoe_model_name string, "
                                    "shoe_category string, shoe_price decimal(10,2), currency string")
    sellable = stock.sellable_stock(spark.createDataFrame(stock_rows, STOCK_DDL), catalog)
    a = sorted(tuple(r) for r in stock.sample_products(sellable, n=2).collect())
    b = sorted(tuple(r) for r in stock.sample_products(sellable, n=2).collect())
    assert a == b
    per_shop = defaultdict(list)
    for shop, product, pick in a:
        per_shop[shop].append(pick)
    assert all(sorted(p) == list(range(1, len(p) + 1)) and len(p) <= 2 for p in per_shop.values())
