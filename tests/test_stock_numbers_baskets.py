"""Stock transfers, number gaps and product pairs against plain loops, on rows made up for these tests."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from retail_warehouse.operators.baskets import items_bought_together
from retail_warehouse.operators.numbering import missing_document_numbers
from retail_warehouse.operators.transfers import plan_stock_transfers

STOCK = "product_id string, shop_code string, product_quantity int"


def _transfers(stock, threshold=4):
    out = Counter()
    for product in {p for p, _, q in stock}:
        over = [(q - threshold, s) for p, s, q in stock if p == product and q is not None]
        givers = [[n, s] for n, s in sorted(over, key=lambda x: (-x[0], x[1])) if n > 0]
        for lack, taker in sorted((x for x in over if x[0] < 0), key=lambda x: (x[0], x[1])):
            lack = -lack
            while lack and givers:
                units = min(lack, givers[0][0])
                out[product, givers[0][1], taker] += units
                lack -= units
                givers[0][0] -= units
                if not givers[0][0]:
                    givers.pop(0)
    return out


def test_transfers_of_the_worked_example(spark):
    df = spark.createDataFrame([("1", "A", 10), ("1", "B", 6), ("1", "C", 1), ("1", "D", -3), ("1", "E", None)], STOCK)
    assert {tuple(r) for r in plan_stock_transfers(df).collect()} == {("1", "A", "D", 6), ("1", "B", "D", 1), ("1", "B", "C", 1)}


def test_transfers_equal_a_loop(spark):
    rng = random.Random(5)
    stock = [(f"p{p}", f"s{s:02}", rng.choice([None, *range(-3, 14)])) for p in range(60) for s in range(rng.randint(1, 12))]
    df = spark.createDataFrame(stock, STOCK)
    got = plan_stock_transfers(df.union(df.limit(20)).repartition(6)).collect()  # some rows are repeated
    assert Counter({tuple(r)[:3]: r["units"] for r in got}) == _transfers(stock) and len(got) == len(_transfers(stock))
    assert plan_stock_transfers(df.limit(0)).count() == 0


@pytest.mark.parametrize("span", [7, 100_000])
def test_number_gaps_equal_a_loop(spark, span):
    rng, start = random.Random(3), datetime(2025, 1, 1)
    docs = [(t, v, v and f"name {v}", f"X-{rng.choice(['', '00'])}{rng.randrange(120)}", rng.choice([None, start + timedelta(hours=rng.randrange(999))]))
            for t in ("receipt", "invoice") for v in ("1", "2", None) for _ in range(40)]
    docs += [("receipt", "1", "name 1", i, start) for i in ("no number", "X-5\n", "X-1234567890123456789", "X-９", None, "X-999999999999999999")]
    df = spark.createDataFrame(docs, "doc_type string, vendor_vat string, vendor_name string, doc_id string, doc_ts timestamp_ntz")
    times = defaultdict(lambda: defaultdict(list))
    for t, v, _, i, ts in docs:
        tail = (i or "").rsplit("-", 1)[-1]
        if v and i and "-" in i and tail.isascii() and tail.isdigit() and len(tail) <= 18:
            times[t, v][int(tail)] += [ts] if ts else []
    want = Counter()
    for (t, _), found in times.items():
        for a, b in zip(sorted(found), sorted(found)[1:]):
            if b > a + 1:
                want[t, a + 1, b - 1, b - a - 1, max(found[a], default=None), min(found[b], default=None)] += 1
    got = Counter((r[0], *r[2:]) for r in missing_document_numbers(df, span).collect())
    assert got == want and missing_document_numbers(df.limit(0)).count() == 0


@pytest.mark.parametrize("share", [3, 500])
def test_pairs_equal_a_loop(spark, share):
    rng = random.Random(8)
    lines = [(b, f"i{rng.randrange(12):02}") for b in range(40) for _ in range(rng.randint(1, 6))]
    lines += [(99, f"i{i:02}") for i in range(40)] + [(None, "i01"), (98, None), (97, "Z"), (97, "a"), (97, "é")]
    baskets = defaultdict(set)
    for b, i in lines:
        if b is not None and i is not None:
            baskets[b].add(i)
    alone = Counter(i for items in baskets.values() for i in items)
    pairs = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    df = spark.createDataFrame(lines, "basket_id long, item_barcode string")
    got = {(r["item_a"], r["item_b"]): r for r in items_bought_together(df, share).collect()}
    assert {k: r["baskets"] for k, r in got.items()} == pairs
    for (a, b), r in got.items():
        n = pairs[a, b]
        assert (r["support"], r["confidence_ab"], r["confidence_ba"], r["lift"]) == pytest.approx(
            (n / len(baskets), n / alone[a], n / alone[b], n * len(baskets) / alone[a] / alone[b]))
    assert items_bought_together(df.limit(0)).count() == 0
