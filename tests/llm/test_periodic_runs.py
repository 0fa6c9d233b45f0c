"""Runs of repeated passages against a plain search, on small texts made up for these tests."""

import random
from hashlib import sha256

import numpy as np
import pytest

from retail_warehouse.llm.periodic_runs import Grammar, find_runs, periodic_runs, run_report


def _plain_search(words, least, repeats):
    best = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(least, repeats * period):
                best.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in best.items()), key=lambda r: (r[0], r[2]))


def _text(rng):
    words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 90))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = 1 + (len(words) - start) // rng.randint(2, 7)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("least, repeats", [(24, 3), (1, 2), (5, 3), (10, 2)])
def test_runs_equal_plain_search(least, repeats):
    rng = random.Random(least)
    for _ in range(60):
        texts = [_text(rng) for _ in range(rng.randint(0, 5))]
        got = find_runs([np.array(t, np.int64) for t in texts], least, repeats)
        assert [[tuple(r) for r in g.tolist()] for g in got] == [_plain_search(t, least, repeats) for t in texts]


def test_grammar_measures_common_extensions():
    rng = np.random.default_rng(1)
    inner = np.concatenate([np.tile(rng.integers(0, 3, 7), 20), rng.integers(0, 2, 200), np.zeros(50, np.int64)])
    s = np.concatenate([[90], inner, [91]])
    grammar = Grammar(s)
    x, y = rng.integers(1, len(s), (2, 500))
    x, y = np.minimum(x, y)[x != y], np.maximum(x, y)[x != y]

    def reads(a, b, step):
        n = 0
        while s[a] == s[b]:
            a, b, n = a + step, b + step, n + 1
        return n

    assert grammar.alike(x, y).tolist() == [reads(a, b, 1) for a, b in zip(x, y)]
    assert grammar.alike(x, y, back=True).tolist() == [reads(a - 1, b - 1, -1) for a, b in zip(x, y)]


def test_report_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, "x " + "a b c\n" * 10 + "end"), (2, None), (2, " \t"), (None, "A a " * 12), (4, "a b " * 11), (5, long + " z" * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS id", "3 AS n_runs")
    digest = lambda t: sha256(t.encode()).hexdigest()
    got = {(r["doc_id"], r["collapsed_sha256"]): tuple(r)[1:7] for r in run_report(docs).collect()}
    assert got == {
        (1, digest("x a b c end")): (1, 1, 30, 3, 10_000, digest("1,30,3\n")),
        (2, digest("")): (0, None, None, None, None, digest("")),
        (None, digest("A a")): (1, 0, 24, 2, 12_000, digest("0,24,2\n")),
        (4, digest(" ".join(["a b"] * 11))): (0, None, None, None, None, digest("")),
        (5, digest(long + " z")): (1, 30_000, 30, 1, 30_000, digest("30000,30,1\n")),
    }
    assert periodic_runs(docs.limit(0)).count() == 0


def test_run_with_most_repeats_is_exact_and_first(spark):
    # 8 and a third repeats against eight and two sevenths; then two runs with equally many.
    rows = [(1, "a b c d e f g " * 8 + "a b 0 " + "h i j " * 8 + "h"), (2, "a b " * 12 + "0 " + "c " * 30 + "1 " + "d " * 30)]
    got = {r["doc_id"]: (r["n_runs"], r["start"], r["length"], r["period"])
           for r in run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (2, 59, 25, 3), 2: (3, 25, 30, 1)}
