"""The class model against plain Python versions of its counts, classes and scores. All texts are made up."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_warehouse.llm import class_lm

RNG = np.random.default_rng(5)


def _sentence() -> str:
    # Subjects, verbs and objects in turn, with far more words than seeds.
    return " ".join(f"{kind}{RNG.zipf(1.3) % 40}" for _ in range(RNG.integers(1, 8)) for kind in "svo")


@pytest.fixture
def texts():
    return [*(_sentence() for _ in range(300)), "", None, "s1", " S1  v1\tO1 ", "never s1 seen"]


@pytest.fixture
def fitted(spark, texts, monkeypatch, tmp_path):
    monkeypatch.setattr(class_lm, "SEEDS", 20)
    monkeypatch.setattr(class_lm, "BLOCK_BYTES", 2000)
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    class_lm.code_texts(docs.withColumn("learned", F.col("id") != len(texts) - 1)).write.parquet(f"{tmp_path}/coded")
    coded = spark.read.parquet(f"{tmp_path}/coded")
    model, answers = class_lm.fit_classes(spark, coded, str(tmp_path))
    of_block, words = {r["block"]: r["words"] for r in coded.collect()}, {}
    for block, own in of_block.items():
        found = answers.where(F.col("block") == block).orderBy("share").collect()
        kinds, n = ([x for r in found for x in r[c]] for c in ("kinds", "n"))
        assert len(kinds) == len(n) == len(own)
        for word, *entry in zip(own, kinds, n):
            assert words.setdefault(word, entry) == entry  # all blocks are told the same
    return model, {w: {"class": kind, "n": n} for w, (kind, n) in words.items() if n}


def _hash(word):
    import pyarrow as pa
    return int(class_lm.word_hashes(pa.array([word]))[0].view(np.int64)[0])


END = int(np.array([class_lm.END]).view(np.int64)[0])


def _tokens(text):
    return [*map(_hash, (text or "").split()), END]


def test_every_word_has_a_class_and_its_count(fitted, texts):
    model, rows = fitted
    counts = Counter(w for t in texts[:-1] for w in _tokens(t))
    assert {w: r["n"] for w, r in rows.items()} == counts and len(counts) > 20 * 3
    assert len(model.sizes) == class_lm.class_count(len(counts)) and all(0 <= r["class"] < len(model.sizes) for r in rows.values())
    sizes = Counter()
    moves = Counter()
    for t in texts[:-1]:
        before = len(model.sizes)
        for w in _tokens(t):
            kind = rows[w]["class"]
            sizes[kind] += 1
            moves[before, kind] += 1
            before = kind
    assert [sizes[c] for c in range(len(model.sizes))] == model.sizes.tolist()
    usual = (model.sizes + 1) / (model.sizes.sum() + len(model.sizes))
    for a in range(len(model.sizes) + 1):
        row = np.array([moves[a, b] for b in range(len(model.sizes))])
        assert np.allclose(10 ** model.moves[a], (row + 5 * usual) / (row.sum() + 5))


def test_words_used_alike_share_classes(fitted):
    _, rows = fitted
    kinds = {w: r["class"] for w, r in rows.items()}
    of = {kind: Counter(kinds[_hash(f"{kind}{i}")] for i in range(40) if _hash(f"{kind}{i}") in kinds) for kind in "svo"}
    for kind, classes in of.items():
        others = Counter()
        for other in of:
            if other != kind:
                others += of[other]
        assert sum(n for c, n in classes.items() if n > others[c]) >= 0.8 * sum(classes.values())


def test_scores_are_products_of_class_and_word_probabilities(spark, texts, fitted, monkeypatch):
    model, rows = fitted
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["score"] for r in class_lm.score_texts(spark, docs, F.col("doc_id") != len(texts) - 1).collect()}
    for i, text in enumerate(texts):
        want, before = 0.0, len(model.sizes)
        for w in _tokens(text):
            if w not in rows:
                want += math.log10(model.unseen)
                continue
            kind = rows[w]["class"]
            want += model.moves[before, kind] + math.log10(rows[w]["n"] / model.sizes[kind] * (1 - model.unseen))
            before = kind
        assert got[i] == pytest.approx(want)
    assert len(got) == len(texts)
