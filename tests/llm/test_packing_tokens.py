"""Token pieces against the tokenizer itself, on texts made up for this test."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from retail_warehouse.llm import packing

WORDS = ["Hello,", "naïve", "don't", "'start", "x86-64", "ÀÉ!?", "é!", "İ!", "…!", "3.14%", "ﬁn", "日本語、", "a​b", "ß$$$",
         "\x07bell", "rock'n'roll!!", "½%", "÷×", "<|endoftext|>", "_under_", " ", "\x1c.", "ñandú.", "tab"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_whole_texts(path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "REMEMBERED", 20)
    monkeypatch.setattr(packing, "REMEMBERED_PARTS", 10)
    rng, ids, whole = random.Random(2), packing.WordIds(path), Tokenizer.from_file(path)
    for _ in range(400):
        text = " ".join("".join(rng.choices(WORDS, k=rng.randint(1, 2))) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(ids.of(text.encode().split()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_pieces_hold_each_token_once(spark, path):
    from tokenizers import Tokenizer

    texts = ["one two three, four", None, "", " ".join(f"word{i}" for i in range(300)), "one two three, four"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "7 AS share", "8 AS offset")
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in packing.pack_texts(spark, df, path, 2, max_tokens=64).collect():
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for r in sorted(documents[i], key=lambda r: r["start"]):
            part = np.array(ids[at:at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, crc32(part), len(ids)) and r["length"] <= 64
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 64


def test_examples_may_hold_any_column_name(spark):
    df = spark.createDataFrame([(1, 5, 2, 3), (2, 6, 2, 3)], "id int, tokens int, share_ int, _share int")
    out = packing.pack(spark, df, max_tokens=12).collect()
    assert sorted((r["id"], r["share_"], r["_share"]) for r in out) == [(1, 2, 3), (2, 2, 3)]
    assert packing.pack(spark, df.limit(0)).count() == 0
