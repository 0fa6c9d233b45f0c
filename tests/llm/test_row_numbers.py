"""Results must not depend on how the input is split when it is read again."""

import pytest
from pyspark.sql import functions as F

from retail_warehouse.llm import class_lm, repeated_text


@pytest.fixture
def table(spark, tmp_path):
    # Made-up texts, two of which share a long passage.
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [" ".join([f"text {i}", *(f"t{i}w{j}" for j in range(i % 50))]) for i in range(400)]
    texts[7] += " " + passage
    texts[333] += " " + passage
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6).write.parquet(path)
    return path


def _per_split(spark, monkeypatch, run):
    """Run while every intermediate write changes how later reads are split."""
    from pyspark.sql.readwriter import DataFrameWriter

    write, turn = DataFrameWriter.parquet, [0]

    def parquet(self, *args, **kwargs):
        write(self, *args, **kwargs)
        turn[0] += 1
        spark.conf.set("spark.sql.files.maxPartitionBytes", str([128 << 20, 3000][turn[0] % 2]))
        spark.conf.set("spark.sql.files.openCostInBytes", str([4 << 20, 1][turn[0] % 2]))

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    try:
        return run()
    finally:
        monkeypatch.undo()
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_spans_are_cut_from_their_own_documents(spark, table, monkeypatch):
    got = _per_split(spark, monkeypatch, lambda: repeated_text.without_repeated_text(spark, spark.read.parquet(table)).collect())
    assert {r["doc_id"] for r in got if r["n_removed"]} == {7, 333} and len(got) == 400


def test_scores_belong_to_their_documents(spark, table, monkeypatch):
    docs = spark.read.parquet(table)
    want = {r["doc_id"]: r["n_tokens"] for r in docs.select("doc_id", (F.size(F.split("text", " ")) + 1).alias("n_tokens")).collect()}
    got = _per_split(spark, monkeypatch, lambda: class_lm.score_texts(spark, docs, F.lit(True)).collect())
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want
