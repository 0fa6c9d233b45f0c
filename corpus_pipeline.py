"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and applies one operator
of ``retail_warehouse.llm``: abusive documents go, lines that many documents
share go, one document of each near-duplicate group stays, documents holding
benchmark items go, and the rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.llm.decontamination import contained_items
from retail_warehouse.llm.line_dedup import CommonLines
from retail_warehouse.llm.near_duplicates import near_duplicates
from retail_warehouse.llm.packing import packed_documents
from retail_warehouse.llm.toxicity import ABUSIVE, toxicity_model
from retail_warehouse.session import new_run_dir

#: Ids of removed documents sent to every task, at most; beyond it the
#: documents are joined by id.
BROADCAST_IDS = 2_000_000


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents whose ids are not in ``removed``; those with a null id stay."""
    removed = removed.select("doc_id").distinct()
    return docs.join(F.broadcast(removed) if removed.count() <= BROADCAST_IDS else removed, "doc_id", "left_anti").select(*docs.columns)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not take for abusive."""
    return toxicity_model(spark, sf_dir).score(docs).where(F.col("score") < ABUSIVE).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that at least ten of them share."""
    return CommonLines(spark).add(docs).drop_from(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return _without(docs, _written(spark, near_duplicates(spark, docs).where("NOT kept").select("doc_id"), "copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not contain a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, _written(spark, contained_items(spark, docs, items).select("doc_id"), "leaks"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, placed in training sequences."""
    return packed_documents(spark, sf_dir, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each writing its result for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = _written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
