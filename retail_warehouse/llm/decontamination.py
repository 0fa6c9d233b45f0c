"""Benchmark items found inside long documents by MinHash containment search.

A test item of a few dozen words is a tiny part of a long document, so their
Jaccard similarity says nothing. What matters is containment: the share of
the item's word shingles that the document holds. Everything here is made of
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.session import new_run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Item shingles or candidate documents sent to every task, at most (16 bytes
#: each); beyond it Spark joins both sides by key.
BROADCAST_ROWS = 2_000_000


def shingles(text: Column, width: int = 5) -> Column:
    """Hashes of all runs of ``width`` words of a text; none if it has fewer words.

    Words are split at ASCII white space. Letters are compared as
    ``lower`` makes them.
    """
    split = F.filter(F.split(F.lower(text), WHITE_SPACE), lambda w: w != "")

    def of(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, width))))

    # The one-element array gives the words a name, so that they are split once and not for each shingle.
    return F.flatten(F.transform(F.array(split), of))


def _bounded(df: DataFrame) -> DataFrame:
    """The table, marked for broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contained_items(spark: SparkSession, docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                    item_id: str = "item_id", text_col: str = "text", width: int = 5,
                    containment: float = 0.75) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``item_shingles`` (distinct shingles of
    the item), ``found`` (how many of them the document holds) and
    ``containment``, at least the given one.

    Items are partitioned by size: one with n distinct shingles is searched by
    its (1 - containment) * n + 1 smallest hashes, its bottom MinHash sketch.
    A document that holds enough of the item misses fewer shingles than that,
    so it holds at least one hash of the sketch, however long it is, and no
    pair is lost. Documents holding a sketch hash are then checked against
    all of the item's shingles.

    Null texts and texts of fewer than ``width`` words match nothing. Rows
    with equal document ids count as one document, rows with equal item ids
    as one item; rows with null ids are left out.
    """
    folder = new_run_dir(spark, "contained-items")
    (items.select(F.col(item_id).alias("item"), F.explode(F.array_distinct(shingles(F.col(text_col), width))).alias("h"))
     .where("item IS NOT NULL").groupBy("item").agg(F.array_sort(F.collect_set("h")).alias("hashes"))
     .write.parquet(f"{folder}/items"))
    items = spark.read.parquet(f"{folder}/items").withColumn("size", F.size("hashes"))
    sketch_size = (F.floor(F.col("size") * (1 - containment) + 1e-9) + 1).cast("int")
    sketch = items.select("item", F.explode(F.slice("hashes", 1, sketch_size)).alias("h"))

    source = docs.select(F.col(doc_id).alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    found = source.select("doc", F.explode(shingles(F.col("text"), width)).alias("h"))
    found.join(_bounded(sketch), "h").select("doc", "item").distinct().write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    near = source.join(_bounded(candidates.select("doc").distinct()), "doc", "left_semi")
    full = items.select("item", "size", F.explode("hashes").alias("h"))
    return (
        near.select("doc", F.explode(F.array_distinct(shingles(F.col("text"), width))).alias("h"))
        .join(_bounded(full), "h").join(candidates, ["doc", "item"], "left_semi")
        .groupBy("doc", "item", "size").agg(F.count_distinct("h").alias("found"))
        .where(F.col("found") >= containment * F.col("size") - 1e-9)
        .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), F.col("size").cast("long").alias("item_shingles"),
                "found", (F.col("found") / F.col("size")).alias("containment"))
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents holding three quarters or more of a benchmark item's shingles, with the items."""
    return contained_items(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
