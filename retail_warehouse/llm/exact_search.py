"""Exact search for the largest inner products by branch and bound over blocks of dimensions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_warehouse.llm.vectors import on_grid, rows_of, usual_length
from retail_warehouse.operators.ranking import top_k_per_group
from retail_warehouse.session import new_run_dir

#: Dimensions added to all open products at a time.
DIMENSIONS = 16
#: Candidates, and queries, that one task compares.
CANDIDATES = 16_384
QUERIES = 4_096
#: Queries that read their first dimensions together, until less than this share of products is open.
GROUP = 64
FEW = 0.2


class Columns:
    """Candidate vectors stored dimension by dimension, those with most mass first."""

    def __init__(self, x: np.ndarray):
        self.x = x
        self.order = np.argsort(-(x.astype(np.float64) ** 2).sum(0), kind="stable")
        self.columns = np.ascontiguousarray(x[:, self.order].T, np.float64)
        self.starts = list(range(0, x.shape[1], DIMENSIONS))
        self.rest = self._rest(self.columns)

    def _rest(self, columns: np.ndarray) -> list[np.ndarray]:
        """Length of each vector over the dimensions from each block's end on."""
        return [np.sqrt((columns[s + DIMENSIONS:] ** 2).sum(0)) for s in self.starts]

    def best(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, places and exact products of all vectors that can be among its k largest.

        What the dimensions not yet read can add to a product is at most the
        product of both vectors' lengths over them. After each block only
        vectors that can still reach the k-th best known product stay. While
        most stay, a group of queries goes on together; then each one's
        survivors are moved together.
        """
        return [found for lo in range(0, len(queries), GROUP) for found in self._best(queries[lo:lo + GROUP], k)]

    def _best(self, queries: np.ndarray, k: int):
        rows = np.ascontiguousarray(queries[:, self.order], np.float64)
        rest = [r * (1 + 1e-9) for r in self._rest(rows.T)]
        part = np.zeros((len(rows), len(self.x)))
        floor = np.full(len(rows), -np.inf)
        for block, start in enumerate(self.starts):
            part += rows[:, start:start + DIMENSIONS] @ self.columns[start:start + DIMENSIONS]
            if len(self.x) > k:
                likely = np.argpartition(part, -k, axis=1)[:, -k:]
                floor = np.maximum(floor, np.einsum("qkd,qd->qk", self.x[likely], queries).min(1) - 0.5)  # products are whole numbers
            stays = part + np.outer(rest[block], self.rest[block]) >= floor[:, None]
            if stays.mean() < FEW:
                break
        for q, row in enumerate(rows):
            live = np.flatnonzero(stays[q])
            own = part[q, live]
            for later in range(block + 1, len(self.starts)):
                dims = slice(self.starts[later], self.starts[later] + DIMENSIONS)
                own = own + row[dims] @ self.columns[dims, live]
                open_ = own + rest[later][q] * self.rest[later][live] >= floor[q]
                own, live = own[open_], live[open_]
            yield live, self.x[live] @ queries[q]


def largest_products(spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, exactly.

    Components are first put on a grid (times ``scale``, rounded down).
    ``queries`` selects the query rows; every other row is a candidate.
    Returns query_id, rank (from 1, ties to the smaller id), the candidate's
    id and its score.

    Equal vectors are searched once and stand for their k + 1 smallest ids,
    which is all a result can show of them. Queries meet candidates in blocks,
    so no task holds more than a block of either.

    Vectors that are null, empty, of another length than most, or hold null or
    non-finite components take no part; nor do null ids. Rows with equal ids
    and vectors count once. Products must stay below 2**53.
    """
    folder = new_run_dir(spark, "exact-search")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    asks = vectors.where(queries)
    grid = on_grid(vectors, scale, id_col, vector_col).where("id IS NOT NULL").distinct()
    size = usual_length(grid)
    usual = F.size("x") == size
    kind = grid.schema["id"].dataType.simpleString()
    own = written(top_k_per_group(grid.where(usual), ["x"], [F.col("id")], k + 1).groupBy("x").agg(
        F.sort_array(F.collect_list("id")).alias("ids")), "distinct")
    asks = written(on_grid(asks, scale, id_col, vector_col).where(usual).where("id IS NOT NULL").distinct(), "queries")
    asked = written(asks.groupBy("x").agg(F.min("id").alias("first")), "distinct-queries")
    down, across = (max(1, -(-df.count() // most)) for df, most in ((own, CANDIDATES), (asked, QUERIES)))

    def compared(queries_: pa.Table, candidates: pa.Table) -> pa.Table:
        firsts, ids, scores = [], [], []
        if queries_.num_rows and candidates.num_rows:
            same = candidates.column("ids").combine_chunks()
            begins, flat = same.offsets.to_numpy(), same.values
            found = Columns(rows_of(candidates.column("x"))).best(rows_of(queries_.column("x")), k + 1)
            for q, (at, score) in enumerate(found):
                if len(at) > k + 1:
                    best = score >= np.partition(score, -k - 1)[-k - 1]
                    at, score = at[best], score[best]
                count = begins[at + 1] - begins[at]
                places = np.repeat(begins[at] - (np.cumsum(count) - count), count) + np.arange(count.sum())
                firsts.append(np.full(len(places), q))
                ids.append(places)
                scores.append(np.repeat(score, count))
        else:
            flat = pa.array([], queries_.schema.field("first").type)
        firsts, ids, scores = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in (firsts, ids, scores))
        return pa.table({"first": queries_.column("first").take(pa.array(firsts)), "id": flat.take(pa.array(ids)), "score": pa.array(scores)})

    def dealt(df: DataFrame, own_part: str, own_parts: int, part: str, parts: int) -> DataFrame:
        return df.withColumn(own_part, F.pmod(F.xxhash64("x"), F.lit(own_parts))).withColumn(
            part, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    met = (dealt(asked, "across", across, "down", down).groupBy("across", "down")
           .cogroup(dealt(own, "down", down, "across", across).groupBy("across", "down"))
           .applyInArrow(compared, f"first {kind}, id {kind}, score long"))
    # One place more than asked for, since a query's own row does not count.
    order = Window.partitionBy("first").orderBy(F.desc("score"), "id")
    best = written(met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
                   .groupBy("first").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("best")), "best")
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("query_id")), 1, k)
    return (asks.join(asked, "x").select(F.col("id").alias("query_id"), "first").join(best, "first")
            .select("query_id", F.posexplode(others).alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias(id_col), "b.score"))


def exact_embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest whole-number product for every twentieth one."""
    return largest_products(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
