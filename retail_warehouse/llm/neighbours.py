"""Approximate nearest neighbours with a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_warehouse.operators.ranking import top_k_per_group
from retail_warehouse.session import new_run_dir

#: The tree is fitted on at most this many vectors; all vectors are indexed.
#: Raise it with the table: leaves hold more vectors once the sample is full.
SAMPLE = 20_000
BRANCHES = 12
#: Vectors a leaf should hold at least, of the whole table; leaves grow with the root of its size.
LEAF = 150
#: Share of true neighbours to find; leaf visits widen until a sample of queries reaches it.
RECALL = 0.98
#: Vectors, and queries, that one task compares.
BLOCK = 8_000
#: Queries that one task sends down the tree.
QUERIES = 500


def _matrix(column) -> np.ndarray:
    """The lists of a column, all of one length, as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass
class KMeansTree:
    """Centres of nested k-means clusters. Node 0 is the root; nodes without children are leaves."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf_rows: dict[int, int] = field(default_factory=dict)
    visits: int = 1

    @classmethod
    def fit(cls, vectors: np.ndarray, leaf: int, seed: int = 7) -> KMeansTree:
        rng = np.random.default_rng(seed)
        centres, children, open_ = [vectors.mean(0)], [np.zeros(0, np.int64)], [(0, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            if len(rows) <= leaf:
                continue
            own = vectors[rows]
            means = own[rng.choice(len(own), min(BRANCHES, len(own)), replace=False)]
            for _ in range(10):
                nearest = (own @ means.T - (means**2).sum(1) / 2).argmax(1)
                used = np.unique(nearest)
                means = np.stack([own[nearest == k].mean(0) for k in used])
            nearest = (own @ means.T - (means**2).sum(1) / 2).argmax(1)
            if len(np.unique(nearest)) < 2:
                continue
            children[node] = np.arange(len(centres), len(centres) + len(means))
            for k, mean in enumerate(means):
                open_.append((len(centres), rows[nearest == k]))
                centres.append(mean)
                children.append(np.zeros(0, np.int64))
        return cls(np.array(centres), children)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector belongs to: the nearest child, level by level."""
        at = np.zeros(len(vectors), np.int64)
        for node in range(len(self.children)):  # parents come before their children
            kids, here = self.children[node], None
            if len(kids):
                here = np.flatnonzero(at == node)
                means = self.centres[kids]
                at[here] = kids[(vectors[here] @ means.T - (means**2).sum(1) / 2).argmax(1)]
        return at

    def visit(self, query: np.ndarray, visits: int, least_rows: int) -> list[int]:
        """Leaves by best-bin-first search, the branch with the largest inner product first.

        Goes on after ``visits`` leaves until they hold ``least_rows`` rows.
        """
        found, rows, queue = [], 0, [(0.0, 0)]
        near = -(self.centres @ query)
        while queue and (len(found) < visits or rows < least_rows):
            _, node = heapq.heappop(queue)
            if len(self.children[node]):
                for child in self.children[node].tolist():
                    heapq.heappush(queue, (near[child], child))
            elif self.leaf_rows.get(node):
                found.append(node)
                rows += self.leaf_rows[node]
        return found

    def calibrate(self, vectors: np.ndarray, k: int, recall: float, queries: int = 200) -> None:
        """Set ``visits`` to the fewest leaf visits that reach the recall among ``vectors``."""
        leaves = self.leaf_of(vectors)
        for leaf, n in zip(*np.unique(leaves, return_counts=True)):
            self.leaf_rows[int(leaf)] = int(n)
        asked = np.linspace(0, len(vectors) - 1, min(queries, len(vectors))).astype(int)
        needed = []
        for q in asked:
            order = {leaf: i for i, leaf in enumerate(self.visit(vectors[q], len(self.children), 0))}
            scores = vectors @ vectors[q]
            scores[q] = -np.inf
            best = np.argpartition(-scores, min(k, len(scores) - 1))[:k]
            needed += [order[int(leaves[b])] + 1 for b in best if b != q]
        self.visits = int(np.quantile(needed, recall, method="higher")) if needed else 1


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no null or non-finite component, and not zero."""
    return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``queries`` selects the query rows; every other row is a candidate for
    them. Returns query_id, rank (from 1, ties to the smaller id), the
    candidate's id and score, in double precision.

    Equal vectors are searched once and stand for their k + 1 smallest ids,
    which is all a result can show of them. Vectors that are null, zero, hold
    null or non-finite components, or have another length than most, take no
    part; nor do null ids. Rows with equal ids and vectors count once.
    """
    folder = new_run_dir(spark, "neighbours")
    good = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")).where(
        F.col("id").isNotNull() & usable(F.col("v"))).distinct()
    length = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    id_type = good.schema["id"].dataType.simpleString()
    shape = f"query_id {id_type}, rank int, {id_col} {id_type}, score double"
    if length is None:
        return spark.createDataFrame([], shape)
    good = good.where(F.size("v") == length["n"])
    (top_k_per_group(good.select("id", "v"), ["v"], [F.col("id")], k + 1).groupBy("v").agg(F.collect_list("id").alias("ids"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    n = distinct.count()
    sample = _matrix(distinct.select("v").orderBy(F.xxhash64("v")).limit(SAMPLE).toArrow().column(0))
    tree = KMeansTree.fit(sample, max(8, int(max(LEAF, n**0.5) * len(sample) / n)))
    tree.calibrate(sample, k, recall)

    def assigned(batches):
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaf_of(_matrix(batch.column("v")))))

    distinct.mapInArrow(assigned, distinct.withColumn("leaf", F.lit(0).cast("long")).schema).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    held = leaves.groupBy("leaf").agg(F.sum(F.size("ids")).alias("ids"), F.count(F.lit(1)).alias("n")).orderBy("leaf").collect()
    tree.leaf_rows = {r["leaf"]: r["ids"] for r in held}  # one row per leaf of the tree
    # Neighbouring leaves form groups of about BLOCK vectors; a group of more is cut into parts.
    group_of = np.zeros(len(tree.children), np.int64)
    sizes: dict[int, int] = {}
    for r, before in zip(held, np.cumsum([0, *(r["n"] for r in held)]).tolist()):
        group_of[r["leaf"]] = before // BLOCK
        sizes[before // BLOCK] = sizes.get(before // BLOCK, 0) + r["n"]
    parts = {g: -(-n // (2 * BLOCK)) for g, n in sizes.items()}
    groups = F.broadcast(spark.createDataFrame(
        [(r["leaf"], int(group_of[r["leaf"]]), parts[group_of[r["leaf"]]]) for r in held], "leaf long, leaves long, parts long"))
    asked = good.where("asks").select("id", "v")
    across = max(1, -(-asked.count() // BLOCK))

    def visited(batches):
        for batch in batches:
            at, group, part, leaf = [], [], [], []
            for i, q in enumerate(_matrix(batch.column("v"))):
                found = np.array(tree.visit(q, tree.visits, k + 1), np.int64)
                for g in np.unique(group_of[found]).tolist():
                    own = found[group_of[found] == g]
                    for p in range(parts[g]):
                        at, group, part, leaf = [*at, i], [*group, g], [*part, p], [*leaf, own]
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(at, pa.int64())).columns, pa.array(group, pa.int64()), pa.array(part, pa.int64()),
                 pa.array(leaf, pa.list_(pa.int64()))], ["id", "v", "leaves", "part", "visits"])

    asked = asked.repartition(max(1, -(-asked.count() // QUERIES)), "id").mapInArrow(
        visited, f"id {id_type}, v {good.schema['v'].dataType.simpleString()}, leaves long, part long, visits array<long>")
    asked.write.parquet(f"{folder}/visits")
    asked = spark.read.parquet(f"{folder}/visits")

    def compared(asks: pa.Table, own: pa.Table) -> pa.Table:
        out = []
        if asks.num_rows and own.num_rows:
            own = own.sort_by("leaf")
            ids, vectors, queries = own.column("ids").to_pylist(), _matrix(own.column("v")), _matrix(asks.column("v"))
            leaf, begins = np.unique(own.column("leaf").to_numpy(), return_index=True)
            ends, names, visits = np.append(begins[1:], len(ids)), asks.column("id").to_pylist(), asks.column("visits").to_pylist()
            for lo in range(0, len(names), 256):
                some, scores = queries[lo:lo + 256], np.full((len(names[lo:lo + 256]), len(ids)), -np.inf)
                visitors: dict[int, list[int]] = {}
                for q, own_visits in enumerate(visits[lo:lo + 256]):
                    for v in own_visits:
                        visitors.setdefault(v, []).append(q)
                for v, begin, end in zip(leaf.tolist(), begins, ends):
                    if v in visitors:
                        scores[visitors[v], begin:end] = some[visitors[v]] @ vectors[begin:end].T
                for q, row in zip(names[lo:lo + 256], scores):
                    least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else -np.inf
                    near = [(-row[i], c) for i in np.flatnonzero((row >= least) & (row > -np.inf)) for c in ids[i] if c != q]
                    out += [(q, c, -s) for s, c in heapq.nsmallest(k, near)]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], asks.schema.field("id").type),
                         id_col: pa.array(columns[1], asks.schema.field("id").type),
                         "score": pa.array(columns[2], pa.float64())})

    deal = F.pmod(F.xxhash64("id"), F.lit(across))
    found = (
        asked.withColumn("across", deal).groupBy("leaves", "part", "across")
        .cogroup(leaves.join(groups, "leaf").withColumn("part", F.pmod(F.xxhash64("v"), "parts"))
                 .withColumn("across", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long"))))
                 .groupBy("leaves", "part", "across"))
        .applyInArrow(compared, f"query_id {id_type}, {id_col} {id_type}, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    return nearest_neighbours(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
