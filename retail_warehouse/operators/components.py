"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.session import new_run_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge, component the smallest node reachable.

    ``edges`` has two columns of one orderable type; direction, repeated
    edges, loops and nulls do not matter. A node that appears in no edge
    gets no row.

    Two steps alternate until nothing changes. The large-star step points
    every larger neighbour of a node at the node's smallest neighbour, the
    small-star step does the same for the smaller ones. Paths halve with
    each round, so a chain of n nodes takes about log n rounds, and no step
    gathers a node's neighbours in one row. Each round is written to the
    shared work folder, which keeps the plan short and lets lost executors
    be replaced.
    """
    a, b = edges.columns
    folder = new_run_dir(spark, "components")

    def written(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        mark = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        return df, tuple(mark)

    pairs = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    loops = pairs.where("x = y").select(F.col("x").alias("node"))
    links, mark = written(
        pairs.where("x <> y").select(F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo")).distinct(),
        "start",
    )
    done = mark[0] == 0
    turn = 0
    while not done:
        turn += 1
        both = links.select("hi", "lo").union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        smallest = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.where("lo > hi").join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (
            large.join(smallest, "hi")
            .select(F.explode(F.array(
                F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")),
                F.struct(F.col("hi"), F.col("m").alias("lo")),
            )).alias("e"))
            .select("e.hi", "e.lo").where("hi <> lo").distinct()
        )
        before = mark
        links, mark = written(small, f"round-{turn}")
        done = mark == before
    roots = links.select(F.col("lo").alias("node")).union(loops).distinct()
    return (
        links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        .union(roots.join(links.select(F.col("hi").alias("node")), "node", "left_anti")
               .select("node", F.col("node").alias("component")))
    )
