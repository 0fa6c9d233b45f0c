"""Incremental loads with Structured Streaming.

``ingest_incrementally`` reads a landing folder as a file stream. Every
micro-batch is built into warehouse tables and appended to the store with
the replay-safe loads of ``plans.load``: a batch that stopped half-way is
replayed by the stream with the same files and adds only what is missing.
The stream's checkpoint records consumed files, so a restart never reads
them again.

``stream_hourly_revenue`` keeps the copies met so far of each document and
adds a revenue delta per batch, also when a better copy arrives. Copies,
deltas and the batch's number become current in one commit, so a replayed
batch counts once; the running totals are the sums of the deltas. Nothing
uses a watermark, so a late file is never dropped.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C
from retail_warehouse.operators import warehouse as W
from retail_warehouse.plans import load as LD
from retail_warehouse.plans.build import ALL_TABLES, read_table
from retail_warehouse.plans.store import WarehouseStore, only
from retail_warehouse.sources import documents as D
from retail_warehouse.sources.landing import spread_over_cores

LANDING_SCHEMA = (
    "file_id bigint, shop_code string, path string, file_name string, modified_at timestamp_ntz, "
    "length bigint, content binary"
)


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A landing folder of Parquet files (landing-file rows) as a stream, oldest files first."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# ---------------------------------------------------------------- warehouse ingest


class StoreWriter:
    """foreachBatch function: one micro-batch of landed files into the store.

    Dimensions are kept as mergeable snapshots (see ``plans.load``). Each batch
    writes only its own as a delta; every ``compact_every`` deltas a
    full merged snapshot is written, so a batch never rewrites more than
    its own rows plus, now and then, one snapshot. The current dimensions
    are the last full snapshot merged with the deltas written after it. A
    manifest table, appended after each write, says which folders are
    complete; a replayed batch adds another delta with the same rows,
    which choosing copies absorbs.
    """

    def __init__(self, store: str, work: str, compact_every: int = 64):
        self.store = store
        self.work = work
        self.compact_every = compact_every

    def _manifest(self, spark: SparkSession):
        m = LD.read_stored(spark, self.store, "_snapshots")
        return [] if m is None else sorted(tuple(r) for r in m.collect())

    def current_snapshot(self, spark: SparkSession):
        """Merged dimension state and the number of deltas since the last full one."""
        entries = self._manifest(spark)
        fulls = [e for e in entries if e[1] == "full"]
        start = fulls[-1][0] if fulls else -1
        parts = ([fulls[-1][2]] if fulls else []) + [e[2] for e in entries if e[1] == "delta" and e[0] > start]
        if not parts:
            return None, 0
        return LD.merge_snapshots(spark.read.parquet(*parts)), len(parts) - (1 if fulls else 0)

    def _record(self, spark: SparkSession, batch_id: int, kind: str, folder: str) -> None:
        spark.createDataFrame([(batch_id, kind, folder)], "batch_id bigint, kind string, folder string") \
            .write.mode("append").parquet(f"{self.store}/_snapshots")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        wh = W.Warehouse(spread_over_cores(batch)).persist()
        try:
            delta = f"{self.store}/_dimension_snapshots/{batch_id}-delta-{uuid.uuid4().hex}"
            LD.dimension_snapshot(wh).write.parquet(delta)
            self._record(spark, batch_id, "delta", delta)
            merged, deltas = self.current_snapshot(spark)
            if deltas >= self.compact_every:
                full = f"{self.store}/_dimension_snapshots/{batch_id}-full-{uuid.uuid4().hex}"
                merged.write.parquet(full)
                self._record(spark, batch_id, "full", full)
            LD.load_tables(spark, wh.tables(), self.store, self.work, LD.FACTS + ("rejects",))
        finally:
            wh.unpersist()

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The stored warehouse: current dimensions, stored facts and rejects."""
        snap, _ = self.current_snapshot(spark)
        out = LD.dimensions_from_snapshot(snap) if snap is not None else {}
        for name in LD.FACTS + ("rejects",):
            df = LD.read_stored(spark, self.store, name)
            if df is not None:
                out[name] = read_table(spark, f"{self.store}/{name}", name)
        return out


def ingest_incrementally(spark: SparkSession, landing_folder: str, store: str, checkpoint: str, work: str,
                         files_per_batch: int | None = None) -> None:
    """Load every file now in the landing folder that earlier runs did not.

    Runs the stream until the folder is consumed (``availableNow``) and
    returns; calling it again later picks up only newly arrived files.
    """
    writer = StoreWriter(store, work)
    q = (
        landing_stream(spark, landing_folder, files_per_batch)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stored_table_counts(spark: SparkSession, store: str, work: str) -> DataFrame:
    tables = StoreWriter(store, work).tables(spark)
    parts = [
        tables[n].groupBy().count().select(F.lit(n).alias("table_name"), F.col("count").cast("bigint").alias("rows"))
        for n in ALL_TABLES if n in tables
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- running revenue

#: What decides between copies of one document; the least is preferred.
COPY_ORDER = ("rank", "modified_at", "file_id")


def document_amounts(landing: DataFrame) -> DataFrame:
    """Each parsed copy with its key, preference, vendor, sale hour and total."""
    return W.documents(D.parse_landing_files(landing)).select(
        *W.DOC_KEY,
        W._format_rank(F.col("format")).alias("rank"),
        "modified_at", "file_id",
        W._vendor_id(),
        C.truncate_time("hour", "doc_ts").alias("doc_hour"),
        F.coalesce(F.col("receipt.value_sum"), F.col("invoice.value_sum_gross")).alias("amount"),
    )


def add_revenue(store: WarehouseStore, files: DataFrame, batch_id: int) -> None:
    """Add what one batch of landed files changes in the running totals, once.

    A document counts with its best copy so far: the batch takes back what
    its documents counted before and adds what they count now.
    """
    batches = store.read("batches")
    if batches is not None and not batches.where(F.col("batch_id") == batch_id).isEmpty():
        return
    arrived = store.stage(W.choose_copies(document_amounts(files), COPY_ORDER).drop("copies"))
    now, signed = arrived, []
    known = store.read("copies")
    if known is not None:
        before = store.stage(W.choose_copies(only(known.select(*arrived.columns), arrived, W.DOC_KEY), COPY_ORDER).drop("copies"))
        now = W.choose_copies(before.unionByName(arrived), COPY_ORDER).drop("copies")
        signed = [before.withColumn("sign", F.lit(-1))]
    counted = reduce(DataFrame.unionByName, signed, now.withColumn("sign", F.lit(1)))
    deltas = counted.where("vendor_id IS NOT NULL AND doc_hour IS NOT NULL").groupBy("vendor_id", "doc_hour").agg(
        F.sum("sign").cast("bigint").alias("documents"),
        F.coalesce(F.sum(F.col("sign") * F.col("amount")), F.lit(0)).cast(C.MONEY).alias("revenue"))
    store.commit({
        "copies": arrived,
        "deltas": deltas.where("documents != 0 OR revenue != 0"),
        "batches": store.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id")),
    })


def stream_hourly_revenue(spark: SparkSession, landing_folder: str, deltas: str, checkpoint: str,
                          files_per_batch: int | None = None) -> None:
    """Bring the revenue deltas up to date with every file in the landing folder."""
    store = WarehouseStore(spark, deltas)
    q = (
        landing_stream(spark, landing_folder, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: add_revenue(store, spread_over_cores(batch), batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def hourly_revenue(spark: SparkSession, deltas: str) -> DataFrame:
    """Running revenue per (vendor, sale hour): the sum of all deltas so far."""
    d = WarehouseStore(spark, deltas).read("deltas")
    if d is None:
        d = spark.createDataFrame([], "vendor_id bigint, doc_hour timestamp_ntz, documents bigint, revenue decimal(18,2)")
    return d.groupBy("vendor_id", "doc_hour").agg(
        F.sum("documents").cast("bigint").alias("documents"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    ).where(F.col("documents") > 0)
