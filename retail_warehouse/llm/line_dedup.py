"""Removal of lines that many documents share, reversible document by document.

The state is a table of exact reference counts (how many documents hold a
line) and, per shard of the key space, a cuckoo filter of the lines that are
common now. Adding or deleting documents adds to or subtracts from the counts
and inserts or deletes only those filter entries that cross the threshold, so
deleting a document undoes everything that adding it did. Texts meet the
small filters first; only lines that pass are looked up in the exact table.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.llm.text import CHUNK_BYTES, chunks
from retail_warehouse.session import new_run_dir

WHITE_SPACE = b" \t\n\x0b\f\r"

#: Lines that one task holds at a time, on average over a shard's pieces.
LINES_PER_PIECE = 200_000
SLOTS = 4
MAX_KICKS = 500


def _keyed_lines(min_chars: int):
    """Rows (id, print, line, key, first) of each text's lines that can count.

    Two lines are equal if their texts are, once stripped of ASCII white
    space and with A-Z lower-cased; ``key`` is the MD5 of that. ``first``
    marks a key's first line in its document.
    """
    def run(batches):
        for batch in batches:
            for lo, hi in chunks(batch.column("text"), CHUNK_BYTES):
                at, lines, keys, first = [], [], [], []
                for i, text in enumerate(batch.column("text").slice(lo, hi - lo).to_pylist()):
                    seen = set()
                    for n, line in enumerate((text or "").encode().lower().split(b"\n")):
                        line = line.strip(WHITE_SPACE)
                        if len(line) >= min_chars and (min_chars <= 1 or len(line.decode()) >= min_chars) and line:
                            key = md5(line).digest()
                            at.append(i)
                            lines.append(n)
                            keys.append(key)
                            first.append(key not in seen)
                            seen.add(key)
                at = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo).take(at), batch.column("print").slice(lo, hi - lo).take(at),
                     pa.array(lines, pa.int32()), pa.array(keys, pa.binary()), pa.array(first, pa.bool_())],
                    ["id", "print", "line", "key", "first"])
    return run


class CuckooFilter:
    """A set of 16-byte keys as 16-bit fingerprints in two possible buckets each.

    Never misses a key it holds; takes about one in 8,000 others for one.
    Supports deletion of keys that were inserted. Doubles when it is full.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, len(keys)) / (SLOTS * 0.85)))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(made._insert(*made._place(k)) for k in keys):
                return made
            buckets *= 2

    def _place(self, key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[:2], "little") or 1, int.from_bytes(key[4:12], "little") & (len(self.table) - 1)

    def _other(self, print_: int, bucket: int) -> int:
        return (bucket ^ (print_ * 0x5BD1E995)) & (len(self.table) - 1)

    def _insert(self, print_: int, bucket: int) -> bool:
        """Place a fingerprint, moving others to their second bucket if both of its own are full."""
        if self._fill(print_, bucket):
            return True
        for kick in range(MAX_KICKS):
            bucket = self._other(print_, bucket)
            if self._fill(print_, bucket):
                return True
            slot = kick % SLOTS
            print_, self.table[bucket, slot] = int(self.table[bucket, slot]), print_
        return False

    def _fill(self, print_: int, bucket: int) -> bool:
        row = self.table[bucket].tolist()
        if 0 not in row:
            return False
        self.table[bucket, row.index(0)] = print_
        return True

    def changed(self, gone: list[bytes], come: list[bytes]) -> bool:
        """Delete and insert keys in place; False if it is too full and must be built anew."""
        for key in gone:
            print_, bucket = self._place(key)
            for b in (bucket, self._other(print_, bucket)):
                held = np.flatnonzero(self.table[b] == print_)
                if len(held):
                    self.table[b, held[0]] = 0
                    break
        return all(self._insert(*self._place(k)) for k in come)

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Whether each of the 16-byte keys may be in the set."""
        raw = np.frombuffer(b"".join(keys.to_pylist()), np.uint8).reshape(-1, 16)
        prints = np.maximum(raw[:, :2].copy().view("<u2")[:, 0], 1)
        one = (raw[:, 4:12].copy().view("<u8")[:, 0] & np.uint64(len(self.table) - 1)).astype(np.int64)
        two = (one ^ (prints.astype(np.int64) * 0x5BD1E995)) & (len(self.table) - 1)
        return (self.table[one] == prints[:, None]).any(1) | (self.table[two] == prints[:, None]).any(1)


@dataclass
class CommonLines:
    """The lines that at least ``min_docs`` documents share, kept up to date.

    ``add`` and ``remove`` return the next state and leave this one as it is;
    its tables lie in folders of their own in the shared work folder. Lines
    whose key has fewer than ``min_chars`` code points never count.
    """

    spark: SparkSession
    min_docs: int = 10
    min_chars: int = 1
    shards: int = 16
    counts: DataFrame | None = None
    filters: DataFrame | None = None

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")

    def _lines(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
        kind = source.schema["id"].dataType.simpleString()
        return source.mapInArrow(
            _keyed_lines(self.min_chars), f"id {kind}, print long, line int, key binary, first boolean")

    def add(self, docs: DataFrame, text_col: str = "text") -> CommonLines:
        """The state with these documents, each row one, counted in."""
        return self._changed(docs, text_col, 1)

    def remove(self, docs: DataFrame, text_col: str = "text") -> CommonLines:
        """The state without these documents, which must have been added before."""
        return self._changed(docs, text_col, -1)

    def _changed(self, docs: DataFrame, text_col: str, sign: int) -> CommonLines:
        folder = new_run_dir(self.spark, "common-lines")
        change = (self._lines(docs.withColumn("_no_id", F.lit(0)), "_no_id", text_col).where("first").groupBy("key").agg((F.count(F.lit(1)) * sign).alias("change")))
        if self.counts is None:
            merged = change.select("key", F.lit(0).cast("long").alias("before"), F.col("change").alias("docs"))
        else:
            merged = self.counts.join(change, "key", "full").select(
                "key", F.coalesce("docs", F.lit(0)).alias("before"),
                (F.coalesce("docs", F.lit(0)) + F.coalesce("change", F.lit(0))).alias("docs"))
        merged.select(self._shard().alias("shard"), "key", "before", "docs").write.parquet(f"{folder}/counts")
        merged = self.spark.read.parquet(f"{folder}/counts")
        least = self.min_docs

        def refreshed(shard, crossed: pa.Table, old: pa.Table) -> pa.Table:
            keys, was, now = (crossed.column(c).to_pylist() for c in ("key", "before", "docs"))
            made = None
            if old.num_rows:
                made = CuckooFilter(np.frombuffer(old.column("table")[0].as_py(), np.uint16).reshape(-1, SLOTS).copy())
                gone = [k for k, a, b in zip(keys, was, now) if a >= least > b]
                come = [k for k, a, b in zip(keys, was, now) if b >= least > a]
                if not made.changed(gone, come):
                    made = None
            if made is None:
                made = CuckooFilter.of([k for k, b in zip(keys, now) if b >= least])
            return pa.table({"shard": pa.array([shard[0].as_py()], pa.int32()), "table": [made.table.tobytes()]})

        old = self.filters if self.filters is not None else self.spark.createDataFrame([], "shard int, table binary")
        common = merged.where((F.col("docs") >= least) | (F.col("before") >= least))
        common.groupBy("shard").cogroup(old.groupBy("shard")).applyInArrow(
            refreshed, "shard int, table binary").write.parquet(f"{folder}/filters")
        return CommonLines(self.spark, self.min_docs, self.min_chars, self.shards,
                           merged.where("docs > 0").select("shard", "key", "docs"),
                           self.spark.read.parquet(f"{folder}/filters"))

    def drop_from(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The documents without their common lines.

        Keeps every row and column, ``text_col`` rebuilt from the lines that
        stay, joined by line feeds, and adds ``n_lines`` (before) and
        ``n_dropped``, replacing columns of these names. A null text has one empty line and stays null; a text
        that loses all lines becomes empty.
        """
        rows = self.counts.agg(F.sum("docs")).first()[0] or 0
        pieces = max(1, -(-rows // (self.shards * LINES_PER_PIECE)))
        lines = (self._lines(docs, id_col, text_col)
                 .select("id", "print", "line", "key", self._shard().alias("shard"), F.pmod(F.xxhash64("id", "line"), F.lit(pieces)).alias("piece")))
        filters = self.filters.select("shard", "table", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pieces - 1).cast("long"))).alias("piece"))
        shape = lines.select("id", "print", "line", "key")

        def passed(lines: pa.Table, own: pa.Table) -> pa.Table:
            lines = lines.select(["id", "print", "line", "key"])
            if not lines.num_rows or not own.num_rows:
                return lines.slice(0, 0)
            held = CuckooFilter(np.frombuffer(own.column("table")[0].as_py(), np.uint16).reshape(-1, SLOTS))
            return lines.filter(pa.array(held.holds(lines.column("key"))))

        hits = lines.groupBy("shard", "piece").cogroup(filters.groupBy("shard", "piece")).applyInArrow(passed, shape.schema)
        common = self.counts.where(F.col("docs") >= self.min_docs).select("key")
        dropped = (hits.join(common, "key").groupBy(F.col("id").alias("_i"), F.col("print").alias("_p"))
                   .agg(F.collect_set("line").alias("_dropped")))
        split = F.split(F.coalesce(text_col, F.lit("")), "\n", -1)
        kept = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_dropped")), lambda i: F.get(split, i))
        text = F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
        same_row = F.col(id_col).eqNullSafe(F.col("_i")) & (F.xxhash64(text_col) == F.col("_p"))
        return docs.join(dropped, same_row, "left").select(
            *[text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
            F.size(split).cast("long").alias("n_lines"),
            F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps after losing the lines that at least ten documents share.

    One row per document: its lines before dropping, the lines dropped, and
    the SHA-256 of the text that stays.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = CommonLines(spark).add(docs).drop_from(docs)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
