"""Removal of byte strings that occur more than once in a corpus.

The index holds suffixes by a hash of their first bytes. Strings are equal
only if their suffixes start alike, so equal hashes find all candidates and
the suffixes need no order. How often each start occurs is kept in levels
whose sizes grow in powers of two: a new batch gets a level of its own, and
levels of equal rank merge into one of the next rank, so every count is
rewritten only as often as the logarithm of the number of batches.

The index is sparse: of every run of ``length`` bytes, the suffix whose
first bytes hash lowest is kept, about one in 85. Equal runs keep the same
suffix, so two long matches always meet in the index.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.llm.text import _power_tables, byte_buffer, chunks, mix64
from retail_warehouse.session import new_run_dir

#: Bytes at a suffix's start that it is found by.
START = 32
#: Bytes of context compared by one task at a time, and the most stretches
#: that share a suffix start and are still compared in one task.
TASK_BYTES = 24 << 20
MOST_ALIKE = 50_000
_PLACE = np.uint64((1 << 28) - 1)


def _rolling(raw: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` bytes."""
    up, down = _power_tables(len(raw))
    sums = np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up)
    runs = sums[width - 1:].copy()
    runs[1:] -= sums[:len(runs) - 1]
    return mix64(runs * down[:len(runs)])


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, from running minima of blocks of that width."""
    blocks = -(-len(x) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, 1).reshape(-1)
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].reshape(-1)
    n = len(x) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _stretches(raw: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Kept suffixes: text, hash of the start, first run that keeps it, and number of such runs in a row."""
    none = np.zeros(0, np.int64)
    if len(raw) < length:
        return none, none.view(np.uint64), none, none
    hashes = _rolling(raw, START)
    kept = _least((hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), length - START + 1) & _PLACE
    text = np.searchsorted(bounds, np.arange(len(kept)), "right") - 1
    whole = np.arange(len(kept)) + length <= bounds[text + 1]
    runs = np.flatnonzero(whole)
    if not len(runs):
        return none, none.view(np.uint64), none, none
    new = np.concatenate(([True], (kept[runs][1:] != kept[runs][:-1]) | (runs[1:] != runs[:-1] + 1)))
    first = runs[new]
    return text[first], hashes[kept[first].astype(np.int64)], first - bounds[text[first]], np.diff(np.append(np.flatnonzero(new), len(runs)))


def _suffixes(length: int):
    def run(batches):
        for batch in batches:
            for lo, hi in chunks(batch.column("text")):
                raw, bounds = byte_buffer(batch.column("text").slice(lo, hi - lo))
                text, start, first, _ = _stretches(raw, bounds, length)
                yield pa.RecordBatch.from_arrays([
                    pa.array(start.view(np.int64)), batch.column("row").slice(lo, hi - lo).take(pa.array(text)),
                    pa.array(first.astype(np.int32))], ["start", "row", "first"])
    return run


def _contexts(length: int):
    """The bytes of the runs that keep each matched suffix."""
    def run(batches):
        for batch in batches:
            for lo, hi in chunks(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                raw, bounds = byte_buffer(part.column("text"))
                text, start, first, runs = _stretches(raw, bounds, length)
                matched = part.column("firsts").to_pylist()
                sets = [set(m) for m in matched]
                keep = np.array([f in sets[t] for t, f in zip(text.tolist(), first.tolist())], bool)
                text, start, first, runs = text[keep], start[keep], first[keep], runs[keep]
                data = raw.tobytes()
                at = bounds[text] + first
                yield pa.RecordBatch.from_arrays([
                    pa.array(start.view(np.int64)), part.column("row").take(pa.array(text)), pa.array(first.astype(np.int32)),
                    pa.array([data[a:a + n + length - 1] for a, n in zip(at.tolist(), runs.tolist())], pa.binary())],
                    ["start", "row", "first", "bytes"])
    return run


def _runs_of(table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``length`` bytes in the contexts: hash, context, and place in it."""
    column = table.column("bytes")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    hashes, owners, places = [], [], []
    sizes = np.array([len(b) for b in column.to_pylist()], np.int64)
    ends = np.cumsum(sizes)
    lo = 0
    while lo < len(sizes):  # parts of about a megabyte bound the temporary arrays
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + (1 << 20), "right")))
        raw = np.frombuffer(b"".join(column.slice(lo, hi - lo).to_pylist()), np.uint8)
        own = np.repeat(np.arange(lo, hi), sizes[lo:hi] - length + 1)
        begin = np.repeat(ends[lo:hi] - sizes[lo:hi] - (ends[lo] - sizes[lo]), sizes[lo:hi] - length + 1)
        count = sizes[lo:hi] - length + 1
        place = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
        hashes.append(_rolling(raw, length)[begin + place])
        owners.append(own)
        places.append(place)
        lo = hi
    return np.concatenate(hashes), np.concatenate(owners), np.concatenate(places)


def start_counts(suffixes: DataFrame) -> DataFrame:
    """(start, n): how often each start occurs; a very common one is counted in part before it is dealt out."""
    return suffixes.groupBy("start").agg(F.count(F.lit(1)).alias("n"))


@dataclass
class SuffixFamily:
    """Tables of suffixes (start, row, first), and levels, by rank, of the counts (start, n) of their starts."""

    spark: SparkSession
    suffixes: list[str] = field(default_factory=list)
    levels: dict[int, str] = field(default_factory=dict)

    def __post_init__(self):
        self.folder = new_run_dir(self.spark, "suffixes")
        self.written = 0

    def _write(self, table: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/table-{self.written}"
        table.write.parquet(path)
        return path

    def _merged(self, *levels: str) -> DataFrame:
        return self.spark.read.parquet(*levels).groupBy("start").agg(F.sum("n").alias("n"))

    def add(self, batch: DataFrame) -> None:
        """Index a batch of suffixes; levels of equal rank merge."""
        self.suffixes.append(self._write(batch))
        path, rank = self._write(start_counts(self.spark.read.parquet(self.suffixes[-1]))), 0
        while rank in self.levels:
            path = self._write(self._merged(path, self.levels.pop(rank)))
            rank += 1
        self.levels[rank] = path

    def matched(self) -> DataFrame:
        """(row, first) of all suffixes whose start occurs again in any level."""
        again = self._write(self._merged(*self.levels.values()).where("n > 1").select("start"))
        # Both sides are read from tables, so that Spark can split the join of a very common start.
        return self.spark.read.parquet(*self.suffixes).join(self.spark.read.parquet(again), "start", "left_semi").select("row", "first")


def repeated_spans(spark: SparkSession, docs: DataFrame, text_col: str = "text", length: int = 200,
                   batches: int = 2, most_alike: int = MOST_ALIKE) -> DataFrame:
    """Spans (row, start, end) of bytes covered by a string of ``length`` bytes that also starts elsewhere.

    ``docs`` has a ``row`` number, which only equal rows share. Spans of a row may overlap; the
    same document counts as elsewhere, other documents' texts never join.
    Strings are compared by 64-bit hashes among those that share a suffix
    start. Null texts and texts shorter than ``length`` have no spans.
    """
    folder = new_run_dir(spark, "repeated-text")
    source = docs.select("row", F.col(text_col).alias("text"))
    long = source.where(F.octet_length("text") >= length)
    family = SuffixFamily(spark)
    for batch in range(batches):
        family.add(long.where(F.pmod(F.xxhash64("row"), F.lit(batches)) == batch)
                   .mapInArrow(_suffixes(length), "start long, row long, first int"))
    matched = family.matched().groupBy("row").agg(F.collect_list("first").alias("firsts"))
    source.join(matched, "row").select("row", "text", "firsts").mapInArrow(
        _contexts(length), "start long, row long, first int, bytes binary").write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    crowded = contexts.groupBy("start").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_alike).select("start")
    crowded.write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    size = contexts.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0))).first()[0]

    def compared(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes, own, place = _runs_of(table, length)
        _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = np.flatnonzero(count[which] > 1)
        own, place = own[twice], place[twice]
        new = np.concatenate((np.ones(min(1, len(own)), bool), (own[1:] != own[:-1]) | (place[1:] != place[:-1] + 1)))
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(own))[:len(begin)] - 1
        first = table.column("first").to_numpy()[own[begin]].astype(np.int64)
        return pa.table({"row": table.column("row").take(pa.array(own[begin])), "start": first + place[begin],
                         "end": first + place[last] + length})

    def runs(batches_):
        for batch in batches_:
            if batch.num_rows:
                hashes, own, place = _runs_of(batch, length)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes.view(np.int64)), batch.column("row").take(pa.array(own)),
                    pa.array(batch.column("first").to_numpy()[own].astype(np.int64) + place)], ["run", "row", "start"])

    spans = (contexts.join(crowded, "start", "left_anti")
             .groupBy(F.pmod(F.xxhash64("start"), F.lit(max(1, -(-size // TASK_BYTES)))).alias("task"))
             .applyInArrow(compared, "row long, start long, end long"))
    # Starts shared by very many stretches: each run is a row, counted across tasks.
    single = contexts.join(crowded, "start", "left_semi").mapInArrow(runs, "run long, row long, start long")
    twice = single.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run")
    return spans.union(single.join(twice, "run").select("row", "start", (F.col("start") + length).alias("end")))


def _cut(batches):
    """Each text without its spans: sizes, spans removed, and the hash of what stays."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data = (text.as_py() or "").encode()
            kept, at, removed, count = sha256(), 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > at or count == 0:
                    kept.update(data[at:start])
                    count, removed, at = count + 1, removed + end - start, end
                elif end > at:
                    removed, at = removed + end - at, end
            kept.update(data[at:])
            out.append((len(data), removed, count, kept.hexdigest()))
        columns = list(zip(*out)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeated_text(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 200) -> DataFrame:
    """Per input row: bytes, bytes removed, removed spans, and the SHA-256 of the bytes that stay."""
    folder = new_run_dir(spark, "repeated-spans")
    # Told from the row itself, since the table is read several times and may be split differently each time.
    # Rows with equal ids and texts share a number, and their spans.
    rows = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    (repeated_spans(spark, rows, "text", length).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
     .write.parquet(f"{folder}/spans"))
    spans = spark.read.parquet(f"{folder}/spans")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(spans, "row", "left").select("id", "text", "spans").mapInArrow(
        _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once every 200-byte string that occurs twice is removed."""
    return without_repeated_text(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
