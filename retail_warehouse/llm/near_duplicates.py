"""Near duplicates by an inverted join of MinHash signature coordinates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_warehouse.llm.text import chunks, shingle_hashes, word_hashes
from retail_warehouse.operators.components import connected_components
from retail_warehouse.session import new_run_dir

#: Signature length, and how many coordinates two documents must share to be
#: compared in full. At the least linked similarity of 0.75 a pair shares 48
#: on average; it shares fewer than 35 about once in 10,000 pairs.
COORDINATES = 64
LEAST_MATCHES = 35

#: Up to this many documents with a possible partner are sent to every task
#: as a list of ids (8 bytes each); beyond it the texts are joined by id.
BROADCAST_IDS = 1_000_000

#: Documents of a posting list that all others in it meet first.
HEADS = 4

#: Columns of 64 bits that sketch which shingles a document holds.
MARKS = [f"marks_{i}" for i in range(16)]

_MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for lo, hi in chunks(texts):
        words, at = word_hashes(texts.slice(lo, hi - lo))
        for i in range(hi - lo):
            s = shingle_hashes(words[at[i]:at[i + 1]], width)
            s.sort()
            yield s[np.concatenate(([True], s[1:] != s[:-1]))] if len(s) else s


def _signed(width: int):
    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            sets = _shingle_sets(texts, width)
            for lo, hi in chunks(texts):
                part = [next(sets) for _ in range(lo, hi)]
                sizes = np.array([len(s) for s in part], np.int64)
                full = np.flatnonzero(sizes)
                flat = np.concatenate(part)
                marks = np.zeros((2, hi - lo), np.uint64)
                signature = np.zeros((len(full), COORDINATES), np.uint32)
                if len(full):
                    starts = (np.cumsum(sizes) - sizes)[full]
                    for k, m in enumerate(_MULTIPLIERS):
                        signature[:, k] = np.minimum.reduceat((flat * m) >> np.uint64(32), starts)
                    marks[0, full] = np.add.reduceat(flat, starts)
                    marks[1, full] = np.bitwise_xor.reduceat(flat * _MULTIPLIERS[0] ^ (flat >> np.uint64(29)), starts)
                offsets = np.concatenate(([0], np.cumsum((sizes > 0) * COORDINATES))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(lo, hi - lo), pa.array(sizes),
                    pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(signature.reshape(-1).view(np.int32))),
                ], ["id", "n", "set_a", "set_b", "signature"])
    return run


def _marks(shingles: np.ndarray) -> np.ndarray:
    """One bit for each shingle, by its hash."""
    bits = np.zeros(64 * len(MARKS), bool)
    bits[(shingles * _MULTIPLIERS[1] >> np.uint64(32)) % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def _sets_of(width: int):
    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            sets = _shingle_sets(texts, width)
            for lo, hi in chunks(texts):
                part = [next(sets) for _ in range(lo, hi)]
                marks = np.stack([_marks(s) for s in part], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array([s.tobytes() for s in part], pa.binary()), *map(pa.array, marks)],
                    ["id", "shingles", *MARKS])
    return run


def _held_by_both(n: str, marks: list[str], other: list[str]) -> Column:
    """The most shingles a document of ``n`` can share: each of its marks that the other lacks is one it does not."""
    missing = [F.bit_count(F.col(a).bitwiseAND(F.bitwise_not(F.col(b)))) for a, b in zip(marks, other)]
    return F.col(n) - reduce(lambda x, y: x + y, missing)


def _single_shingles(batches):
    """One row per document and shingle, from the sets as stored."""
    for batch in batches:
        for i, shingles in enumerate(batch.column(1)):
            flat = np.frombuffer(shingles.as_buffer(), np.int64)
            ids = batch.column(0).take(pa.array(np.full(len(flat), i)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(flat)], ["id", "shingle"])


def _confirm(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")  # merges the two sorted runs
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose sets of word shingles overlap by ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set of
    ``width``-word shingles), ``component_id`` (smallest id reachable over
    links) and ``kept`` (whether it is that document).

    Method: documents with equal sets collapse to the smallest id. The rest
    is posted under each (coordinate, value) pair of its MinHash signature.
    Coordinates nobody shares are skipped; since a link needs
    ``LEAST_MATCHES`` common coordinates, a document is merged only under
    its rarest shared values (prefix filter), and not at all if it shares too
    few. Pairs that reach the match threshold are confirmed on full sets.

    Groups of thousands of near copies never meet pair by pair: every
    document first meets the ``HEADS`` most central documents of each posting
    list, those whose signatures collide most often with all others, as an
    original's do with its edited copies. Only documents that are not yet
    connected to the bulk of a list meet the others in it, and only those
    that can link: shingles found in no other document bound what a
    document can share with any partner, and a sketch of both sets bounds
    what two documents can share.

    A text that is null or without words has an empty set and is linked with
    nothing. Fewer than ``width`` words count as one shingle. Rows with equal
    ids are one node of the graph; a null id stays alone, with a null
    component, and is kept.
    """
    folder = new_run_dir(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sets = written(source.mapInArrow(
        _signed(width), f"id {id_type}, n long, set_a long, set_b long, signature array<int>"), "sets")
    firsts = written(
        sets.where("n > 0 AND id IS NOT NULL").groupBy("n", "set_a", "set_b")
        .agg(F.min(F.struct("id", "signature")).alias("first")).select("n", "set_a", "set_b", "first.*"), "firsts")

    # Postings: only values that at least two documents share.
    posts = firsts.select("id", "n", F.posexplode("signature").alias("k", "v")).select(
        "id", "n", (F.col("k") * F.lit(1 << 32) + F.col("v")).alias("key"))
    shared = posts.groupBy("key").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    rarest = Window.partitionBy("id").orderBy("docs", "key")
    posted = written(
        posts.join(shared, "key")
        .withColumn("nth", F.row_number().over(rarest))
        .withColumn("of", F.count(F.lit(1)).over(Window.partitionBy("id")))
        .withColumn("collisions", F.sum("docs").over(Window.partitionBy("id")))
        .where(F.col("nth") <= F.col("of") - (LEAST_MATCHES - 1))
        .select("key", "id", "n", "collisions"), "posted")

    active = posted.select("id").distinct()
    few = active.count() <= BROADCAST_IDS
    active = F.broadcast(active) if few else active
    signatures = written(firsts.select("id", "n", "signature").join(active, "id", "left_semi"), "signatures")
    wanted = written(source.join(active, "id", "left_semi").mapInArrow(
        _sets_of(width), f"id {id_type}, shingles binary, {', '.join(f'{m} long' for m in MARKS)}").dropDuplicates(["id"]), "shingles")

    def matched(pairs: DataFrame) -> DataFrame:
        """Of pairs (a, b), those whose signatures agree often enough, with how often."""
        one = signatures.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("signature").alias("sa"))
        two = signatures.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("signature").alias("sb"))
        same = F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
        return (pairs.join(one, "a").join(two, "b")
                .where(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent)
                .select("a", "b", same.alias("matches")).where(F.col("matches") >= LEAST_MATCHES))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Of pairs (a, b), those linked by their full sets."""
        return (pairs.select("a", "b")
                .join(wanted.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
                .join(wanted.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
                .select("a", "b", "x", "y")
                .mapInArrow(_confirm(percent), f"a {id_type}, b {id_type}"))

    def grouped(links: DataFrame) -> DataFrame:
        return connected_components(spark, links)

    # First, a few central documents of each list stand for it, one from each share of its ids.
    heads = posted.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(HEADS))).agg(
        F.max(F.struct("collisions", F.col("id").alias("head"))).alias("h")).select("key", "h")
    meets = written(matched(
        posted.join(heads, "key").select(F.least("id", "h.head").alias("a"), F.greatest("id", "h.head").alias("b"))
        .where("a <> b").distinct()), "meets")
    best = (meets.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), "matches", "a", "b"), F.struct(F.col("b").alias("id"), "matches", "a", "b"))).alias("e"))
        .groupBy("e.id").agg(F.max(F.struct("e.matches", "e.a", "e.b")).alias("m")).select("m.a", "m.b").distinct())
    links = written(confirmed(best), "links-0")
    groups = grouped(links)

    def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs whose two documents are not connected yet."""
        for c in ("a", "b"):
            pairs = pairs.join(groups.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")), c, "left")
        return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")

    links = written(links.union(confirmed(apart(meets, groups))), "links-1")
    groups = grouped(links)

    # Then whoever is outside a list's largest group meets the others in it.
    members = written(
        posted.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("key", "id", "n", F.coalesce("component", "id").alias("component")), "members")
    bulk = (members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("docs"), F.min("n").alias("least"))
            .groupBy("key").agg(F.max(F.struct("docs", "component")).alias("most"), F.count(F.lit(1)).alias("groups"),
                                F.min("least").alias("least"))
            .where("groups > 1").select("key", "least", F.col("most.component").alias("bulk")))
    members = members.join(bulk, "key")
    lone = (wanted.select("id", "shingles").join(members.select("id").distinct(), "id", "left_semi")
            .mapInArrow(_single_shingles, f"id {id_type}, shingle long")
            .groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"), F.min("id").alias("id")).where("docs = 1")
            .groupBy("id").agg(F.count(F.lit(1)).alias("lone")))
    # A link needs (100 + percent) * shared >= percent * (n + nx), and shared is at most n - lone:
    # this bounds the size of a document's partners.
    members = written(
        members.join(wanted.select("id", *MARKS), "id").join(lone, "id", "left").withColumn("widest", F.floor(
            (F.col("n") - F.coalesce("lone", F.lit(0))) * (100 + percent) / percent + F.lit(1e-6)) - F.col("n"))
        .where("widest >= least").drop("lone", "least"), "able")
    outside = members.where("component <> bulk").select(
        "key", F.col("id").alias("x"), F.col("n").alias("nx"), F.col("component").alias("cx"), F.col("widest").alias("wx"),
        *[F.col(m).alias(f"x_{m}") for m in MARKS])
    x_marks = [f"x_{m}" for m in MARKS]
    most = F.least(_held_by_both("n", MARKS, x_marks), _held_by_both("nx", x_marks, MARKS))
    rest = (outside.join(members.drop("collisions"), "key")
            .where("cx <> component AND (component = bulk OR x < id) AND n <= wx AND nx <= widest")
            .where(F.least("n", "nx") * 100 >= F.greatest("n", "nx") * percent)
            .where(most * (100 + percent) >= (F.col("n") + F.col("nx")) * percent)
            .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct())
    rest = rest.join(meets, ["a", "b"], "left_anti")
    links = written(links.union(confirmed(matched(rest))), "links-2")
    groups = grouped(links)

    firsts = firsts.select("n", "set_a", "set_b", F.col("id").alias("first"))
    return (
        sets.select("id", "n", "set_a", "set_b").join(firsts, ["n", "set_a", "set_b"], "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")))
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
