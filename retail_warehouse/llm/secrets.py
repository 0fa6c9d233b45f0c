"""Credentials in texts, with weak candidates confirmed by the parts around them.

Passwords after a keyword, access identifiers and long hexadecimal strings
are reported wherever they stand. A bare random-looking value and a short
password after a keyword are weak candidates: they are reported only if an
access identifier or a user name lies in the same scope, as the parts of one
credential do. Any secret completes a credential this way; the name and a
service address in its scope are then reported with it. Everything here is
made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A credential's parts lie within this many characters of one another.
SCOPE = 200

_AFTER_KEYWORD = r"""["']?\x20*[:=]\x20*["']?"""
#: Kinds in reporting order: pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (rf"(?i:(password|passwd|secret|token|api_?key)){_AFTER_KEYWORD}([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "user": (rf"(?i:(access_?key_?id|client_?id|user_?name|login)){_AFTER_KEYWORD}([A-Za-z0-9_.@-]+)", 2, 3),
    "value": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}", 0, 32),
    "endpoint": (r"""https?://[^\s"'<>]+""", 0, 10),
}
BASE = ("assign", "access", "hex")
#: All kinds in reporting order; ``secret`` is like ``assign``, but too short to be reported without company.
KINDS = (*PATTERNS, "secret")


def _parts(text: Column, kind: str) -> Column:
    """Of each match in order: its kind, the characters since the last match, its length, and whether it counts."""
    pattern, group, least = PATTERNS[kind]
    rx = F.lit(pattern)
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, rx, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, rx, F.lit(group)).alias("value"),
        F.split(text, pattern, -1).alias("gap"))
    parts = F.transform(zipped, lambda p: F.struct(
        F.lit(kind).alias("kind"), F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("length"),
        (F.length(p["value"]) >= least).alias("counts")))
    return F.when(text.rlike(pattern), parts).otherwise(F.array().cast(
        "array<struct<kind:string,gap:int,length:int,counts:boolean>>"))


def credential_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, kind, start, end) per credential part to report.

    Positions count characters from 0, ``end`` exclusive. Matches of a kind do
    not overlap; spans of different kinds may. Kinds are those of ``KINDS``;
    ``user``, ``value``, ``endpoint`` and ``secret`` appear only as parts of a
    linked credential. A null or empty text has none. Rows with equal ids
    and texts count once; a null id is kept as an id of its own.
    """
    text = F.col("text")
    found = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .select("id", F.xxhash64("text").alias("print"), F.posexplode(F.concat(*(_parts(text, k) for k in PATTERNS))).alias("n", "p"))
        .select("id", "print", "n", "p.*").where("length IS NOT NULL").distinct()
    )
    so_far = Window.partitionBy("id", "print", "kind").orderBy("n")
    kind = F.when(F.col("counts"), F.col("kind")).when(F.col("kind") == "assign", "secret")
    spans = (
        found.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .select("id", "print", kind.alias("kind"), (F.col("end") - F.col("length")).alias("start"), "end").where("kind IS NOT NULL")
    )
    # Interval join: a name lies in every stretch of text within its scope, any other part in every one it touches.
    def placed(parts: DataFrame, around: int) -> DataFrame:
        first, last = F.floor((F.col("start") - around) / SCOPE), F.floor((F.col("end") + around) / SCOPE)
        return parts.withColumn("first", first).withColumn("stretch", F.explode(F.sequence(first, last)))

    names = placed(spans.where(F.col("kind").isin("access", "user")), SCOPE).select(
        "id", "print", F.col("kind").alias("name"), F.col("start").alias("name_start"), F.col("end").alias("name_end"),
        F.col("first").alias("name_first"), "stretch")
    others = placed(spans.where(F.col("kind").isin("value", "assign", "secret", "endpoint")), 0)
    linked = (
        others.join(names, (others["id"].eqNullSafe(names["id"])) & (others["print"] == names["print"])
                    & (others["stretch"] == names["stretch"]))
        .where(others["stretch"] == F.greatest("first", "name_first"))  # a pair counts in the first stretch it shares
        .where((F.col("start") - F.col("name_end") <= SCOPE) & (F.col("name_start") - F.col("end") <= SCOPE))
        .select(others["id"], others["print"], "kind", "start", "end", "name", "name_start", "name_end")
    )
    complete = linked.groupBy("id", "print", "name", "name_start", "name_end").agg(
        F.max(F.col("kind") != "endpoint").alias("whole"), F.collect_set(F.struct("kind", "start", "end")).alias("parts")).where("whole")
    added = complete.select("id", F.explode(F.concat("parts", F.array(F.struct(
        F.col("name").alias("kind"), F.col("name_start").alias("start"), F.col("name_end").alias("end"))))).alias("s"))
    return (spans.where(F.col("kind").isin(*BASE)).select("id", "kind", "start", "end")
            .union(added.select("id", "s.kind", "s.start", "s.end")).distinct().withColumnRenamed("id", id_col))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the credentials that need no company, and all spans as text.

    ``spans`` lists kind:start:end by start, comma-joined; ``base_sha256`` is
    the SHA-256 of that list for the three kinds that are always reported.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = credential_spans(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
        "start", order.alias("order"), "end", "kind"))).alias("spans"))
    base = F.filter("spans", lambda s: s["order"] <= len(BASE))

    def written(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id").join(spans, "doc_id", "left").select(
        "doc_id", *map(count, BASE), F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
