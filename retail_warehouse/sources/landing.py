"""Landed document files: loading, routing by name, and name times.

A landed file is one row of (file_id, shop_code, path, file_name,
modified_at, length, content). Loose files read with Spark's ``binaryFile``
source, ZIP members and rows of a stored landing table all take this shape,
so every reader downstream works on one representation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.functions import columns as C

LANDING_COLUMNS = ("file_id", "shop_code", "path", "file_name", "modified_at", "length", "content")

# File name extension (lower case) to document format.
FORMAT_BY_EXTENSION = {
    "json": "json",
    "xml": "xml",
    "edi": "edifact",
    "edifact": "edifact",
    "txt": "edifact",
}

# Document type and format pairs the warehouse reads.
SUPPORTED_PAIRS = (("receipt", "json"), ("receipt", "xml"), ("invoice", "xml"), ("invoice", "edifact"))

# Name time of a landed file: type prefix, then yyyy_MM_dd__HH:mm:ss with
# colons or underscores in the time, optionally '_' and more text, then an
# extension.
NAME_TIME_PATTERN = (
    r"(?i)^(?:receipt|invoice)_(\d{4})_(\d{2})_(\d{2})__(\d{2})[:_](\d{2})[:_](\d{2})(?:_.*)?\.[^.]*$"
)


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored landing table (Parquet) of the landing-file shape."""
    return spark.read.parquet(path)


def spread_over_cores(landing: DataFrame) -> DataFrame:
    """Landing rows spread over all cores when the scan has fewer splits.

    Parsing is the costly step and runs per input split. A landing table
    stored as one large row group is read as one split, so it is spread
    round-robin first; a large input already has more splits than cores and
    is left as it is, without a shuffle.
    """
    cores = landing.sparkSession.sparkContext.defaultParallelism
    return landing.repartition(cores) if landing.rdd.getNumPartitions() < cores else landing


def landing_from_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loose files under ``<folder>/<shop_code>/`` as landing rows.

    Uses Spark's ``binaryFile`` source; the shop is the parent folder's name
    and the file id a hash of the path and arrival time.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return landing_from_binary_rows(raw)


def landing_from_binary_rows(raw: DataFrame) -> DataFrame:
    """Rows of the ``binaryFile`` schema in the landing-file shape."""
    parts = F.split(F.col("path"), "/")
    return raw.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.element_at(parts, -2).alias("shop_code"),
        F.col("path"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )


def document_type_of(file_name) -> Column:
    name = F.lower(C._col(file_name))
    return (
        F.when(name.startswith("receipt"), F.lit("receipt"))
        .when(name.startswith("invoice"), F.lit("invoice"))
    )


def document_format_of(file_name) -> Column:
    name = C._col(file_name)
    ext = F.when(name.contains("."), F.lower(F.element_at(F.split(name, r"\."), -1)))
    expr = None
    for extension, fmt in FORMAT_BY_EXTENSION.items():
        expr = (F.when if expr is None else expr.when)(ext == F.lit(extension), F.lit(fmt))
    return expr


def route_reason(doc_type, fmt) -> Column:
    doc_type, fmt = C._col(doc_type), C._col(fmt)
    supported = None
    for t, f in SUPPORTED_PAIRS:
        cond = (doc_type == t) & (fmt == f)
        supported = cond if supported is None else supported | cond
    return (
        F.when(doc_type.isNull(), F.lit("unknown_type"))
        .when(fmt.isNull(), F.lit("unknown_format"))
        .when(~supported, F.lit("unsupported_combination"))
    )


def route_landing_files(landing: DataFrame) -> DataFrame:
    """Document type, format and reject reason of each landed file, from its name.

    Content is not inspected; the name's case never matters. Supported pairs
    are receipts in JSON or XML and invoices in XML or EDIFACT (``.edi``,
    ``.edifact`` or ``.txt``).
    """
    return (
        landing.withColumn("doc_type", document_type_of("file_name"))
        .withColumn("format", document_format_of("file_name"))
        .withColumn("reject_reason", route_reason("doc_type", "format"))
    )


def name_time(file_name) -> Column:
    """The sale time written in a landed file's name, or null.

    Accepts ``yyyy_MM_dd__HH:mm:ss`` and ``yyyy_MM_dd__HH_mm_ss``; an
    impossible date or time gives null.
    """
    name = C._col(file_name)
    parts = [F.regexp_extract(name, NAME_TIME_PATTERN, i) for i in range(1, 7)]
    text = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "),
                    parts[3], F.lit(":"), parts[4], F.lit(":"), parts[5])
    return F.when(
        name.rlike(NAME_TIME_PATTERN),
        C.zoneless_time(text, "yyyy-MM-dd HH:mm:ss"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the
# routing and name-time rules compute, used to test the DataFrame code.
ROUTED_LANDING_CTE = r"""
routed AS (
  SELECT *,
    CASE WHEN starts_with(lower(file_name), 'receipt') THEN 'receipt'
         WHEN starts_with(lower(file_name), 'invoice') THEN 'invoice' END AS doc_type,
    CASE WHEN contains(file_name, '.') THEN
      CASE lower(regexp_extract(file_name, '\.([^.]*)$', 1))
        WHEN 'json' THEN 'json' WHEN 'xml' THEN 'xml'
        WHEN 'edi' THEN 'edifact' WHEN 'edifact' THEN 'edifact' WHEN 'txt' THEN 'edifact' END
    END AS format
  FROM landing_files
), classified AS (
  SELECT *,
    CASE WHEN doc_type IS NULL THEN 'unknown_type'
         WHEN format IS NULL THEN 'unknown_format'
         WHEN NOT ((doc_type = 'receipt' AND format IN ('json', 'xml'))
                OR (doc_type = 'invoice' AND format IN ('xml', 'edifact'))) THEN 'unsupported_combination'
    END AS reject_reason
  FROM routed
)"""

ROUTE_LANDING_FILES_SQL = "WITH" + ROUTED_LANDING_CTE + """
SELECT file_id, shop_code, doc_type, format, reject_reason FROM classified"""

NAME_TIME_CTE = r"""
named AS (
  SELECT * EXCLUDE (p),
    CASE WHEN regexp_full_match(file_name,
      '(?i)(receipt|invoice)_(\d{4})_(\d{2})_(\d{2})__(\d{2})[:_](\d{2})[:_](\d{2})(_.*)?\.[^.]*')
    THEN try_strptime(p.y || '-' || p.mo || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' || p.s,
                      '%Y-%m-%d %H:%M:%S')
    END AS name_time
  FROM (SELECT *, regexp_extract(file_name,
          '(?i)^(?:receipt|invoice)_(\d{4})_(\d{2})_(\d{2})__(\d{2})[:_](\d{2})[:_](\d{2})',
          ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
        FROM landing_files)
)"""
