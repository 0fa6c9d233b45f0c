"""Shop databases and catalog files: typing, CSV round trips, seeding, JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.session import path_exists
from retail_warehouse.functions import columns as C

CATALOG_COLUMNS = ("shoe_id", "shoe_brand", "shoe_model_name", "shoe_category", "shoe_price", "currency")
CATALOG_DDL = (
    "shoe_id string, shoe_brand string, shoe_model_name string, shoe_category string, "
    "shoe_price decimal(10,2), currency string"
)
# Currency of a catalog file that has no currency column.
DEFAULT_CURRENCY = "EUR"
PRICE_SHAPE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"


def read_catalog_csv(raw: DataFrame) -> DataFrame:
    """Typed catalog from raw CSV rows (all text, as read without inference).

    Identical repeated lines count once; empty text becomes null. The price
    is trimmed and a decimal comma read as a point; anything that is not a
    number with at most two decimals becomes null.
    """
    rows = raw.distinct()
    has_currency = "currency" in raw.columns
    price = F.regexp_replace(F.regexp_replace("shoe_price", r"(?U)^\s+|\s+$", ""), ",", ".")
    out = []
    for n in CATALOG_COLUMNS:
        if n == "shoe_price":
            out.append(F.when(price.rlike(PRICE_SHAPE), price.try_cast("decimal(10,2)")).alias(n))
        elif n == "currency" and not has_currency:
            out.append(F.lit(DEFAULT_CURRENCY).alias(n))
        else:
            out.append(C.blank_to_null(n).alias(n))
    return rows.select(*out)


def load_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """A headed catalog CSV file read as text, ready for ``read_catalog_csv``."""
    return (
        spark.read.option("header", "true").option("inferSchema", "false")
        .option("multiLine", "true").option("escape", '"').csv(path)
    )


def export_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Write the typed catalog as one headed CSV file.

    Prices have a point and two decimals; a null is an empty field; fields
    with a comma, quote or newline are quoted with inner quotes doubled. A
    catalog is one row per model, so a single output file stays small.
    """
    text = catalog.select(
        *[F.col(n).cast("string").alias(n) if n != "shoe_price" else
          F.col(n).cast("decimal(10,2)").cast("string").alias(n) for n in CATALOG_COLUMNS]
    )
    (
        text.coalesce(1).write.mode("errorifexists")
        .option("header", "true").option("escape", '"').option("nullValue", "")
        .option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false").csv(path)
    )


def table_state(spark: SparkSession, path: str) -> str:
    """``missing``, ``empty`` or ``filled`` for a Parquet table folder."""
    if not path_exists(spark, path):
        return "missing"
    return "empty" if spark.read.parquet(path).isEmpty() else "filled"


def seed_if_empty(spark: SparkSession, path: str, seed: DataFrame) -> DataFrame:
    """Create the catalog table at ``path`` if missing; fill it only when empty.

    An existing table with rows is left as it is, even if the seed differs,
    so running it twice gives the same table as running it once.
    """
    state = table_state(spark, path)
    typed = seed.select(*[F.col(n).cast(t) for n, t in (
        ("shoe_id", "string"), ("shoe_brand", "string"), ("shoe_model_name", "string"),
        ("shoe_category", "string"), ("shoe_price", "decimal(10,2)"), ("currency", "string"))])
    if state == "missing":
        spark.createDataFrame([], CATALOG_DDL).write.mode("errorifexists").parquet(path)
        state = "empty"
    if state == "empty":
        typed.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, split_column: str | None = None,
    lower: int | None = None, upper: int | None = None, partitions: int = 8,
    predicates: list[str] | None = None, properties: dict | None = None,
) -> DataFrame:
    """Full scan of a database table, split into parallel ranges.

    A numeric or date ``split_column`` with bounds gives Spark range
    partitions; ``predicates`` (one WHERE clause per partition, together
    covering every row exactly once) split text keys. Rows, names and types
    arrive unchanged.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if split_column is not None:
        return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def hash_range_predicates(column: str, partitions: int) -> list[str]:
    """WHERE clauses splitting a text key into ``partitions`` disjoint parts.

    Uses the first character's code modulo the part count, plus one clause
    for nulls, so every row falls in exactly one part.
    """
    parts = [f"{column} <> '' AND MOD(ASCII(SUBSTR({column}, 1, 1)), {partitions}) = {i}" for i in range(partitions)]
    return parts + [f"{column} IS NULL OR {column} = ''"]
