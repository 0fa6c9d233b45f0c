"""Customer and buyer identity across the merged shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_warehouse.operators.components import connected_components

# Unicode white space at either end of a text.
SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def normalized_email(c) -> F.Column:
    """Email with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, SURROUNDING_SPACE, ""))


def merge_client_accounts(clients: DataFrame) -> DataFrame:
    """One customer per normalized email, with the earliest account's identity."""
    earliest = F.min(F.struct(
        F.col("client_acc_created_at").isNull().alias("no_date"),
        F.col("client_acc_created_at").alias("created"),
        F.col("client_id").alias("client_id"),
        F.col("client_first_name").alias("first"),
        F.col("client_last_name").alias("last"),
    ))
    return clients.groupBy(normalized_email("client_email").alias("email")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.array_sort(F.collect_set("shop_code")).alias("shops"),
        F.min("client_acc_created_at").alias("first_created"),
        earliest.alias("e"),
    ).select(
        "email", "accounts", "shops", "first_created",
        F.col("e.client_id").alias("client_id"),
        F.col("e.first").alias("client_first_name"),
        F.col("e.last").alias("client_last_name"),
    )


def client_segments(clients: DataFrame) -> DataFrame:
    """Segments of the merged client base for joint marketing.

    One row per customer (normalized email): an account-age band (years since
    the first account, measured at the newest account date in the data), the
    country of the earliest account and a reach band (accounts in one shop or
    several), so that each segment can be addressed.
    """
    merged = clients.groupBy(normalized_email("client_email").alias("email")).agg(
        F.min("client_acc_created_at").alias("first_created"),
        F.count_distinct("shop_code").alias("shops"),
        F.min(F.struct(F.col("client_acc_created_at").isNull(), "client_acc_created_at", "client_id",
                       "client_country")).getField("client_country").alias("country"),
    )
    as_of = clients.agg(F.max("client_acc_created_at").alias("d")).first()["d"]
    years = F.floor(F.months_between(F.lit(as_of), F.col("first_created")) / 12)
    age = (
        F.when(F.col("first_created").isNull(), F.lit("unknown"))
        .when(years < 1, F.lit("new"))
        .when(years < 3, F.lit("established"))
        .otherwise(F.lit("loyal"))
    )
    reach = F.when(F.col("shops") > 1, F.lit("multi_shop")).otherwise(F.lit("single_shop"))
    return merged.select(
        "email", age.alias("account_age"), F.coalesce("country", F.lit("unknown")).alias("country"), reach.alias("reach"))


def buyer_link_keys(dim_buyer: DataFrame) -> DataFrame:
    """(buyer_id, key) for each value that links buyer records.

    Keys are the tax ids (VAT, EORI, REGON), each tagged with its kind, and
    the name trimmed, with inner white space collapsed and lower-cased.
    """
    name = F.lower(F.regexp_replace(F.regexp_replace("buyer_name", SURROUNDING_SPACE, ""), r"(?U)\s+", " "))
    keys = F.array(
        F.when(F.col("buyer_vat").isNotNull(), F.concat(F.lit("vat:"), "buyer_vat")),
        F.when(F.col("buyer_eori").isNotNull(), F.concat(F.lit("eori:"), "buyer_eori")),
        F.when(F.col("buyer_regon").isNotNull(), F.concat(F.lit("regon:"), "buyer_regon")),
        F.when(F.col("buyer_name").isNotNull(), F.concat(F.lit("name:"), name)),
    )
    return dim_buyer.select("buyer_id", F.explode(keys).alias("key")).where(F.col("key").isNotNull()).distinct()


def link_buyer_identities(spark: SparkSession, dim_buyer: DataFrame) -> DataFrame:
    """Groups of buyer records linked by shared keys, links being transitive.

    Each record is linked to the smallest record of each of its keys, so a
    key shared by many records adds one edge per record instead of one per
    pair. Chains of any length are followed to their end.
    """
    keys = buyer_link_keys(dim_buyer)
    first = keys.groupBy("key").agg(F.min("buyer_id").alias("first"))
    groups = connected_components(spark, keys.join(first, "key").select("buyer_id", "first"))
    labels = dim_buyer.select("buyer_id").join(groups.withColumnRenamed("node", "buyer_id"), "buyer_id", "left").select(
        "buyer_id", F.coalesce("component", "buyer_id").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("buyer_id", "group_id", "group_size")


# Reference SQL (DuckDB, tables as views under their names) of the client
# merge, used to test it.
MERGE_CLIENT_ACCOUNTS_SQL = r"""
SELECT lower(regexp_replace(client_email, '^\s+|\s+$', '', 'g')) AS email,
       count(*) AS accounts, list_sort(list_distinct(list(shop_code))) AS shops,
       min(client_acc_created_at) AS first_created,
       arg_min(client_id, (client_acc_created_at IS NULL, client_acc_created_at, client_id)) AS client_id,
       arg_min(client_first_name, (client_acc_created_at IS NULL, client_acc_created_at, client_id)) AS client_first_name,
       arg_min(client_last_name, (client_acc_created_at IS NULL, client_acc_created_at, client_id)) AS client_last_name
FROM client_accounts GROUP BY 1"""
