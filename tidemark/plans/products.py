"""Jobs over the product dimension and its mutation requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import apply_mutations, conform_payload, mutation_versions
from tidemark.operators.joins import lookup_join
from tidemark.operators.lookup import lookup_with_reload
from tidemark.operators.sequence import with_busy_apart
from tidemark.session import enough_tasks, new_work_dir, written
from tidemark.sources.feeds import behavior_once
from tidemark.sources.tables import SCHEMAS, read_table, table_path
from tidemark.sources.topic import read_topic

PRODUCT_FIELDS = ["title", "price", "category_id"]


def filtered_scan(products: DataFrame, categories=(17, 18), max_price: float = 20.0) -> DataFrame:
    """Projection and AND-ed filters expressed declaratively, so Parquet receives
    the pushed filters and reads only the three columns."""
    return (products.where(F.col("category_id").isin(*categories) & (F.col("price") < F.lit(max_price).cast("decimal(10,2)"))
                           & F.col("title").isNotNull())
                    .select("item_id", "title", "price"))


def product_filtered_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed product scan: category 17 or 18, price under 20.00, with a title."""
    return filtered_scan(read_table(spark, base_dir, "product_dim"))


PRODUCT_FILTERED_SCAN_SQL = """
SELECT item_id, title, price FROM product_dim
WHERE category_id IN (17, 18) AND price < 20.00 AND title IS NOT NULL
"""


def behavior_with_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every behaviour message with the current product row (left lookup join)."""
    b = behavior_once(read_table(spark, base_dir, "user_behavior"))
    p = read_table(spark, base_dir, "product_dim").select("item_id", "title", "brand", "price")
    j = lookup_join(b, p, ["item_id"])
    return j.select("src_partition", "src_offset", "user_id", "item_id", "behavior", "title", "brand", "price")


BEHAVIOR_WITH_PRODUCT_SQL = """
SELECT b.src_partition, b.src_offset, b.user_id, b.item_id, b.behavior, p.title, p.brand, p.price
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior) b
LEFT JOIN product_dim p ON p.item_id = b.item_id
"""


def behavior_brand_or_na(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour messages with the item's brand, or 'NA' when the item has no dimension row."""
    b = behavior_once(read_table(spark, base_dir, "user_behavior"))
    p = read_table(spark, base_dir, "product_dim").select("item_id", "brand")
    j = lookup_join(b, p, ["item_id"], default={"brand": "NA"})
    return j.select("src_partition", "src_offset", "item_id", "brand")


BEHAVIOR_BRAND_OR_NA_SQL = """
SELECT b.src_partition, b.src_offset, b.item_id, CASE WHEN p.item_id IS NULL THEN 'NA' ELSE p.brand END AS brand
FROM (SELECT DISTINCT ON (src_partition, src_offset) * FROM user_behavior) b
LEFT JOIN product_dim p ON p.item_id = b.item_id
"""


def conform_mutation_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mutation's JSON payload mapped onto the product columns by name."""
    m = conform_payload(read_table(spark, base_dir, "product_mutations"))
    return m.select("mutation_seq", "title", "price", "category_id", "missing", "error")


def _change_requests(spark, base_dir):
    return read_table(spark, base_dir, "product_dim"), conform_payload(read_table(spark, base_dir, "product_mutations"))


def _applied(spark, base_dir):
    base, m = _change_requests(spark, base_dir)
    return apply_mutations(base, m, "item_id", "mutation_seq", "mutated_at", PRODUCT_FIELDS, ["brand"])


def apply_product_mutations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product table after applying the mutation requests in order, written as a new table.

    Requests that can't be applied go to an error table with their reason.
    """
    table, rejected = _applied(spark, base_dir)
    written(rejected.select("mutation_seq", "item_id", "op", "reason"), "rejected_mutations")
    return written(table.select("item_id", "category_id", "title", "brand", "price", "updated_at"), "products")


def rejected_product_mutations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutation requests that cannot be applied, each with the first failing check, written to an error table."""
    _, rejected = _applied(spark, base_dir)
    return written(rejected.select("mutation_seq", "item_id", "op", "reason"), "rejected_mutations")


def behavior_product_lookup(spark: SparkSession, base_dir: str, keep_ms: int = 300_000) -> DataFrame:
    """Behaviour messages with the product row that a keyed lookup serves, reloaded after five minutes.

    The topic is read as a stream; the product table changes meanwhile by the
    accepted mutation requests.
    """
    work = new_work_dir(spark, "product_lookup")
    columns = ["src_partition", "src_offset", "item_id", "ts_ms"]
    stream = read_topic(spark, table_path(base_dir, "user_behavior"), SCHEMAS["user_behavior"]).select(*columns)
    (stream.writeStream.format("parquet").option("checkpointLocation", os.path.join(work, "checkpoint"))
     .trigger(availableNow=True).start(os.path.join(work, "messages")).awaitTermination())
    arrived = spark.read.schema("src_partition int, src_offset long, item_id long, ts_ms long").parquet(os.path.join(work, "messages"))
    tasks = enough_tasks(arrived)
    arrived = arrived.where(F.col("item_id").isNotNull() & F.col("ts_ms").isNotNull())
    base, requests = _change_requests(spark, base_dir)
    changed = mutation_versions(base, requests, "item_id", "mutation_seq", "mutated_at", PRODUCT_FIELDS, ["brand"])
    first = base.select("item_id", F.lit(-1).cast("long").alias("mutation_seq"), F.lit(None).cast("timestamp").alias("mutated_at"),
                        "title", "price", F.lit(False).alias("deleted"))
    versions = first.unionByName(changed.select(*first.columns)).withColumn(
        "at", F.coalesce(F.unix_micros("mutated_at"), F.lit(-(1 << 62))))

    def serve(arrived: DataFrame, versions: DataFrame, whole: bool) -> DataFrame:
        if whole:
            messages, versions = behavior_once(arrived, "item_id", tasks=tasks), versions.repartition(tasks, "item_id")
        else:
            messages = behavior_once(arrived, tasks=tasks)
        return lookup_with_reload(messages, versions, "item_id", "ts_ms", ["src_partition", "src_offset"], "at", "mutation_seq",
                                  ["title", "price"], keep_ms, whole)

    served = with_busy_apart(serve, "item_id", arrived, versions, tasks=tasks)
    return served.select("src_partition", "src_offset", "item_id", "title", "price", "loaded_ms")
