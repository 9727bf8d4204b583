"""Jobs over order lines (``order_items``): JSON exports and the (orderId, line_no) key check."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.operators.keys import tag_keys
from itemflow.operators.projection import apply_mapping
from itemflow.runtime import new_run_dir
from itemflow.sinks.files import read_json, write_json
from itemflow.sources.tables import read_table

ID_SCHEMA = T.StructType([T.StructField("orderId", T.StringType()), T.StructField("itemId", T.StringType())])
FLAGGED_SCHEMA = T.StructType([*ID_SCHEMA.fields, T.StructField("flag", T.StringType())])

# Reference SQL (DuckDB): the exported ids, duplicates kept.
ORDER_ITEM_IDS_SQL = "SELECT orderId, itemId FROM order_items"
# Reference SQL (DuckDB): the ids with the line flag that names their folder.
ORDER_ITEM_FLAGGED_SQL = "SELECT orderId, itemId, flag FROM order_items"
# Reference SQL (DuckDB): key check of order lines.
ORDER_ITEM_KEY_CHECK_SQL = """
SELECT orderId, itemId, line_no, flag,
       CASE WHEN orderId IS NULL OR orderId = '' OR line_no IS NULL OR line_no = '' THEN 'missing_key'
            WHEN count(*) OVER (PARTITION BY orderId, line_no) > 1 THEN 'duplicate_key'
            ELSE 'valid' END AS status
FROM order_items
"""

# Reference SQL (DuckDB): the ten items most often ordered together with each item.
ORDER_ITEM_COMPANIONS_SQL = """
WITH held AS (SELECT DISTINCT orderId, translate(trim(itemId, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS item
              FROM order_items WHERE orderId <> '' AND trim(itemId, ' ') <> ''),
pairs AS (SELECT a.item, b.item AS companion, count(*) AS n_orders
          FROM held a JOIN held b ON a.orderId = b.orderId AND a.item <> b.item GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY n_orders DESC, companion) AS rank FROM pairs)
SELECT item, rank, companion, n_orders, n_orders / (SELECT count(*) FROM held h WHERE h.item = ranked.item) AS share
FROM ranked WHERE rank <= 10
"""

#: Items of an order that one task pairs with each other or with as many others of it.
ITEMS_PER_BLOCK = 1_000

# The export's field mapping: (source, source type, target, target type), names keep their case.
ID_MAPPING = [("orderId", "string", "orderId", "string"), ("itemId", "string", "itemId", "string")]


def export_ids(df: DataFrame, path: str, partition_keys: Sequence[str] = ()) -> list[str]:
    """Write orderId and itemId (plus any partition keys) as JSON Lines; NULL members omitted."""
    mapping = ID_MAPPING + [(k, "string", k, "string") for k in partition_keys]
    return write_json(apply_mapping(df, mapping), path, partition_by=partition_keys)


def order_item_export(spark: SparkSession, tables_dir: str, *, output_path: str | None = None,
                      partition_keys: Sequence[str] = ()) -> DataFrame:
    """Export order and item ids of every order line as JSON Lines, duplicates kept."""
    out = output_path or new_run_dir(spark, "order_item_export")
    files = export_ids(read_table(spark, tables_dir, "order_items"), out, partition_keys)
    schema = T.StructType([*ID_SCHEMA.fields, *[T.StructField(k, T.StringType()) for k in partition_keys]])
    return read_json(spark, out, schema, files, partition_keys)


def order_item_partitioned_export(spark: SparkSession, tables_dir: str, *,
                                  output_path: str | None = None) -> DataFrame:
    """Export order and item ids as JSON Lines, one folder per line flag."""
    return order_item_export(spark, tables_dir, output_path=output_path, partition_keys=["flag"])


def order_item_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each order line whose key (orderId, line_no) is missing or repeated."""
    return tag_keys(read_table(spark, tables_dir, "order_items"), ["orderId", "line_no"])


def _pairs_of_orders(held: DataFrame) -> DataFrame:
    """Every ``(item, companion)`` of each order in ``held(orderId, item)``, the smaller item first."""
    sizes = held.groupBy("orderId").agg(F.count("*").alias("n"))
    large = sizes.where(F.col("n") > ITEMS_PER_BLOCK).withColumn("blocks", F.ceil(F.col("n") / ITEMS_PER_BLOCK)).drop("n")
    block = F.when(F.col("blocks").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("item"), "blocks"))
    placed = held.join(large, "orderId", "left").withColumn("block", block)
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    met = placed.withColumn("other", others).select(
        "orderId", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "item", "block")
    facing = met.select("orderId", "low", "high", F.col("item").alias("companion"), F.col("block").alias("facing_block"))
    # where two different blocks meet, only pairs across them count: those within one have a place of their own
    return (met.join(facing, ["orderId", "low", "high"]).where("item < companion and (low = high or block <> facing_block)")
            .select("item", "companion"))


def companions(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per item, the ``k`` items that most orders hold beside it, ties in code-point order.

    An order's items are paired in one direction only and the counts mirrored afterwards, which halves the
    rows that are counted.  An item ordered very often meets many orders but each of them is small, and
    its pairs are summed before they are shuffled.  An order of very many items, such as one that stands for a
    missing id, is cut into blocks of items, and each two blocks meet in a place of their own.
    """
    item = F.translate(F.trim("itemId"), ascii_lowercase, ascii_uppercase)
    held = lines.select("orderId", item.alias("item")).where("orderId <> '' and item <> ''").distinct()
    pairs = _pairs_of_orders(held).groupBy("item", "companion").agg(F.count("*").alias("n_orders"))
    both = F.explode(F.array(F.struct("item", "companion"), F.struct(F.col("companion").alias("item"), F.col("item").alias("companion"))))
    first = Window.partitionBy("item").orderBy(F.desc("n_orders"), "companion")
    top = (pairs.select(both.alias("pair"), "n_orders").select("pair.*", "n_orders")
           .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))
    orders = held.groupBy("item").agg(F.count("*").alias("all_orders"))
    return top.join(orders, "item").select("item", F.col("rank").cast("long").alias("rank"), "companion", "n_orders",
                                           (F.col("n_orders") / F.col("all_orders")).alias("share"))


def order_item_companions(spark: SparkSession, tables_dir: str, *, k: int = 10) -> DataFrame:
    """For every item, the items most often ordered together with it."""
    return companions(read_table(spark, tables_dir, "order_items"), k)
