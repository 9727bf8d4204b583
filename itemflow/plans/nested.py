"""Jobs over the nested values of exported items: a schema of every path, and flat tables.

Items are unfolded level by level: each step replaces objects and lists by what they hold, until no container is
left.  Only containers are written between the steps, and only sums over paths and lines are shuffled.

Paths join the member names from the item down with dots; ``[]`` stands for any element of a list, as in
``drivers[].age``.  A dot, ``[`` or backslash inside a name is preceded by a backslash.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.functions.variants import family_of_schema, json_value_text
from itemflow.operators.schema import FAMILY_TYPE
from itemflow.runtime import new_run_dir, written
from itemflow.sources.catalog import unique_names
from itemflow.sources.items import LINE_ID, counted_objects
from itemflow.sources.tables import read_table


def _is_container(value: Column) -> Column:
    """Whether a value is an object or a list; a filter by type would look the schema up once for each type."""
    return F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")


def _inside(holders: DataFrame, *keys: str) -> DataFrame:
    """What objects and lists hold, one level down, with a row per value."""
    inner = holders.lateralJoin(holders.sparkSession.tvf.variant_explode(F.col("holder").outer()))
    path, positions, listed = F.col("path"), F.col("positions"), F.col("key").isNull()
    name = reduce(lambda text, c: F.replace(text, F.lit(c), F.lit("\\" + c)), "\\.[", F.col("key"))
    element, position = F.concat(path, F.lit("[]")), F.col("pos").cast("string")
    found = inner.select(
        *keys,
        F.when(listed, element).when(path.isNull(), name).otherwise(F.concat(path, F.lit("."), name)).alias("path"),
        F.when(listed, element).otherwise(F.col("list_path")).alias("list_path"),
        F.when(~listed, positions).when(positions == "", position).otherwise(F.concat(positions, F.lit("."), position)).alias("positions"),
        F.schema_of_variant("value").alias("schema"), "value")
    # The schema has a step of its own, so that it is found once and not again for each family that it is compared with.
    return found.select(*keys, "path", "list_path", "positions", family_of_schema(F.col("schema")).alias("type"), "value")


def unfold(objects: DataFrame, *keys: str) -> list[DataFrame]:
    """The values inside ``item`` by level: ``keys``, path, list_path, positions, type and value, a row per value.

    There is one table for each level of nesting.  ``positions`` gives the place in each list around a value, counted
    from 0 and joined by dots; ``list_path`` is the path up to the innermost of these lists.
    """
    top = {"path": F.lit(None).cast("string"), "list_path": F.lit(""), "positions": F.lit(""), "holder": F.col("item")}
    holders = written(objects.select(*keys, *[c.alias(name) for name, c in top.items()]), "items")
    levels: list[DataFrame] = []
    while not levels or not holders.isEmpty():
        levels.append(_inside(holders, *keys))
        more = levels[-1].where(_is_container(F.col("value")))
        holders = written(more.select(*keys, "path", "list_path", "positions", F.col("value").alias("holder")), "holders")
    return levels


def path_types(levels: list[DataFrame], *keys: str) -> DataFrame:
    """(path, type, n_rows, n_values): lines that hold the path with that type, and values of it in all of them.

    ``keys`` tell the lines apart.  Only values inside lists are counted by line: any other path comes once in a line.
    """
    def count(level: DataFrame) -> DataFrame:
        line = F.when(F.col("list_path") != "", F.struct(*keys))
        each = level.groupBy("path", "type", line.alias("line")).agg(F.count("type").alias("n"))
        return (each.groupBy("path", "type")
                .agg(F.sum(F.when(F.col("line").isNull(), F.col("n")).otherwise(1)).alias("n_rows"), F.sum("n").alias("n_values"))
                .where("n_values > 0"))  # JSON nulls have no type

    return reduce(DataFrame.union, map(count, levels))


def nested_schema_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value types at every path inside exported items, with the lines and values that have them."""
    levels = unfold(counted_objects(read_table(spark, tables_dir, "policy_items")), *LINE_ID)
    return path_types(levels, *LINE_ID)


def remaining_values(levels: list[DataFrame], *keys: str) -> DataFrame:
    """One row per value that holds no other: texts, numbers, booleans, nulls, and empty objects and lists."""
    def leaves(level: DataFrame) -> DataFrame:
        return level.where(~_is_container(F.col("value")) | F.to_json("value").isin("{}", "[]"))

    return reduce(DataFrame.union, map(leaves, levels))


def write_flat_tables(values: DataFrame, output_dir: str, *keys: str) -> dict[str, str]:
    """Write one Parquet table for the items and one for each nested list; returns their folders by list path.

    Each has a row per item or element, with ``keys`` and ``positions`` to join by, and a column per field: typed if all its
    values are of one type, otherwise text.  Only the list of fields reaches the driver.
    """
    fields: dict[str, dict[str, list[str]]] = {}
    for r in values.groupBy("list_path", "path").agg(F.array_sort(F.collect_set("type")).alias("types")).orderBy("path").collect():
        fields.setdefault(r.list_path, {})[r.path] = r.types
    folders: dict[str, str] = {}
    for k, (list_path, types) in enumerate(sorted(fields.items())):
        fields_of = [path[len(list_path):].lstrip(".") or "value" for path in types]
        names = dict(zip(types, unique_names(fields_of, [*keys, "positions"]), strict=True))
        value, columns = F.col("value"), []
        for path, kinds in types.items():
            typed = F.try_variant_get(value, "$", FAMILY_TYPE[kinds[0]]) if len(kinds) == 1 and kinds[0] in FAMILY_TYPE else json_value_text(value)
            columns.append(F.first(F.when(F.col("path") == path, F.when(~F.is_variant_null(value), typed)), ignorenulls=True).alias(names[path]))
        folders[list_path] = f"{output_dir}/{k}_{re.sub(r'[^A-Za-z0-9]+', '_', list_path).strip('_') or 'items'}"
        (values.where(F.col("list_path") == list_path).groupBy(*keys, "positions").agg(*columns).write.parquet(folders[list_path]))
    return folders


def item_relational_load(spark: SparkSession, tables_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Take nested exported items apart into flat tables; returns every value with its path and places in lists."""
    levels = unfold(counted_objects(read_table(spark, tables_dir, "policy_items")), *LINE_ID)
    values = written(remaining_values(levels, *LINE_ID), "values")
    write_flat_tables(values, output_dir or new_run_dir(spark, "flat_items"), *LINE_ID)
    value = F.when(~F.is_variant_null("value"), F.col("value"))
    return values.select(*LINE_ID, "list_path", "path", "positions", value.alias("value"))
