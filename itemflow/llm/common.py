"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.runtime import _fs, new_run_dir

#: The ASCII white space characters: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Characters of the longest words that workers remember: text without spaces is one long word after another.
LONGEST_KNOWN = 40
#: Tasks over which the members of one group are spread when they meet its best one.
SPREAD = 16
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, and what was written outlives the executor that wrote it.  The shuffle files
    behind it are of no more use then, and Spark is told to drop them.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_CLEANUP, before)
    saved = spark.read.schema(df.schema).parquet(path)
    saved.saved_at = path
    return saved


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``save`` returned and that nothing reads any more."""
    for table in tables:
        fs, path = _fs(table.sparkSession, table.saved_at)
        fs.delete(path, True)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and texts of the ``documents`` table; a null text counts as empty."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def running_total(rows: DataFrame, within: str, group: str, order: list[Column], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same ``within`` key.

    Rows are ordered by the column ``group``, then by ``order``.  Each group is summed by itself
    and the totals of earlier groups are added, so that no task holds a whole key.
    """
    inner = Window.partitionBy(within, group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    outer = Window.partitionBy(within).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(within, group).agg(F.sum(value).alias("_group_total"))
              .select(within, group, F.coalesce(F.sum("_group_total").over(outer), F.lit(0)).alias("_before")))
    return (rows.withColumn("_inner", F.coalesce(F.sum(value).over(inner), F.lit(0)))
            .join(before, [within, group])
            .withColumn(name, F.col("_before") + F.col("_inner")).drop("_before", "_inner"))


def number_rows(docs: DataFrame) -> DataFrame:
    """Save ``docs`` with a number for each row in ``_row``; ids may be missing or stand for several texts."""
    return save(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def keep_one_each(rows: DataFrame, groups: DataFrame, *first: Column) -> DataFrame:
    """Keep one of the ``rows`` of each group: the one that comes first by ``first``, then by its id.

    ``rows`` are numbered by ``number_rows``, and ``groups(_row, group)`` has the group of each.  Only the numbers of
    dropped rows travel where they are few.  A very large group is met in parts, each with a copy of its best row's number.
    """
    place = F.struct(*first, F.col("doc_id").isNull(), "doc_id", "_row").alias("place")
    members = save(rows.select("_row", place).join(groups.select("_row", "group"), "_row"), "members")
    best = (members.groupBy("group").agg(F.min("place").getField("_row").alias("best"), F.count("*").alias("n")).where("n > 1")
            .select("group", "best", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    in_parts = members.select("_row", "group", F.pmod(F.xxhash64("_row"), F.lit(SPREAD)).cast("int").alias("part"))
    dropped = save(in_parts.join(best, ["group", "part"]).where("_row <> best").select("_row"), "dropped")
    discard(members)
    return rows.join(dropped, "_row", "left_anti").drop("_row")
