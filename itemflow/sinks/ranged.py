"""A copy of a table kept in ranges of a key, of which a sync rewrites only those that differ.

Every range has a digest of its rows.  Source and copy are compared from the top of a tree of digests: wide spans of
ranges first, then only what lies inside spans that differ.  Changed ranges are written to a new folder, and a new
version of the index then names the folder of each range.  Until that version is committed, readers see the
previous rows; the stored rows of unchanged ranges are never touched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.runtime import run_token, written
from itemflow.sinks.versioned import VersionedTable

INDEX_SCHEMA = T.StructType([T.StructField("range_no", T.LongType()), T.StructField("part", T.StringType()),
                             T.StructField("n_rows", T.LongType()), T.StructField("a", T.DecimalType(38, 0)),
                             T.StructField("b", T.DecimalType(38, 0))])
#: Ranges under one node of the digest tree, from the top down.
SPANS = (4096, 64, 1)
_DIGEST = ["n_rows", "a", "b"]


def range_number(key: Column, size: int) -> Column:
    """``key`` divided by ``size``, rounded down, also below zero."""
    return ((key - F.pmod(key, F.lit(size))) / size).cast("long")


def _digests(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per range the number of rows and two sums of row hashes, which don't depend on the order of rows."""
    cells = [F.col(f"`{c}`") for c in columns]
    row_hash = lambda k: F.xxhash64(F.lit(k), *cells, *(c.isNull() for c in cells)).cast("decimal(38,0)")
    return rows.groupBy("range_no").agg(F.count("*").alias("n_rows"), F.sum(row_hash(1)).alias("a"), F.sum(row_hash(2)).alias("b"))


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """``range_no`` of the ranges whose digests differ or that only one side has."""
    node = lambda span: range_number(F.col("range_no"), span)
    for span in SPANS:
        tops = [side.groupBy(node(span).alias("node")).agg(*(F.sum(c).alias(c) for c in _DIGEST)) for side in (left, right)]
        other = tops[1].toDF("node", *(f"other_{c}" for c in _DIGEST))
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in _DIGEST))
        differ = tops[0].join(other, "node", "full").where(~same).select("node")
        left, right = (side.withColumn("node", node(span)).join(differ, "node", "left_semi").drop("node") for side in (left, right))
    return differ.withColumnRenamed("node", "range_no")


class RangedTable:
    """``key`` is a whole-number column without nulls; a range holds ``size`` of its values."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, size: int = 1000):
        self.spark, self.root, self.schema, self.key, self.size = spark, root.rstrip("/"), schema, key, size
        self.index = VersionedTable(spark, f"{self.root}/_index", INDEX_SCHEMA)

    def read(self) -> DataFrame:
        """The rows of the copy.  Folders are as many as syncs that changed something."""
        index = self.index.read()
        parts = [r.part for r in index.select("part").distinct().collect()]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("_range", T.LongType())])
        rows = reduce(DataFrame.union, (self.spark.read.schema(stored).parquet(f"{self.root}/{p}").withColumn("_part", F.lit(p)) for p in parts))
        held = index.select(F.col("range_no").alias("_range"), F.col("part").alias("_part"))
        return rows.join(held, ["_range", "_part"], "left_semi").select(*self.schema.fieldNames())

    def sync(self, source: DataFrame) -> DataFrame:
        """Make the copy hold exactly the rows of ``source``.

        Returns ``range_no, n_rows, action`` for each range of the source: ``rewritten`` if its rows differed, in any
        column or in how often one occurs, else ``kept``.  Ranges that the source lacks leave the copy.
        """
        columns = self.schema.fieldNames()
        rows = source.select(*columns).withColumn("range_no", range_number(F.col(self.key), self.size))
        wanted, index = written(_digests(rows, columns), "digests"), self.index.read()
        changed = written(differing_ranges(wanted, index.select("range_no", *_DIGEST)), "changed")
        if not changed.isEmpty():
            part = f"part-{run_token()}"
            (rows.join(changed, "range_no", "left_semi").repartitionByRange("range_no")
             .select(*columns, F.col("range_no").alias("_range")).write.parquet(f"{self.root}/{part}"))
            kept = index.join(changed, "range_no", "left_anti")
            new = wanted.join(changed, "range_no", "left_semi").select("range_no", F.lit(part).alias("part"), *_DIGEST)
            self.index.commit(kept.unionByName(new))
        now = self.index.read().select("range_no", "n_rows")
        action = F.when(F.col("differs"), "rewritten").otherwise("kept")
        return now.join(changed.withColumn("differs", F.lit(True)), "range_no", "left").select("range_no", "n_rows", action.alias("action"))
