import os

from pyspark.sql import functions as F

from itemflow.sinks.merge_on_read import MergeOnReadTable


def _sum_per_key(df):
    return df.groupBy("k").agg(F.sum("n").alias("n"))


def test_merge_on_read_applies_each_batch_once(spark, scratch):
    table = MergeOnReadTable(spark, os.path.join(scratch, "t"), spark.range(0).selectExpr(
        "cast(null as string) k", "cast(null as bigint) n").schema, _sum_per_key, compact_every=2)
    batch = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, n bigint")
    write = table.foreach_batch()
    write(batch, 0)
    write(batch, 0)  # a replay of the same batch id changes nothing
    write(batch, 1)  # triggers a compaction into a new base
    write(spark.createDataFrame([("c", 5)], "k string, n bigint"), 2)
    assert table.base()[0] == 1
    assert sorted(map(tuple, table.read().collect())) == [("a", 8), ("b", 4), ("c", 5)]
    table.compact()
    assert table.base()[0] == 2
    assert sorted(map(tuple, table.read().collect())) == [("a", 8), ("b", 4), ("c", 5)]
