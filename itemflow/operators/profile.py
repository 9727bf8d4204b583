"""Column profiles and repeated-key listings, each in one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Per column: the row count, exact NULL count and a HyperLogLog++ distinct estimate.

    Rows are unpivoted to (column, 64-bit hash of the value) and aggregated per column, so one
    sketch per column is combined map-side; a wide aggregate with one large sketch buffer per
    column is several times slower.  With ``rsd`` 0.015 Spark picks a sketch whose standard
    error is about 1.2%, so a 5% error is about four standard errors away; text hashes exactly
    (case and spaces count).
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").isNull().alias("is_null"),
                 F.when(F.col(f"`{name}`").isNotNull(), F.xxhash64(F.col(f"`{name}`"))).alias("h"))
        for name in df.columns])).alias("cell")
    return (df.select(cells).select("cell.*").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_null"), 1)).alias("n_null"),
        F.approx_count_distinct("h", rsd).cast("double").alias("n_distinct_est")))


def repeated_ids(df: DataFrame, key: str) -> DataFrame:
    """Ids occurring in more than one row: ``n_rows`` and ``n_distinct`` whole rows among them.

    Rows per id are counted on the id alone (narrow rows, combined map-side).  Only rows of
    repeated ids - a small share - are then compared whole: they are picked with a semi join
    (adaptive execution broadcasts the repeated ids when their measured size allows) and
    grouped per (id, whole row) - NULLs equal, doubles by value - then per id.
    """
    per_id = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    repeated = df.join(per_id.select(key), key, "left_semi")
    cols = [f"`{c}`" for c in df.columns]
    return (repeated.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
            .groupBy(key).agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")))
