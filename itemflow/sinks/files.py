"""CSV and JSON Lines exports.

CSV is written with a header, inner quotes doubled, white space kept, NULL as an empty
unquoted field and the empty string as ``""`` so the two stay apart.  A field holding the
separator, a quote or a line break is quoted, so multi-line text survives a round trip (read it
back with ``multiLine``).  JSON Lines omit NULL members.

Exports append by default: earlier output under the path stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.operators.ordering import in_one_partition
from itemflow.runtime import files_written, written

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The parser reports an unquoted empty field as nullValue and a quoted one ("") as
    # emptyValue; a sentinel nullValue keeps the two apart (NULL versus the empty string).
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, *, mode: str = "append", single_file: bool = False,
              order: Sequence[Column | str] | None = None, range_ordered: bool = False,
              max_records_per_file: int | None = None, columns: Sequence[str] | None = None) -> list[str]:
    """Write ``df`` as CSV under ``path``; returns the files written.

    * ``single_file`` - gather every row into one file (one writing task; the file's lines follow
      ``order`` when given).  Many tasks work out the rows and sort them; the writing task only reads what they left, in
      columns if there is no order, which takes fewer bytes than shuffled rows.
    * ``columns`` - the columns to write, when ``order`` needs others too.
    * ``range_ordered`` - several files whose names, in order, follow ``order``: a parallel
      range-partitioned sort where each task writes one ordered slice.
    * ``max_records_per_file`` - split a task's output into numbered files (names keep the order).
    """
    if single_file:
        out = in_one_partition(df, order) if order else written(df, "rows").coalesce(1)
    elif range_ordered:
        if not order:
            raise ValueError("range_ordered needs an order")
        out = df.orderBy(*order)
    else:
        out = df
    if columns:
        out = out.select(*columns)
    writer = out.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    return files_written(df.sparkSession, path, lambda: writer.csv(path))


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def read_one_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one CSV file written by :func:`write_csv` in many tasks, however large it is.

    Spark splits a file by lines, but a quoted field can hold line breaks.  A line with an odd number of quotes opens or
    closes such a field.  So a line is a whole record if an even number of these lines come before it and it is none itself;
    the others are put together again.  Only one number for each split reaches the driver.
    """
    text, odd = F.col("value"), F.col("odd")
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(text, F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"),
                     (quotes % 2).alias("odd")))
    before, total = [], 0
    for split, n in lines.groupBy("split").agg(F.sum(odd)).orderBy("split").collect():
        before += [F.lit(split), F.lit(total)]
        total += n
    if not before:
        return spark.createDataFrame([], schema)
    so_far = Window.partitionBy("split").orderBy("place")
    lines = (lines.withColumns({"n": F.row_number().over(so_far), "odds": F.sum(odd).over(so_far)})
             .select(text, "split", "n", odd, (F.create_map(*before)[F.col("split")] + F.col("odds") - odd).alias("before"),
                     ((F.col("split") == 0) & (F.col("n") == 1)).alias("header")))
    alone = (odd == 0) & (F.col("before") % 2 == 0)
    pieces = F.array_sort(F.collect_list(F.struct("split", "n", "value")))
    joined = (lines.where(~alone).groupBy(F.floor(F.col("before") / 2)).agg(F.array_join(pieces["value"], "\n").alias("value"), F.max("header").alias("header")))
    records = lines.where(alone).select("value", "header").union(joined.select("value", "header")).where(~F.col("header") & (text != ""))
    fields = ", ".join(f"_{k} {f.dataType.simpleString()}" for k, f in enumerate(schema.fields))
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "header"} | {"lineSep": "\n"}
    row = records.select(F.from_csv(text, fields, options).alias("row"))
    return row.select(*(F.col(f"row._{k}").alias(f.name) for k, f in enumerate(schema.fields)))


#: Names the folder of the empty text, which would otherwise share that of NULL.
EMPTY_FOLDER = "\u0001"


def write_json(df: DataFrame, path: str, *, mode: str = "append", partition_by: Sequence[str] = (),
               compression: str | None = None) -> list[str]:
    """Write JSON Lines under ``path``, optionally one folder per value of ``partition_by``; returns the files written.

    A partitioned write first rebalances rows on the partition columns; adaptive execution
    splits an oversized value (a hot key) over several tasks, so a key holding a large share
    of the rows is still written in parallel and never collected into one task.  ``compression``
    is a codec of Spark's text files such as ``gzip``.
    """
    out = df
    if partition_by:
        texts = [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]
        out = df.withColumns({c: F.when(F.col(c) == "", EMPTY_FOLDER).otherwise(F.col(c)) for c in texts}).hint("rebalance", *partition_by)
    writer = out.write.mode(mode).option("ignoreNullFields", "true")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return files_written(df.sparkSession, path, lambda: writer.json(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType, files: list[str] | None = None,
              partition_by: Sequence[str] = ()) -> DataFrame:
    """Read JSON Lines (and partition folders) with an explicit schema, columns in schema order.

    ``files`` limits the read to some of the files under ``path``; ``partition_by`` is as in the write.
    """
    if files == []:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("mode", "FAILFAST").option("basePath", path).json(files or path)
    texts = [c for c in partition_by if isinstance(schema[c].dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_FOLDER, "").otherwise(F.col(c)) for c in texts}).select(*schema.fieldNames())
