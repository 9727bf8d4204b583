"""Jobs over the typed policy table ``car_policies`` (key: ``policy_id``, ``age_of_car``).

``age_of_car`` is stored as text.  It is filtered as a number (strictly, see
:mod:`itemflow.functions.numbers`) but, by default, ordered as text.
"""

from __future__ import annotations

import logging
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.functions.numbers import decimal_text_to_double
from itemflow.operators.keys import tag_keys
from itemflow.operators.ordering import numeric_desc, preview, text_desc
from itemflow.operators.projection import below, select_fields
from itemflow.runtime import files_written, new_run_dir
from itemflow.sinks.files import CSV_WRITE_OPTIONS, read_csv, read_json, read_one_csv, write_csv, write_json
from itemflow.sources.tables import bind_tables, read_table

log = logging.getLogger(__name__)

POLICY_SCHEMA = T.StructType([
    T.StructField("policy_id", T.StringType()),
    T.StructField("age_of_car", T.StringType()),
    T.StructField("policy_tenure", T.DoubleType()),
    T.StructField("make", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("is_claim", T.LongType()),
    T.StructField("segment", T.StringType()),
])
POLICY_COLUMNS = [f.name for f in POLICY_SCHEMA.fields]
POLICY_KEY = ["policy_id", "age_of_car"]
EXPORT_COLUMNS = ["policy_id", "policy_tenure", "make", "model", "age_of_car", "is_claim"]
EXPORT_SCHEMA = T.StructType([POLICY_SCHEMA[c] for c in EXPORT_COLUMNS])
AGE_BOUND = 0.7

# Reference SQL (DuckDB) for the policy export rows: strict number reading of the text age.
POLICY_EXPORT_SQL = r"""
SELECT policy_id, policy_tenure, make, model, age_of_car, is_claim
FROM car_policies
WHERE regexp_full_match(age_of_car, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
  AND TRY_CAST(regexp_replace(age_of_car, '^\s+|\s+$', '', 'g') AS DOUBLE) < 0.7
ORDER BY age_of_car DESC, policy_id
"""

# Reference SQL (DuckDB) for the key check of the policy table.
POLICY_KEY_CHECK_SQL = """
SELECT policy_id, age_of_car, policy_tenure, make, model, is_claim, segment,
       CASE WHEN policy_id IS NULL OR policy_id = '' OR age_of_car IS NULL OR age_of_car = ''
                 THEN 'missing_key'
            WHEN count(*) OVER (PARTITION BY policy_id, age_of_car) > 1 THEN 'duplicate_key'
            ELSE 'valid' END AS status
FROM car_policies
"""

# Reference SQL (DuckDB): claim rates for every choice among three attributes.
CLAIM_RATE_SQL = """
WITH cars AS (SELECT DISTINCT * FROM car_policies),
named AS (SELECT segment, make, translate(trim(model, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS model, is_claim
          FROM cars WHERE is_claim IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(make) = 0 THEN 'make' END,
                 CASE WHEN grouping(model) = 0 THEN 'model' END) AS level,
       segment, make, model, count(*) AS n_cars, count(*) FILTER (WHERE is_claim = 1) AS n_claims,
       count(*) FILTER (WHERE is_claim = 1) / count(*) AS claim_rate
FROM named GROUP BY CUBE (segment, make, model) HAVING count(*) > 0
"""

# Reference SQL (DuckDB) for the repeatable preview.
POLICY_PREVIEW_SQL = """
SELECT * FROM car_policies
ORDER BY policy_id NULLS LAST, age_of_car NULLS LAST, policy_tenure NULLS LAST, make NULLS LAST,
         model NULLS LAST, is_claim NULLS LAST, segment NULLS LAST
LIMIT 20
"""

# Reference SQL (DuckDB) for exports that hand back every policy row unchanged.
POLICY_ROWS_SQL = "SELECT * FROM car_policies"


def export_young_cars(spark: SparkSession, database: str, table: str, output_path: str, *,
                      bound: float = AGE_BOUND, numeric_order: bool = False, mode: str = "append") -> list[str]:
    """The policy export job: six columns of cars younger than ``bound``, one ordered CSV file.

    Arguments mirror a catalog-driven job: database, table and output path.  Rows are ordered
    by ``age_of_car`` descending as text (or as a number with ``numeric_order``), then
    ``policy_id``.  The filter sits below the sort and the projection reaches the scan.
    """
    rows = (spark.table(f"`{database}`.`{table}`")
            .transform(lambda df: select_fields(df, EXPORT_COLUMNS))
            .transform(lambda df: below(df, "age_of_car", bound)))
    order = text_desc("age_of_car", ["policy_id"])
    if numeric_order:
        rows = rows.withColumn("_number", decimal_text_to_double(F.col("age_of_car")))
        order = numeric_desc("age_of_car", ["policy_id"], number="_number")
    return write_csv(rows, output_path, mode=mode, single_file=True, order=order, columns=EXPORT_COLUMNS)


def _export(spark: SparkSession, tables_dir: str, output_path: str | None, numeric_order: bool) -> DataFrame:
    database = bind_tables(spark, tables_dir, ["car_policies"])
    out = output_path or new_run_dir(spark, "policy_export")
    files = export_young_cars(spark, database, "car_policies", out, numeric_order=numeric_order)
    return read_csv(spark, files, EXPORT_SCHEMA)


def policy_export(spark: SparkSession, tables_dir: str, *, output_path: str | None = None) -> DataFrame:
    """Export six policy columns for cars younger than 0.7 years, age descending as text, one CSV."""
    return _export(spark, tables_dir, output_path, numeric_order=False)


def policy_export_numeric_order(spark: SparkSession, tables_dir: str, *,
                                output_path: str | None = None) -> DataFrame:
    """The policy export ordered by car age read as a number, descending."""
    return _export(spark, tables_dir, output_path, numeric_order=True)


def dump_table(spark: SparkSession, database: str, table: str, output_path: str, *, mode: str = "append",
               preview_rows: int = 20) -> list:
    """Export every row and column of a table as one CSV file; show a preview first.

    The preview is a bounded ``limit`` brought to the driver and logged; it does not limit the
    export.  The dump is gathered into one file without a shuffle (``coalesce(1)``).
    Returns the preview rows.
    """
    df = spark.table(f"`{database}`.`{table}`")
    shown = preview(df, preview_rows).collect()
    for row in shown:
        log.info("preview %s.%s: %s", database, table, row)
    df.coalesce(1).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(output_path)
    return shown


def table_dump(spark: SparkSession, tables_dir: str, *, output_path: str | None = None) -> DataFrame:
    """Export the whole policy table as one CSV file, with a 20-row preview on the side."""
    database = bind_tables(spark, tables_dir, ["car_policies"])
    out = output_path or new_run_dir(spark, "table_dump")
    (file,) = files_written(spark, out, lambda: dump_table(spark, database, "car_policies", out))
    return read_one_csv(spark, file, POLICY_SCHEMA)


def policy_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 20-row preview: the first rows in the order of all columns (a top-n)."""
    return preview(read_table(spark, tables_dir, "car_policies"), 20, order=POLICY_COLUMNS)


def policy_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each policy row whose key (policy_id, age_of_car) is missing or repeated."""
    return tag_keys(read_table(spark, tables_dir, "car_policies"), POLICY_KEY)


def pack_items(df: DataFrame) -> DataFrame:
    """Typed rows -> one VARIANT object per row, members named after the non-NULL columns.

    Each value keeps its type (text as string, bigint as integer, double as number), so reading
    the item back member by member with the table's types gives the original row.
    """
    entries = []
    for f in df.schema.fields:
        entries.extend([F.lit(f.name), F.col(f"`{f.name}`").cast("variant")])
    present = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())
    return df.select(F.to_variant_object(present).alias("item"))


def policy_pack_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack typed policy rows back into schemaless items, one object per row."""
    return pack_items(read_table(spark, tables_dir, "car_policies"))


def policy_segment_json_export(spark: SparkSession, tables_dir: str, *,
                               output_path: str | None = None) -> DataFrame:
    """Export all policy rows as JSON Lines, one folder per segment; returns the rows read back."""
    out = output_path or new_run_dir(spark, "policy_segment_json_export")
    files = write_json(read_table(spark, tables_dir, "car_policies"), out, partition_by=["segment"])
    return read_json(spark, out, POLICY_SCHEMA, files, ["segment"])


def claim_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim rates by segment, make and model with all subtotals; ``level`` lists the attributes that a row is for.

    Repeated rows count once.  Models are compared without outer spaces and in capitals.
    """
    chosen = ["segment", "make", "model"]
    cars = read_table(spark, tables_dir, "car_policies").distinct().where("is_claim is not null")
    level = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in chosen))
    claims = F.count_if(F.col("is_claim") == 1)
    return (cars.withColumn("model", F.translate(F.trim("model"), ascii_lowercase, ascii_uppercase)).cube(*chosen)
            .agg(level.alias("level"), F.count("*").alias("n_cars"), claims.alias("n_claims"), (claims / F.count("*")).alias("claim_rate"))
            .where("n_cars > 0").select("level", *chosen, "n_cars", "n_claims", "claim_rate"))


def weighted_sample(rows: DataFrame, weight: str, within: str, k: int, seed: int) -> DataFrame:
    """Draw ``k`` distinct rows for each value of ``within``, likelier with a greater ``weight``; adds ``estimate``.

    Priority sampling: a row's priority is its weight divided by a number between 0 and 1 that depends only on the row and
    the seed, and the highest priorities are drawn.  With the next priority as a least weight, sums of ``estimate`` are
    unbiased for any group of rows.  Each task passes on its own highest rows only.  Rows without a positive,
    finite weight are never drawn.
    """
    cells = [F.col(f"`{c}`") for c in rows.columns]
    own = F.xxhash64(F.lit(seed), *cells, *(c.isNull() for c in cells))
    chance = (F.shiftrightunsigned(own, 11) + F.lit(0.5)) / F.lit(2.0**53)
    w = F.col(weight)
    able = rows.where((w > 0) & (w < float("inf"))).distinct().withColumn("_priority", w / chance)
    first = Window.partitionBy(within).orderBy(F.desc("_priority"), *cells)
    top = able.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= k + 1)
    next_best = F.max(F.when(F.col("_place") == k + 1, F.col("_priority"))).over(Window.partitionBy(within))
    return (top.withColumn("estimate", F.greatest(w, next_best)).where(F.col("_place") <= k).select(*cells, "estimate"))


def policy_segment_sample(spark: SparkSession, tables_dir: str, *, k: int = 200, seed: int = 1) -> DataFrame:
    """A repeatable sample of policies per segment, weighted by tenure, from which totals can be estimated."""
    return weighted_sample(read_table(spark, tables_dir, "car_policies").select(*POLICY_COLUMNS), "policy_tenure", "segment", k, seed)
