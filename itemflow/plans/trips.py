"""Jobs over taxi trips (``taxi_trips``) and their registered load target ``trip_target``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.functions.times import parse_datetime_utc
from itemflow.operators.conform import conform, failed_conversions, schema_actions
from itemflow.operators.profile import column_profile, repeated_ids
from itemflow.runtime import data_files, new_run_dir, run_token
from itemflow.sinks.files import read_csv, read_json, write_csv, write_json
from itemflow.sinks.versioned import VersionedTable
from itemflow.sources.catalog import create_table, registered_schema
from itemflow.sources.tables import create_database, read_table

TARGET = "trip_target"

# Reference SQL (DuckDB): every trip row unchanged, for exports that hand rows back.
TRIP_ROWS_SQL = "SELECT * FROM taxi_trips"

# Reference SQL (DuckDB): trip ids occurring more than once, with distinct whole rows among them.
TRIP_KEY_CHECK_SQL = """
SELECT tripid, sum(n) AS n_rows, count(*) AS n_distinct FROM (
  SELECT tripid, count(*) AS n FROM taxi_trips
  GROUP BY ALL_COLUMNS) t
GROUP BY tripid HAVING sum(n) > 1
""".replace("ALL_COLUMNS", ", ".join([
    "dolocationid", "fare_amount", "ratecodeid", "lpep_dropoff_datetime", "vendorid", "lpep_pickup_datetime",
    "passenger_count", "tripid", "tolls_amount", "improvement_surcharge", "trip_distance", "trip_type",
    "store_and_fwd_flag", "payment_type", "total_amount", "extra", "tip_amount", "mta_tax", "pulocationid"]))


# The 19 trip fields in source order.
TRIP_FIELDS = ["dolocationid", "fare_amount", "ratecodeid", "lpep_dropoff_datetime", "vendorid",
               "lpep_pickup_datetime", "passenger_count", "tripid", "tolls_amount", "improvement_surcharge",
               "trip_distance", "trip_type", "store_and_fwd_flag", "payment_type", "total_amount", "extra",
               "tip_amount", "mta_tax", "pulocationid"]

# DuckDB text patterns of the accepted date-time layouts (see itemflow.functions.times).
_SPACE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?"


def duck_timestamp_sql(c: str) -> str:
    """DuckDB expression reading a text column as the trip load does (for reference SQL)."""
    return (f"CASE WHEN regexp_full_match({c}, '{_SPACE}') OR regexp_full_match({c}, '{_ISO}') "
            f"THEN TRY_CAST(CASE WHEN regexp_full_match({c}, '.*(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN {c} "
            f"ELSE {c} || '+00:00' END AS TIMESTAMPTZ) END")


# Reference SQL (DuckDB): trips conformed to the registered target, columns by name.
TRIP_LOAD_SQL = f"""
SELECT CAST(NULL AS DOUBLE) AS congestion_surcharge, dolocationid, extra, fare_amount, improvement_surcharge,
       {duck_timestamp_sql("lpep_dropoff_datetime")} AS lpep_dropoff_datetime,
       {duck_timestamp_sql("lpep_pickup_datetime")} AS lpep_pickup_datetime,
       mta_tax, TRY_CAST(passenger_count AS INTEGER) AS passenger_count, payment_type, pulocationid, ratecodeid,
       store_and_fwd_flag, tip_amount, tolls_amount, total_amount, trip_distance, trip_type, tripid, vendorid
FROM taxi_trips
"""

# Reference SQL (DuckDB): per trip field, source NULLs and values the load turns into NULL.
TRIP_CONVERSION_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null_source, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {duck_timestamp_sql(c)} IS NULL)" if c.endswith("datetime") else
       f"count(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS INTEGER) IS NULL)"
       if c == "passenger_count" else "0")
    + " AS n_failed FROM taxi_trips" for c in TRIP_FIELDS)

# Reference SQL (DuckDB): how the load treats each source or target field.
TRIP_SCHEMA_CHECK_SQL = """
WITH src AS (
  SELECT column_name AS field,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS source_type
  FROM information_schema.columns WHERE table_name = 'taxi_trips'),
tgt AS (SELECT DISTINCT field, data_type AS target_type FROM catalog_fields WHERE table_name = 'trip_target')
SELECT coalesce(src.field, tgt.field) AS field, source_type, target_type,
       CASE WHEN source_type IS NULL THEN 'fill_null' WHEN target_type IS NULL THEN 'fail'
            WHEN source_type = target_type THEN 'copy' ELSE 'convert' END AS action
FROM src FULL OUTER JOIN tgt ON src.field = tgt.field
"""


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_trips")


def target_schema(spark: SparkSession, tables_dir: str) -> T.StructType:
    """The registered trip target schema, columns in position order."""
    return registered_schema(read_table(spark, tables_dir, "catalog_fields"), TARGET)


def create_target(spark: SparkSession, schema: T.StructType, *, database: str | None = None,
                  location: str | None = None) -> str:
    """The registered target as ``db.table``: an existing one with this schema, or a new external Parquet table."""
    db = database or create_database(spark, "load")
    if not spark.catalog.tableExists(f"`{db}`.`{TARGET}`"):
        return create_table(spark, db, TARGET, schema, location or new_run_dir(spark, TARGET))
    found = spark.table(f"`{db}`.`{TARGET}`").schema
    if [(f.name, f.dataType) for f in found] != [(f.name, f.dataType) for f in schema]:
        raise ValueError(f"{db}.{TARGET} exists with another schema: {found.simpleString()}")
    return f"{db}.{TARGET}"


def append_by_name(df: DataFrame, table: str) -> None:
    """Append into a catalog table matching columns by name (never by position)."""
    target = df.sparkSession.table(table).schema
    conform(df, target).write.insertInto(table)


def load_trips(spark: SparkSession, trips: DataFrame, table: str) -> None:
    """Conform trips to the table's registered schema and append them."""
    append_by_name(trips, table)


def trip_load(spark: SparkSession, tables_dir: str, *, database: str | None = None) -> DataFrame:
    """Conform the 19 trip fields to the registered ``trip_target`` schema and append them."""
    table = create_target(spark, target_schema(spark, tables_dir), database=database)
    load_trips(spark, _trips(spark, tables_dir), table)
    return spark.table(table)


def trip_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a trip load treats each field: copy, convert, fill_null or fail."""
    rows = schema_actions(_trips(spark, tables_dir).schema, target_schema(spark, tables_dir))
    return spark.createDataFrame(rows, "field string, source_type string, target_type string, action string")


def trip_conversion_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip field: source NULLs, and values the load would silently turn into NULL."""
    return failed_conversions(_trips(spark, tables_dir), target_schema(spark, tables_dir))


def trip_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids occurring more than once: exact re-sends (n_distinct 1) versus conflicting versions."""
    return repeated_ids(_trips(spark, tables_dir), "tripid")


def field_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip column: exact row and NULL counts, approximate distinct values."""
    return column_profile(_trips(spark, tables_dir))


def trip_ordered_export(spark: SparkSession, tables_dir: str, *, output_path: str | None = None,
                        max_records_per_file: int | None = None) -> DataFrame:
    """Every trip as CSV ordered by trip id over several files (file-name order = row order).

    A parallel range-partitioned sort: each task writes one contiguous tripid range.
    """
    trips = _trips(spark, tables_dir)
    out = output_path or new_run_dir(spark, "trip_ordered_export")
    files = write_csv(trips, out, range_ordered=True, order=["tripid"], max_records_per_file=max_records_per_file)
    return read_csv(spark, files, trips.schema)


def trip_json_export_by_zone(spark: SparkSession, tables_dir: str, *, output_path: str | None = None) -> DataFrame:
    """Every trip as JSON Lines in one folder per pick-up zone (hot zones split over tasks).

    Files are compressed with gzip: each line repeats all member names, which makes plain text some fifteen times as large
    as the table.
    """
    trips = _trips(spark, tables_dir)
    out = output_path or new_run_dir(spark, "trip_json_export_by_zone")
    files = write_json(trips, out, partition_by=["pulocationid"], compression="gzip")
    return read_json(spark, out, trips.schema, files)


#: Levels of zones and of times that the curve tells apart, as a power of two.
CURVE_BITS = 5


def _level(value: Column, bounds: list) -> Column:
    """How many of the bounds, which hold equal shares of the rows between them, lie below the value; 0 for null."""
    return reduce(Column.__add__, (F.coalesce((value > b).cast("int"), F.lit(0)) for b in bounds), F.lit(0))


def along_curve(rows: DataFrame, across: Column, along: Column, files: int, *ties: Column) -> DataFrame:
    """Deal rows to ``files`` partitions of about equal size that each cover few values of both columns.

    The values' levels are taken bit by bit in turns, which gives a row's place on a curve that fills the plane in
    ever smaller squares.  A frequent value is split by the other column, then by ``ties``.
    """
    shares = [k / 2**CURVE_BITS for k in range(1, 2**CURVE_BITS)]
    bounds = rows.agg(*(F.percentile_approx(c, shares, 10_000) for c in (across, along))).first()
    x, y = (_level(c, b or []) for c, b in zip((across, along), bounds, strict=True))
    bit = lambda level, k: F.shiftleft(F.shiftright(level, k).bitwiseAND(F.lit(1)), k)
    placed = rows.withColumns({"_x": x, "_y": y})
    place = reduce(Column.__add__, (bit(F.col("_x"), k) * 2 ** (k + 1) + bit(F.col("_y"), k) * 2**k for k in range(CURVE_BITS)))
    return placed.withColumn("_place", place).repartitionByRange(files, "_place", *ties).select(*rows.columns)


def trip_range_export(spark: SparkSession, tables_dir: str, *, output_path: str | None = None, files: int = 64) -> DataFrame:
    """Every trip as CSV files that each cover few pick-up zones and a short time; adds the ``file_name`` of each row.

    ``<output_path>/_coverage`` lists the files of each run with the zones and pick-up times in them, so that readers can
    choose what to open.  Trips without a zone or a readable time lie with the lowest.
    """
    trips = _trips(spark, tables_dir)
    out = output_path or new_run_dir(spark, "trip_range_export")
    pickup = parse_datetime_utc(F.col("lpep_pickup_datetime"))
    dealt = along_curve(trips, F.col("pulocationid"), F.unix_seconds(pickup), files, F.xxhash64("tripid"))
    exported = read_csv(spark, write_csv(dealt, out), trips.schema).select("*", F.col("_metadata.file_name").alias("file_name"))
    (exported.groupBy("file_name").agg(F.count("*").alias("n_rows"), F.array_sort(F.collect_set("pulocationid")).alias("zones"),
                                       F.min(pickup).alias("first_pickup"), F.max(pickup).alias("last_pickup"))
     .write.mode("append").json(f"{out}/_coverage"))
    return exported


# ---------------------------------------------------------------------------------------------
# incremental load

LOG_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("load_id", T.LongType()),
                           T.StructField("data", T.StringType())])


class IncrementalLoad:
    """Loads files of a landing folder that no earlier committed run loaded.

    Run ``k`` writes its rows to a fresh folder ``<target>/load=<k>/<attempt>`` and only then
    commits version ``k`` of the loaded-files log, which names that folder.  Readers see only the
    folders the log names, so a failed run leaves nothing that a rerun would load twice.
    """

    def __init__(self, spark: SparkSession, target_root: str, schema: T.StructType):
        self.spark = spark
        self.root = target_root.rstrip("/")
        self.schema = schema
        self.log = VersionedTable(spark, f"{self.root}/_loaded", LOG_SCHEMA)

    def committed(self) -> list[int]:
        return self.log.versions()

    def loaded_files(self) -> set[str]:
        # The log holds one row per loaded file: bounded by the number of files, not rows.
        return {r["file"] for r in self.log.read().select("file").collect()}

    def run(self, source_dir: str, pattern: str) -> int:
        """Load new files; returns the number of files loaded by this run."""
        files = data_files(self.spark, source_dir, pattern=pattern)
        new = sorted(set(files) - self.loaded_files())
        if not new:
            return 0
        cur = self.log.current_version()
        load_id = 0 if cur is None else cur + 1
        rows = conform(self.spark.read.parquet(*new), self.schema)
        data = f"{self.root}/load={load_id}/{run_token()}"
        rows.write.parquet(data)
        log = self.log.read().unionByName(
            self.spark.createDataFrame([(f, load_id, data) for f in new], LOG_SCHEMA))
        self.log.commit(log, load_id)
        return len(new)

    def read(self) -> DataFrame:
        # One row per committed load folder: bounded by the number of runs.
        paths = sorted({r["data"] for r in self.log.read().select("data").distinct().collect()})
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def trip_incremental_load(spark: SparkSession, tables_dir: str, *, target_root: str | None = None,
                          source_dir: str | None = None, pattern: str = "taxi_trips*.parquet") -> DataFrame:
    """Rerunnable trip load: each run loads only trip files no earlier run loaded.

    Runs twice here: the second run finds no new files and appends nothing.
    """
    loader = IncrementalLoad(spark, target_root or new_run_dir(spark, "trip_incremental"),
                             target_schema(spark, tables_dir))
    loader.run(source_dir or tables_dir, pattern)
    loader.run(source_dir or tables_dir, pattern)
    return loader.read()
