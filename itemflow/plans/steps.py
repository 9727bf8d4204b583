"""Single-step jobs: each applies one building block to a whole table.

They are the smallest runnable units of the larger jobs (the policy export is a catalog scan,
a projection, a numeric filter, a sort into one file and a CSV sink) and let each step be
checked and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from itemflow.operators.ordering import in_one_partition, text_desc
from itemflow.operators.projection import apply_mapping, below, select_fields, timestamp_columns
from itemflow.operators.schema import member_families, type_summary
from itemflow.plans.policies import AGE_BOUND, EXPORT_COLUMNS, POLICY_SCHEMA
from itemflow.plans.trips import TRIP_FIELDS, duck_timestamp_sql
from itemflow.runtime import new_run_dir
from itemflow.sinks.files import read_csv, write_csv
from itemflow.sources.catalog import create_table
from itemflow.sources.items import counted_objects
from itemflow.sources.tables import bind_tables, create_database, read_table

# The trip load's field mapping (source, source type, target, target type), in source order.
TRIP_MAPPING = [
    ("dolocationid", "long", "dolocationid", "long"),
    ("fare_amount", "double", "fare_amount", "double"),
    ("ratecodeid", "long", "ratecodeid", "long"),
    ("lpep_dropoff_datetime", "string", "lpep_dropoff_datetime", "timestamp"),
    ("vendorid", "long", "vendorid", "long"),
    ("lpep_pickup_datetime", "string", "lpep_pickup_datetime", "timestamp"),
    ("passenger_count", "long", "passenger_count", "long"),
    ("tripid", "long", "tripid", "long"),
    ("tolls_amount", "double", "tolls_amount", "double"),
    ("improvement_surcharge", "double", "improvement_surcharge", "double"),
    ("trip_distance", "double", "trip_distance", "double"),
    ("trip_type", "long", "trip_type", "long"),
    ("store_and_fwd_flag", "string", "store_and_fwd_flag", "string"),
    ("payment_type", "long", "payment_type", "long"),
    ("total_amount", "double", "total_amount", "double"),
    ("extra", "double", "extra", "double"),
    ("tip_amount", "double", "tip_amount", "double"),
    ("mta_tax", "double", "mta_tax", "double"),
    ("pulocationid", "long", "pulocationid", "long"),
]
TRIP_TIMES = ["lpep_pickup_datetime", "lpep_dropoff_datetime"]

# Reference SQL (DuckDB): the policy table as it is.
POLICY_TABLE_SQL = "SELECT * FROM car_policies"
# Reference SQL (DuckDB): the six export columns of every policy row.
POLICY_EXPORT_COLUMNS_SQL = "SELECT policy_id, policy_tenure, make, model, age_of_car, is_claim FROM car_policies"
# Reference SQL (DuckDB): the policy rows with columns in name order, as the by-name append stores them.
POLICY_CATALOG_APPEND_SQL = ("SELECT age_of_car, is_claim, make, model, policy_id, policy_tenure, segment "
                             "FROM car_policies")
# Reference SQL (DuckDB): every policy row whose car age reads as a number below 0.7.
YOUNG_CARS_SQL = r"""
SELECT * FROM car_policies
WHERE regexp_full_match(age_of_car, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
  AND TRY_CAST(regexp_replace(age_of_car, '^\s+|\s+$', '', 'g') AS DOUBLE) < 0.7
"""


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the policy table by catalog name (``database.table``) after binding the folder."""
    database = bind_tables(spark, tables_dir, ["car_policies"])
    return spark.table(f"`{database}`.`car_policies`")


def item_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(field, type, n_rows) over the exported item lines, without registering anything."""
    return type_summary(member_families(counted_objects(read_table(spark, tables_dir, "policy_items"))))


def policy_export_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six export columns of every policy row, in export order."""
    return select_fields(read_table(spark, tables_dir, "car_policies"), EXPORT_COLUMNS)


def young_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every policy row whose car age, read strictly as a number, is below 0.7."""
    return below(read_table(spark, tables_dir, "car_policies"), "age_of_car", AGE_BOUND)


def trip_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19 trip fields through the load's mapping (times become UTC timestamps)."""
    return apply_mapping(read_table(spark, tables_dir, "taxi_trips"), TRIP_MAPPING)


def trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its pick-up and drop-off text turned into UTC timestamps."""
    return timestamp_columns(read_table(spark, tables_dir, "taxi_trips"), TRIP_TIMES)


def policies_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole policy table ordered by car age descending as text, then policy id."""
    return read_table(spark, tables_dir, "car_policies").orderBy(*text_desc("age_of_car", ["policy_id"]))


def policies_in_one_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole policy table gathered into one partition, ordered, as a one-file sink needs."""
    df = read_table(spark, tables_dir, "car_policies")
    return in_one_partition(df, text_desc("age_of_car", ["policy_id"]))


def policy_csv_round_trip(spark: SparkSession, tables_dir: str, *, output_path: str | None = None) -> DataFrame:
    """The policy table written as CSV (header, quoting, NULL vs empty text) and read back."""
    out = output_path or new_run_dir(spark, "policy_csv")
    files = write_csv(read_table(spark, tables_dir, "car_policies"), out)
    return read_csv(spark, files, POLICY_SCHEMA)


def policy_catalog_append(spark: SparkSession, tables_dir: str, *, database: str | None = None) -> DataFrame:
    """Append the policy rows into a registered table whose columns are in another order.

    Columns are matched by name, never by position, so same-typed columns cannot swap.
    """
    from itemflow.plans.trips import append_by_name

    target = T.StructType(sorted(POLICY_SCHEMA.fields, key=lambda f: f.name))
    db = database or create_database(spark, "sink")
    table = create_table(spark, db, "policies_by_name", target, new_run_dir(spark, "policies_by_name"))
    append_by_name(read_table(spark, tables_dir, "car_policies"), table)
    return spark.table(table)


_TRIP_MAPPED = ", ".join(f"{duck_timestamp_sql(c)} AS {c}" if c in TRIP_TIMES else c for c in TRIP_FIELDS)
# Reference SQL (DuckDB): the 19 trip fields through the load's mapping, in source order.
TRIP_MAPPING_SQL = f"SELECT {_TRIP_MAPPED} FROM taxi_trips"
# Reference SQL (DuckDB): every trip with its two times read as UTC timestamps.
TRIP_TIMES_SQL = TRIP_MAPPING_SQL
