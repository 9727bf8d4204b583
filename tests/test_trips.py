import datetime as dt
import glob
import gzip
import json
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from itemflow.plans import trips as T
from tests import brute
from tests.conftest import duck_rows, rows_of

SPACE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def py_time(text):
    if text is None:
        return None
    try:
        if SPACE.match(text):
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        if ISO.match(text):
            v = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    except ValueError:
        return None
    return None


def test_trip_load_conversions(spark, each_tables):
    tables = each_tables
    got = T.trip_load(spark, tables)
    assert got.columns[:3] == ["congestion_surcharge", "dolocationid", "extra"]
    assert dict(got.dtypes)["passenger_count"] == "int"
    source = brute.table(tables, "taxi_trips")
    want = sorted(((r[7], py_time(r[5]), py_time(r[3])) for r in source), key=repr)
    have = sorted(((r["tripid"], r["lpep_pickup_datetime"], r["lpep_dropoff_datetime"]) for r in got.collect()),
                  key=repr)
    assert have == want
    assert got.filter(F.col("congestion_surcharge").isNotNull()).count() == 0


def test_trip_load_refuses_extra_fields(spark, tables):
    from itemflow.operators.conform import conform
    trips = spark.read.parquet(os.path.join(tables, "taxi_trips.parquet")).withColumn("surprise", F.lit(1))
    with pytest.raises(ValueError):
        conform(trips, T.target_schema(spark, tables))


def test_schema_check(spark, tables):
    got = {r["field"]: (r["source_type"], r["target_type"], r["action"]) for r in
           T.trip_schema_check(spark, tables).collect()}
    assert got["passenger_count"] == ("bigint", "int", "convert")
    assert got["lpep_pickup_datetime"] == ("string", "timestamp", "convert")
    assert got["congestion_surcharge"] == (None, "double", "fill_null")
    assert got["tripid"] == ("bigint", "bigint", "copy")
    assert len(got) == 20


def test_conversion_failures(spark, each_tables):
    tables = each_tables
    source = brute.table(tables, "taxi_trips")
    cols = spark.read.parquet(os.path.join(tables, "taxi_trips.parquet")).columns
    got = {r["column_name"]: (r["n_null_source"], r["n_failed"]) for r in
           T.trip_conversion_failures(spark, tables).collect()}
    for i, c in enumerate(cols):
        nulls = sum(1 for r in source if r[i] is None)
        if c.endswith("datetime"):
            failed = sum(1 for r in source if r[i] is not None and py_time(r[i]) is None)
        elif c == "passenger_count":
            failed = sum(1 for r in source if r[i] is not None and not -2**31 <= r[i] < 2**31)
        else:
            failed = 0
        assert got[c] == (nulls, failed), c


def test_key_check(spark, each_tables):
    tables = each_tables
    assert rows_of(T.trip_key_check(spark, tables)) == duck_rows(tables, T.TRIP_KEY_CHECK_SQL, ["taxi_trips"])


def test_profile_within_tolerance(spark, tables):
    import duckdb
    got = {r["column_name"]: r for r in T.field_profile_approx(spark, tables).collect()}
    path = f"{tables}/taxi_trips.parquet"
    for c, r in got.items():
        n, nulls, distinct = duckdb.sql(f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") '
                                        f"FROM '{path}'").fetchall()[0]
        assert (r["n_rows"], r["n_null"]) == (n, nulls)
        assert abs(r["n_distinct_est"] - distinct) <= 0.05 * distinct


def test_ordered_export_files_follow_tripid(spark, tables, scratch):
    out = os.path.join(scratch, "ordered")
    got = T.trip_ordered_export(spark, tables, output_path=out, max_records_per_file=4000)
    assert rows_of(got) == duck_rows(tables, T.TRIP_ROWS_SQL, ["taxi_trips"])
    files = sorted(glob.glob(os.path.join(out, "*.csv")))
    assert len(files) > 1
    ids = []
    for f in files:
        part = spark.read.options(header="true", multiLine="true").csv(f).select("tripid").collect()
        ids.extend(int(r[0]) for r in part)
        assert open(f).readline().startswith("dolocationid,")
    assert ids == sorted(ids)


def test_json_by_zone(spark, tables, scratch):
    out = os.path.join(scratch, "zones")
    got = T.trip_json_export_by_zone(spark, tables, output_path=out)
    assert rows_of(got) == duck_rows(tables, T.TRIP_ROWS_SQL, ["taxi_trips"])
    assert os.path.isdir(os.path.join(out, "pulocationid=132"))
    files = glob.glob(os.path.join(out, "pulocationid=*", "part-*"))
    plain = 0
    for f in files:
        with gzip.open(f, "rt") as fh:
            lines = fh.readlines()
        plain += sum(map(len, lines))
        assert all(v is not None and k != "pulocationid" for line in lines for k, v in json.loads(line).items())
    assert sum(map(os.path.getsize, files)) < plain / 3


def split_trips(spark, tables, folder, parts):
    trips = spark.read.parquet(os.path.join(tables, "taxi_trips.parquet"))
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        tmp = os.path.join(folder, f"_tmp{i}")
        trips.filter(F.pmod(F.col("tripid"), F.lit(parts)) == i).coalesce(1).write.parquet(tmp)
        src = glob.glob(os.path.join(tmp, "*.parquet"))[0]
        paths.append(os.path.join(folder, f"taxi_trips-{i:03d}.parquet"))
        shutil.move(src, paths[-1])
    return paths


def test_load_matches_reference_sql(spark, each_tables):
    tables = each_tables
    assert rows_of(T.trip_load(spark, tables)) == duck_rows(tables, T.TRIP_LOAD_SQL, ["taxi_trips"])


def test_conversion_failures_and_schema_check_match_reference_sql(spark, tables):
    assert rows_of(T.trip_conversion_failures(spark, tables)) == duck_rows(
        tables, T.TRIP_CONVERSION_FAILURES_SQL, ["taxi_trips"])
    assert rows_of(T.trip_schema_check(spark, tables)) == duck_rows(
        tables, T.TRIP_SCHEMA_CHECK_SQL, ["taxi_trips", "catalog_fields"])
