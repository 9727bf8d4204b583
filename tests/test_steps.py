import os

import pytest

from itemflow.plans import steps
from tests.conftest import duck_rows, rows_of

CASES = [
    (steps.catalog_scan, steps.POLICY_TABLE_SQL, ["car_policies"]),
    (steps.policy_export_columns, steps.POLICY_EXPORT_COLUMNS_SQL, ["car_policies"]),
    (steps.young_cars, steps.YOUNG_CARS_SQL, ["car_policies"]),
    (steps.trip_mapping, steps.TRIP_MAPPING_SQL, ["taxi_trips"]),
    (steps.trip_times, steps.TRIP_TIMES_SQL, ["taxi_trips"]),
    (steps.policies_by_age, steps.POLICY_TABLE_SQL, ["car_policies"]),
    (steps.policies_in_one_partition, steps.POLICY_TABLE_SQL, ["car_policies"]),
    (steps.policy_catalog_append, steps.POLICY_CATALOG_APPEND_SQL, ["car_policies"]),
]


@pytest.mark.parametrize("job,sql,names", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_reference_sql(spark, each_tables, job, sql, names):
    assert rows_of(job(spark, each_tables)) == duck_rows(each_tables, sql, names)


def test_csv_round_trip_and_one_partition(spark, each_tables, scratch):
    got = steps.policy_csv_round_trip(spark, each_tables, output_path=os.path.join(scratch, "csv"))
    assert rows_of(got) == duck_rows(each_tables, steps.POLICY_TABLE_SQL, ["car_policies"])
    assert steps.policies_in_one_partition(spark, each_tables).rdd.getNumPartitions() == 1


def test_catalog_append_keeps_the_table_order(spark, tables):
    got = steps.policy_catalog_append(spark, tables)
    assert got.columns == sorted(got.columns)


def test_sort_desc_orders_text(spark, tables):
    ages = [r["age_of_car"] for r in steps.policies_by_age(spark, tables).select("age_of_car").collect()]
    present = [a for a in ages if a is not None]
    assert present == sorted(present, reverse=True)
    assert all(a is None for a in ages[len(present):])


def test_field_types_match_crawl(spark, tables):
    from itemflow.plans.items import SCHEMA_CRAWL_SQL
    assert rows_of(steps.item_field_types(spark, tables)) == duck_rows(tables, SCHEMA_CRAWL_SQL, ["policy_items"])
