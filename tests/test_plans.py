"""Physical plans: the work stays in the JVM, filters and projections reach the scan, and the
one-file export shuffles once."""

import os

from itemflow.operators.ordering import text_desc
from itemflow.operators.projection import below, select_fields
from itemflow.plans import changes, items, policies, trips


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_policy_export_plan(spark, tables):
    df = spark.read.parquet(os.path.join(tables, "car_policies.parquet"))
    rows = below(select_fields(df, policies.EXPORT_COLUMNS), "age_of_car", 0.7)
    plan = plan_text(rows.repartition(1).sortWithinPartitions(*text_desc("age_of_car", ["policy_id"])))
    assert plan.count("Exchange") == 1
    assert "segment" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_evaluation(spark, tables):
    jobs = [policies.policy_key_check(spark, tables), items.item_match_catalog(spark, tables),
            changes.policy_snapshot_as_of(spark, tables), trips.trip_conversion_failures(spark, tables),
            trips.field_profile_approx(spark, tables)]
    for df in jobs:
        plan = plan_text(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_key_check_uses_aggregate_not_window(spark, tables):
    plan = plan_text(policies.policy_key_check(spark, tables))
    assert "Window" not in plan and "HashAggregate" in plan


def test_snapshot_pushes_time_filter(spark, tables):
    plan = plan_text(changes.policy_snapshot_as_of(spark, tables))
    assert "PushedFilters: [IsNotNull(event_time), LessThanOrEqual(event_time" in plan
