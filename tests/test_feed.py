import datetime as dt

import pytest

from itemflow.plans import catalog, items, orders, trip_feed
from tests.conftest import duck_rows, rows_of

JOBS = [
    (trip_feed.trip_late_arrivals, trip_feed.TRIP_LATE_ARRIVALS_SQL, "trip_feed"),
    (trip_feed.trip_day_revisions, trip_feed.TRIP_DAY_REVISIONS_SQL, "trip_feed"),
    (orders.order_item_companions, orders.ORDER_ITEM_COMPANIONS_SQL, "order_items"),
    (items.item_mapping_load, items.ITEM_MAPPING_LOAD_SQL, "policy_items"),
    (items.store_export, items.STORE_EXPORT_SQL, "policy_items"),
]


@pytest.mark.parametrize("job, sql, table", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_result_matches_sql(spark, each_tables, job, sql, table):
    close = lambda rows: sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows), key=repr)
    got, expected = close(rows_of(job(spark, each_tables))), close(duck_rows(each_tables, sql, [table]))
    assert got and got == expected


def test_a_correction_moves_a_trip_to_another_day(spark, tmp_path):
    at = lambda day: dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc)
    rows = [(1, at(2), 7, "2026-01-01 10:00:00", 5.0), (3, at(3), 7, "2026-01-02 10:00:00", 6.0),
            (2, at(4), 7, "2026-01-01 10:00:00", 9.0), (3, at(3), 7, "2026-01-02 10:00:00", 6.0)]
    spark.createDataFrame(rows, "feed_seq long, landed_at timestamp, tripid long, lpep_pickup_datetime string, "
                                "total_amount double").write.parquet(f"{tmp_path}/trip_feed.parquet")
    day = lambda d: dt.date(2026, 1, d)
    assert {tuple(r) for r in trip_feed.trip_day_revisions(spark, str(tmp_path)).collect()} == {
        (day(1), day(2), 1, 1, 5.0), (day(1), day(3), 2, 0, 0.0), (day(2), day(3), 1, 1, 6.0)}


def test_mapped_loads_append_and_return_their_own_rows(spark, tables):
    spark.sql("CREATE DATABASE IF NOT EXISTS mapped")
    first = items.item_mapping_load(spark, tables, database="mapped").count()
    assert items.item_mapping_load(spark, tables, database="mapped").count() == first
    assert spark.table("mapped.policy_item_values").count() == 2 * first


def test_catalog_refresh_registers_live_tables_and_deprecates_lost_ones(spark, each_tables, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS live")
    run = lambda: rows_of(catalog.catalog_refresh(spark, each_tables, database="live", registry_dir=f"{tmp_path}/fields"))
    first = run()
    assert run() == first and len({r[:2] for r in first}) == len(first)
    found = {(t, f): (kind, status) for t, f, kind, status in first}
    assert found["demo_policy_source", "make"] == ("variant", "active")
    assert found["demo_policy_source", "drivers"] == ("array", "active")
    assert found["demo_taxi_trips", "tripid"] == ("bigint", "active")
    assert found["demo_order_items", "orderId"] == ("string", "deprecated")
    families = {}
    for field, kind, _ in duck_rows(each_tables, items.SCHEMA_CRAWL_SQL, ["policy_items"]):
        families.setdefault(field, set()).add(kind)
    assert {f: k for (t, f), (k, _) in found.items() if t == "demo_policy_source"} == {
        f: {"long": "bigint"}.get(*2 * tuple(k)) if len(k) == 1 else "variant" for f, k in families.items()}
    assert spark.table("live.demo_taxi_trips").count() == spark.read.parquet(f"{each_tables}/taxi_trips.parquet").count()
    assert "make" in spark.table("live.demo_policy_source").columns
