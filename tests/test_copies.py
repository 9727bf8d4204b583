"""Reports and copies of whole tables: purged feed, fleet peaks, claim rates, samples, range exports and synced copies."""
import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from itemflow.plans import changes, policies, trip_feed, trips
from itemflow.sinks.ranged import RangedTable
from itemflow.streaming import alarms
from tests.conftest import duck_rows, rows_of

JOBS = [
    (changes.change_feed_purge, changes.CHANGE_FEED_PURGE_SQL, "policy_changes"),
    (policies.claim_rate_report, policies.CLAIM_RATE_SQL, "car_policies"),
    (trip_feed.trip_fleet_peak, trip_feed.TRIP_FLEET_PEAK_SQL, "trip_feed"),
]


@pytest.mark.parametrize("job, sql, table", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_result_matches_sql(spark, each_tables, job, sql, table):
    got = rows_of(job(spark, each_tables))
    assert got and got == duck_rows(each_tables, sql, [table])


def test_a_purged_feed_tells_the_same_about_the_store_and_stays_purged(spark, tables, scratch):
    spark.sql("CREATE DATABASE purge")
    once = changes.change_feed_purge(spark, tables, database="purge")
    once.write.parquet(f"{scratch}/policy_changes.parquet")
    for job in (changes.policy_change_merge, changes.change_log_compact):
        assert rows_of(job(spark, scratch)) == rows_of(job(spark, tables))
    first = rows_of(spark.read.parquet(f"{scratch}/policy_changes.parquet"))
    assert rows_of(changes.change_feed_purge(spark, tables, database="purge")) == first  # old changes that land again go again


def test_samples_are_repeatable_and_their_sums_unbiased(spark, tables):
    rows = spark.read.parquet(f"{tables}/car_policies.parquet").distinct()
    able = rows.where("policy_tenure > 0 and policy_tenure < double('inf')")
    total = {r.segment: (r.n, r.w) for r in able.groupBy("segment").agg(F.count("*").alias("n"), F.sum("policy_tenure").alias("w")).collect()}
    got = policies.policy_segment_sample(spark, tables)
    assert rows_of(got) == rows_of(policies.weighted_sample(rows.repartition(7), "policy_tenure", "segment", 200, 1))
    drawn = {r.segment: (r.n, r.w) for r in got.groupBy("segment").agg(F.count("*").alias("n"), F.sum("estimate").alias("w")).collect()}
    assert {s: n for s, (n, _) in drawn.items()} == {s: min(200, n) for s, (n, _) in total.items()}
    assert all(abs(w / total[s][1] - 1) < 0.4 for s, (_, w) in drawn.items())
    few = spark.range(40).selectExpr("id", "1 as part", "double(id % 9 + 1) as w")
    sums = [policies.weighted_sample(few, "w", "part", 8, seed).where("id < 10").agg(F.sum("estimate")).first()[0] or 0 for seed in range(60)]
    assert sum(sums) / 60 == pytest.approx(sum(k % 9 + 1 for k in range(10)), rel=0.25)


def test_range_exports_keep_all_rows_and_touch_few_files(spark, tables, scratch):
    got = trips.trip_range_export(spark, tables, output_path=scratch).cache()
    source = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    assert Counter(rows_of(got.drop("file_name"))) == Counter(rows_of(source))
    n, files = got.count(), {r.file_name: r["count"] for r in got.groupBy("file_name").count().collect()}
    assert 32 <= len(files) <= 64 and max(files.values()) <= n / 20
    day = F.to_date(trips.parse_datetime_utc(F.col("lpep_pickup_datetime")))
    for value in (F.col("pulocationid"), day):
        held = got.groupBy(value.alias("v")).agg(F.count("*").alias("n"), F.count_distinct("file_name").alias("files")).where("v is not null")
        assert held.where((F.col("n") <= n / 8) & (F.col("files") > len(files) / 2)).count() == 0
    listed = [json.loads(x) for f in os.listdir(f"{scratch}/_coverage") if f.endswith(".json") for x in open(f"{scratch}/_coverage/{f}")]
    assert {x["file_name"]: x["n_rows"] for x in listed} == files


def test_a_sync_rewrites_only_ranges_that_differ(spark, scratch):
    rows = spark.range(-3500, 5000).selectExpr("id", "if(id % 3 = 0, null, id) as a", "if(id % 3 = 0, id, null) as b", "'x' as text")
    copy = RangedTable(spark, scratch, rows.schema, "id", 100)
    assert {r.action for r in copy.sync(rows).collect()} == {"rewritten"}
    swapped = F.col("id").between(-120, -101)
    source = (rows.where("id < 4900").union(rows.where("id = 7"))
              .select("id", F.when(swapped, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(swapped, F.col("a")).otherwise(F.col("b")).alias("b"), "text"))
    done = {r.range_no: (r.n_rows, r.action) for r in copy.sync(source).collect()}
    assert {k for k, (_, action) in done.items() if action == "rewritten"} == {0, -2} and done[0][0] == 101 and set(done) == set(range(-35, 49))
    assert Counter(rows_of(copy.read())) == Counter(rows_of(source))
    assert {r.action for r in copy.sync(source).collect()} == {"kept"}


def _alarms_by_definition(rows, wait):
    """Alarms of (seq, key, op, loaded_at) rows, judged one by one."""
    once = sorted({r[0]: r for r in rows}.values())
    end, by_key = max(r[3] for r in rows), defaultdict(list)
    for r in once:
        if r[2] in ("INSERT", "MODIFY", "REMOVE"):
            by_key[r[1]].append(r)
    def problem(op, before):
        if before is None:
            return "starts_midway" if op != "INSERT" else None
        if op == "INSERT":
            return "insert_on_existing" if before[2] != "REMOVE" else None
        return "change_on_removed" if before[2] == "REMOVE" else None
    found = set()
    for group in by_key.values():
        for k, (seq, key, op, loaded) in enumerate(group):
            landed = [r for r in group[:k] if r[3] <= loaded + wait]
            before, now = landed[-1] if landed else None, group[k - 1] if k else None
            if loaded + wait <= end and problem(op, before):
                found.add((seq, *key, op, before and before[0], problem(op, before), loaded + wait, problem(op, now) is None))
    return found


def test_alarms_equal_their_definition_in_any_batches(spark, tables, scratch):
    feed = spark.read.parquet(f"{tables}/policy_changes.parquet")
    rows = [(r.seq, (r.policy_id, r.age_of_car), r.op, r.loaded_at) for r in feed.collect()]
    want = _alarms_by_definition(rows, dt.timedelta(hours=24))
    assert {tuple(r) for r in alarms.change_gap_alarm(spark, tables).collect()} == want and any(w[-1] for w in want)
    cuts = sorted({r[3] for r in rows})
    cuts = [None, cuts[len(cuts) // 3], cuts[len(cuts) // 2], None]
    os.makedirs(f"{scratch}/in")
    for k in range(3):
        part = feed.where(F.lit(True) if cuts[k] is None else F.col("loaded_at") >= cuts[k])
        part = part.where(F.lit(True) if cuts[k + 1] is None else F.col("loaded_at") < cuts[k + 1])
        part.write.parquet(f"{scratch}/in/policy_changes-{k}.parquet")
        found = alarms.alarm_stream(spark, f"{scratch}/in", f"{scratch}/state", schema=feed.schema)
    assert {tuple(r) for r in found.read().select("seq", "policy_id", "age_of_car", "op", "previous_seq", "problem", "raised_at", "resolved").collect()} == want
