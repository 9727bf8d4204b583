import os
from collections import defaultdict

from itemflow.plans import changes as C
from tests import brute
from tests.conftest import duck_rows, rows_of


def test_merge_matches_reference_sql(spark, each_tables, scratch):
    tables = each_tables
    got = C.policy_change_merge(spark, tables, table_dir=os.path.join(scratch, "state"))
    assert rows_of(got) == duck_rows(tables, C.POLICY_CHANGE_MERGE_SQL, ["policy_changes"])


def test_snapshot_and_between(spark, each_tables):
    tables = each_tables
    assert rows_of(C.policy_snapshot_as_of(spark, tables)) == duck_rows(
        tables, C.POLICY_SNAPSHOT_AS_OF_SQL, ["policy_changes"])
    assert rows_of(C.policy_changes_between(spark, tables)) == duck_rows(
        tables, C.POLICY_CHANGES_BETWEEN_SQL, ["policy_changes"])


def validate_brute(tables):
    per_seq = {}
    copies = defaultdict(int)
    for seq, pid, age, op, image, _e, _l in brute.table(tables, "policy_changes"):
        per_seq[seq] = (pid, age, op, image)
        copies[seq] += 1
    out = {}
    for seq, (pid, age, op, image) in per_seq.items():
        if op not in ("INSERT", "MODIFY", "REMOVE"):
            status = "unknown_op"
        elif op in ("INSERT", "MODIFY"):
            obj = brute.parse(image)
            ok = obj is not None and obj.get("policy_id") == pid and obj.get("age_of_car") == age \
                and isinstance(obj.get("policy_id"), str) and isinstance(obj.get("age_of_car"), str)
            status = "valid" if ok else "bad_image"
        else:
            status = "image_on_remove" if image is not None else "valid"
        out[seq] = (pid, age, op, status, copies[seq])
    return out


def test_validate_matches_brute_force(spark, each_tables, scratch):
    tables = each_tables
    got = C.change_feed_validate(spark, tables, quarantine_dir=os.path.join(scratch, "q"))
    have = {r["seq"]: (r["policy_id"], r["age_of_car"], r["op"], r["status"], r["n_copies"]) for r in got.collect()}
    assert have == validate_brute(tables)
    assert any(d.startswith("status=bad_image") for d in os.listdir(os.path.join(scratch, "q")))


def test_change_schema_crawl(spark, tables):
    from collections import Counter
    counts = Counter()
    seen = set()
    for seq, *_rest in brute.table(tables, "policy_changes"):
        pass
    for seq, pid, age, op, image, _e, _l in brute.table(tables, "policy_changes"):
        if seq in seen:
            continue
        seen.add(seq)
        obj = brute.parse(image)
        for k, v in (obj or {}).items():
            if brute.family(v):
                counts[(k, brute.family(v))] += 1
    got = {(r["field"], r["type"]): r["n_rows"] for r in C.change_schema_crawl(spark, tables).collect()}
    assert got == dict(counts)


def test_validate_and_crawl_match_reference_sql(spark, each_tables):
    tables = each_tables
    assert rows_of(C.change_feed_validate(spark, tables)) == duck_rows(
        tables, C.CHANGE_FEED_VALIDATE_SQL, ["policy_changes"])
    assert rows_of(C.change_schema_crawl(spark, tables)) == duck_rows(
        tables, C.CHANGE_SCHEMA_CRAWL_SQL, ["policy_changes"])


def test_feed_lag_against_exact_figures(spark, each_tables):
    import datetime as dt
    per_day = defaultdict(list)
    seen = set()
    for seq, _pid, _age, _op, _img, event, loaded in brute.table(each_tables, "policy_changes"):
        if seq in seen:
            continue
        seen.add(seq)
        day = loaded.astimezone(dt.timezone.utc).date()
        per_day[day].append((loaded - event).total_seconds())
    got = {r["landing_date"]: r for r in C.change_feed_lag(spark, each_tables).collect()}
    assert set(got) == set(per_day)
    for day, lags in per_day.items():
        lags.sort()
        r = got[day]
        assert r["n_changes"] == len(lags)
        assert r["n_late"] == sum(1 for x in lags if x > 3600)
        assert abs(r["lag_max_s"] - lags[-1]) < 1e-6
        for q, name in ((0.5, "lag_p50_s"), (0.95, "lag_p95_s")):
            rank = sum(1 for x in lags if x <= r[name])
            assert abs(rank - q * len(lags)) <= 0.01 * len(lags) + 1


def test_gaps_and_history_match_reference_sql(spark, each_tables, scratch):
    assert rows_of(C.change_feed_gaps(spark, each_tables)) == duck_rows(
        each_tables, f"SELECT seq, policy_id, age_of_car, op, previous_seq, problem FROM ({C.CHANGE_FEED_GAPS_SQL})", ["policy_changes"])
    assert rows_of(C.policy_history(spark, each_tables, output_dir=os.path.join(scratch, "history"))) == duck_rows(
        each_tables, C.POLICY_HISTORY_SQL, ["policy_changes"])


def test_changes_of_a_key_are_linked_across_stretches(spark):
    from itemflow.sources.changes import in_key_order
    # Made-up changes far apart in seq, one of them delivered twice.
    rows = [(1, "A", "1", "INSERT"), (2, "A", "1", "MODIFY"), (2, "A", "1", "MODIFY"), (3 << 20, "A", "1", "REMOVE"),
            (9 << 20, "A", "1", "INSERT"), (5, "B", "1", "INSERT")]
    got = in_key_order(spark.createDataFrame(rows, "seq long, policy_id string, age_of_car string, op string"), "op")
    assert {r.seq: (r.previous and r.previous.seq, r.following and r.following.seq, r.version) for r in got.collect()} == {
        1: (None, 2, 1), 2: (1, 3 << 20, 2), 3 << 20: (2, 9 << 20, 2), 9 << 20: (3 << 20, None, 3), 5: (None, None, 1)}
