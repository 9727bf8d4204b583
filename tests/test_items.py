import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from itemflow.plans import items as I
from itemflow.sources.catalog import FieldRegistry
from tests import brute


def lines_folder(spark, folder, texts, file="exports/e-000.jsonl"):
    rows = [(file, i + 1, None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "export_file string, line_no bigint, exported_at timestamp, item string")
    df.write.mode("append").parquet(os.path.join(folder, "policy_items.parquet"))


def test_ingest_matches_brute_force(spark, each_tables, scratch):
    tables = each_tables
    got = I.policy_item_ingest(spark, tables, output_dir=os.path.join(scratch, "ingest"))
    have = {(r["export_file"], r["line_no"]): (r["policy_id"], r["age_of_car"], r["status"]) for r in got.collect()}
    want = {k: (v[0], v[1], v[3]) for k, v in brute.ingest(tables).items()}
    assert have == want
    assert os.path.isdir(os.path.join(scratch, "ingest", "lines", "status=valid"))


def test_ingest_odd_lines(spark, scratch):
    # Made-up export lines: broken, repeated members, non-objects, missing and repeated keys.
    texts = ['{"policy_id":"A","age_of_car":"0.5","make":1}',
             '{"age_of_car":"0.5","policy_id":"A"}',
             '{"policy_id":"A","age_of_car":"0.50"}',
             '{"policy_id":"B","age_of_car":""}',
             '{"policy_id":"C","age_of_car":0.5}',
             '{"policy_id":"D","age_of_car":null}',
             '{"policy_id":"E"',
             '{"policy_id":"F","policy_id":"F","age_of_car":"1"}',
             '[1,2]', "", "null",
             '{"Policy_id":"G","age_of_car":"1"}']
    lines_folder(spark, scratch, texts)
    got = I.policy_item_ingest(spark, scratch, output_dir=os.path.join(scratch, "out"))
    status = [r["status"] for r in got.orderBy("line_no").collect()]
    assert status == ["duplicate_key", "duplicate_key", "valid", "missing_key", "missing_key", "missing_key",
                      "rejected", "rejected", "rejected", "rejected", "rejected", "missing_key"]


def test_schema_crawl_matches_brute_force(spark, each_tables, scratch):
    tables = each_tables
    got = I.schema_crawl(spark, tables, registry_dir=os.path.join(scratch, "registry"))
    assert {(r["field"], r["type"]): r["n_rows"] for r in got.collect()} == dict(brute.crawl(tables))
    registry = FieldRegistry(spark, os.path.join(scratch, "registry")).fields()
    types = {r["field"]: r["data_type"] for r in registry.filter("table_name = 'demo_policy_source'").collect()}
    assert types["make"] == "variant" and types["policy_id"] == "string"
    assert types["drivers"].startswith("array<struct<")


def test_quality_summary(spark, each_tables):
    tables = each_tables
    got = {r["export_file"]: r.asDict() for r in I.ingest_quality_summary(spark, tables).collect()}
    ingested = brute.ingest(tables)
    _, copies = brute.distinct_lines(tables)
    for f, row in got.items():
        ids = [k for k in ingested if k[0] == f]
        assert row["n_lines"] == len(ids)
        statuses = Counter(ingested[k][3] for k in ids)
        assert row["n_valid"] == statuses["valid"] and row["n_rejected"] == statuses["rejected"]
        assert row["n_missing_key"] == statuses["missing_key"]
        assert row["n_duplicate_key"] == statuses["duplicate_key"]
        assert row["n_repeated"] == sum(1 for k in ids if copies[k] > 1)


def test_sampled_discovery_within_tolerance(spark, tables):
    truth = brute.crawl(tables)
    n_lines = sum(1 for v in brute.distinct_lines(tables)[0].values() if brute.parse(v) is not None)
    got = {(r["field"], r["type"]): r["n_rows_est"] for r in I.sampled_schema_discovery(spark, tables).collect()}
    for pair, est in got.items():
        assert truth[pair] > 0
    for pair, n in truth.items():
        if n >= 0.01 * n_lines:
            assert abs(got[pair] - n) <= 0.1 * n, pair


def test_item_scan_and_make_struct(spark, tables):
    scan = I.item_scan(spark, tables)
    types = dict((f.name, f.dataType.simpleString()) for f in scan.schema.fields)
    assert types["make"] == "variant" and types["model"] == "string"
    assert types["drivers"] == "array<struct<age:bigint>>"
    assert types["address"] == "struct<city:string,zip:string>"
    made = I.item_make_struct(spark, tables)
    assert [c for c in made.columns if c not in ("export_file", "line_no")] == ["policy_tenure", "make", "is_claim"]
    make = made.select("make.*")
    counts = made.filter(F.col("make").isNotNull()).select(sum(
        F.col(f"make.{c}").isNotNull().cast("int") for c in make.columns).alias("n")).distinct().collect()
    assert [r["n"] for r in counts] == [1]


def test_match_catalog_conversions(spark, scratch):
    # Made-up items with each value form a bigint or double field can hold.
    texts = ['{"policy_id":"A","age_of_car":"1","make":7,"policy_tenure":"5e-1","is_claim":true,"model":3}',
             '{"policy_id":"B","age_of_car":"1","make":-7.9,"policy_tenure":2,"is_claim":false}',
             '{"policy_id":"C","age_of_car":"1","make":" 12 ","policy_tenure":"x","is_claim":"1"}',
             '{"policy_id":"D","age_of_car":"1","make":"n/a","policy_tenure":[1],"is_claim":null}',
             '{"policy_id":"E","age_of_car":"1","make":"7.5","policy_tenure":{"a":1}}']
    lines_folder(spark, scratch, texts)
    import shutil
    shutil.copy(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "catalog_fields.parquet"), scratch)
    got = [r.asDict() for r in I.item_match_catalog(spark, scratch).orderBy("line_no").collect()]
    assert [r["make"] for r in got] == [7, -7, 12, None, None]
    assert [r["policy_tenure"] for r in got] == [0.5, 2.0, None, None, None]
    assert [r["is_claim"] for r in got] == [1, 0, 1, None, None]
    assert got[0]["model"] is None


def _upsert_truth(tables):
    latest = {}
    for lid, (pid, age, obj, status) in sorted(brute.ingest(tables).items()):
        if status in ("valid", "duplicate_key"):
            latest[(pid, age)] = lid
    return latest


def test_export_diff_matches_brute_force(spark, each_tables):
    tables = each_tables
    per = defaultdict(dict)
    for (f, n), (pid, age, obj, status) in sorted(brute.ingest(tables).items()):
        if status in ("valid", "duplicate_key"):
            per[f][(pid, age)] = obj
    files = sorted(brute.distinct_lines(tables)[0].keys())
    order = sorted({f for f, _ in files})
    state, want = {}, {}
    for f in order:
        for key, obj in per[f].items():
            if f != order[0]:
                before = state.get(key)
                want[(f, *key)] = ("inserted" if before is None else
                                   "unchanged" if brute.canon(before) == brute.canon(obj) else "updated")
        state.update(per[f])
    got = {(r["export_file"], r["policy_id"], r["age_of_car"]): r["change"]
           for r in I.export_diff(spark, tables).collect()}
    assert got == want


def test_schema_version_history(spark, each_tables):
    tables = each_tables
    seen = defaultdict(set)
    want = {}
    by_file = defaultdict(lambda: defaultdict(set))
    for (f, _n), text in brute.distinct_lines(tables)[0].items():
        obj = brute.parse(text)
        for k, v in (obj or {}).items():
            if brute.family(v):
                by_file[f][k].add(brute.family(v))
    for f in sorted(by_file):
        for k, fams in by_file[f].items():
            new = seen[k] | fams
            if new != seen[k]:
                want[(f, k)] = (",".join(sorted(new)), "added" if not seen[k] else "widened")
            seen[k] = new
    got = {(r["export_file"], r["field"]): (r["families"], r["change"])
           for r in I.schema_version_history(spark, tables).collect()}
    assert got == want


def test_drift_update(spark, tables, scratch):
    got = {(r["table_name"], r["field"]): (r["old_type"], r["new_type"], r["change"])
           for r in I.schema_drift_update(spark, tables, registry_dir=os.path.join(scratch, "reg")).collect()}
    assert got[("demo_policy_source", "policy_id")] == ("string", "string", "unchanged")
    assert got[("demo_policy_source", "make")][2] == "retyped"
    assert got[("demo_policy_source", "segment")] == (None, "string", "added")
    assert all(v[2] == "deprecated" for k, v in got.items() if k[0] == "demo_order_items")
    reg = FieldRegistry(spark, os.path.join(scratch, "reg")).fields()
    assert {r["status"] for r in reg.filter("table_name = 'demo_order_items'").collect()} == {"deprecated"}


def test_item_csv_export_round_trip(spark, each_tables, scratch):
    tables = each_tables
    out = os.path.join(scratch, "csv")
    got = I.item_csv_export(spark, tables, output_path=out)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    ingested = brute.ingest(tables)
    valid = {k: v[2] for k, v in ingested.items() if v[3] == "valid"}
    rows = {(r["export_file"], r["line_no"]): r for r in got.collect()}
    assert set(rows) == set(valid)
    import json
    for k, obj in list(valid.items())[:2000]:
        r = rows[k]
        for name in ("notes", "drivers", "make", "policy_tenure"):
            v = obj.get(name)
            if v is None:
                assert r[name] is None
            elif isinstance(v, str):
                assert r[name] == v
            else:
                assert brute.canon(json.loads(r[name])) == brute.canon(v) or json.loads(r[name]) == v


def test_item_queries_match_reference_sql(spark, each_tables):
    tables = each_tables
    from tests.conftest import duck_rows, rows_of
    assert rows_of(I.schema_crawl(spark, tables)) == duck_rows(tables, I.SCHEMA_CRAWL_SQL, ["policy_items"])
    assert rows_of(I.ingest_quality_summary(spark, tables)) == duck_rows(
        tables, I.INGEST_QUALITY_SUMMARY_SQL, ["policy_items"])
    assert rows_of(I.schema_version_history(spark, tables)) == duck_rows(
        tables, I.SCHEMA_VERSION_HISTORY_SQL, ["policy_items"])
    assert rows_of(I.item_match_catalog(spark, tables)) == duck_rows(tables, I.ITEM_MATCH_CATALOG_SQL, ["policy_items"])


def test_item_conversion_failures(spark, each_tables):
    import re
    from tests.conftest import duck_rows, rows_of
    tables = each_tables
    got = {r["field"]: (r["n_null"], r["n_failed"]) for r in I.item_conversion_failures(spark, tables).collect()}
    assert rows_of(I.item_conversion_failures(spark, tables)) == duck_rows(
        tables, I.ITEM_CONVERSION_FAILURES_SQL, ["policy_items"])
    integer = re.compile(r"^\s*[+-]?[0-9]+\s*$")
    decimal = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")

    def to_long(v):
        if isinstance(v, bool):
            return int(v)
        if isinstance(v, (int, float)):
            return int(v) if -2**63 <= v < 2**63 else None
        if isinstance(v, str) and integer.match(v):
            return int(v)
        return None

    def to_double(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str) and decimal.match(v):
            return float(v)
        return None

    rules = {"policy_id": lambda v: v if isinstance(v, str) else None, "age_of_car": lambda v: v if isinstance(v, str)
             else None, "model": lambda v: v if isinstance(v, str) else None, "policy_tenure": to_double,
             "make": to_long, "is_claim": to_long}
    objs = [brute.parse(t) for t in brute.distinct_lines(tables)[0].values()]
    objs = [o for o in objs if o is not None]
    for name, rule in rules.items():
        values = [o.get(name) for o in objs]
        assert got[name] == (sum(1 for v in values if v is None),
                             sum(1 for v in values if v is not None and rule(v) is None)), name


def test_make_struct_matches_brute_force(spark, each_tables):
    tables = each_tables
    families = {}
    objs = {}
    for lid, text in brute.distinct_lines(tables)[0].items():
        obj = brute.parse(text)
        if obj is None:
            continue
        objs[lid] = obj
        for k, v in obj.items():
            if brute.family(v):
                families.setdefault(k, set()).add(brute.family(v))
    mixed = sorted(k for k, f in families.items() if len(f) > 1)
    got = I.item_make_struct(spark, tables)
    assert sorted(got.columns[2:]) == mixed
    for r in got.collect():
        obj = objs[(r["export_file"], r["line_no"])]
        for name in mixed:
            v, s = obj.get(name), r[name]
            if v is None:
                assert s is None
                continue
            members = s.asDict()
            assert sorted(members) == sorted(families[name])
            assert [m for m, x in members.items() if x is not None] == [brute.family(v)]
            if brute.family(v) in ("long", "double", "string", "boolean"):
                assert members[brute.family(v)] == v


def test_item_scan_values_match_brute_force(spark, each_tables):
    import json
    tables = each_tables
    objs = {}
    for lid, text in brute.distinct_lines(tables)[0].items():
        obj = brute.parse(text)
        if obj is not None:
            objs[lid] = obj
    scan = I.item_scan(spark, tables)
    variant_cols = [f.name for f in scan.schema.fields if f.dataType.simpleString() == "variant"]
    shown = scan.select(*[F.to_json(c).alias(c) if c in variant_cols else F.col(c) for c in scan.columns])
    rows = shown.collect()
    assert len(rows) == len(objs)
    for r in rows:
        obj = objs[(r["export_file"], r["line_no"])]
        for name in ("policy_id", "age_of_car", "model", "segment", "notes"):
            if name in r.asDict():
                assert r[name] == (obj.get(name) if isinstance(obj.get(name), str) else None)
        for name in variant_cols:
            v = obj.get(name)
            if v is None:
                assert r[name] is None
                continue
            back = json.loads(r[name])
            if brute.family(v) in ("long", "double"):
                assert brute.family(back) in ("long", "double") and float(back) == float(v)
            else:
                assert brute.canon(back) == brute.canon(v)
        if "address" in r.asDict() and obj.get("address") is not None:
            assert r["address"].asDict() == {k: obj["address"].get(k) for k in ("city", "zip")}
        if "drivers" in r.asDict() and obj.get("drivers") is not None:
            assert [d["age"] for d in r["drivers"]] == [d.get("age") for d in obj["drivers"]]


def test_quarantine_keeps_the_text_of_rejected_lines(spark, scratch):
    # Made-up lines: one item and one broken line.
    lines_folder(spark, scratch, ['{"policy_id":"A","age_of_car":"1"}', '{"policy_id":'])
    valid, quarantine = I.ingest(spark, spark.read.parquet(f"{scratch}/policy_items.parquet"), f"{scratch}/out")
    assert valid.count() == 1
    assert [(r["status"], r["text"]) for r in quarantine.collect()] == [("rejected", '{"policy_id":')]


def test_item_key_history_matches_brute_force(spark, each_tables):
    last = {}
    for (file, line), (pid, age, obj, status) in sorted(brute.ingest(each_tables).items()):
        if status not in ("rejected", "missing_key"):
            last[pid, age, file] = (line, obj)
    want, before = {}, {}
    for (pid, age, file), (line, obj) in sorted(last.items()):
        now = {k: brute.canon(v) for k, v in obj.items()}
        step, old = before.get((pid, age), (0, {}))
        changed = sorted(k for k in now.keys() | old.keys() if k not in now or k not in old or now[k] != old[k])
        want[pid, age, file] = (step + 1, line, "inserted" if not step else "updated" if changed else "unchanged", changed)
        before[pid, age] = (step + 1, now)
    got = I.item_key_history(spark, each_tables).drop("item").collect()
    assert {(r.policy_id, r.age_of_car, r.export_file): (r.step, r.line_no, r.change, r.changed_fields) for r in got} == want
    assert len(got) == len(want)
