import json
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from itemflow.plans import discovery, nested
from itemflow.runtime import written
from itemflow.sources.items import counted_objects
from tests import brute
from tests.conftest import duck_rows, rows_of


def _walk(value, path=None, list_path="", positions=""):
    """Every value inside a parsed item as (path, list_path, positions, value)."""
    if isinstance(value, dict):
        for k, v in value.items():
            name = "".join("\\" + c if c in ".[\\" else c for c in k)
            here = name if path is None else f"{path}.{name}"
            yield here, list_path, positions, v
            yield from _walk(v, here, list_path, positions)
    elif isinstance(value, list):
        for i, v in enumerate(value):
            here, place = f"{path}[]", f"{positions}.{i}" if positions else str(i)
            yield here, here, place, v
            yield from _walk(v, here, here, place)


def _lines(spark, items):
    return spark.createDataFrame([("f", k, None, i) for k, i in enumerate(items)],
                                 "export_file string, line_no long, exported_at timestamp, item string")


# Made-up items: lists in lists, empty containers, names with special characters.
ODD = ['{"a": [[1, 2.5], [], ["x", null]], "b": {"c.d": {"e[0]": [true]}, "f\\\\g": {}}, "": {"": 1}}', '{"a": 7}', "{}", '{"a": {"a": 1, "a": 2}}', "x"]


def test_types_of_every_path_equal_a_recursive_walk(spark, each_tables, scratch):
    _lines(spark, ODD).write.parquet(f"{scratch}/policy_items.parquet")
    for tables in (each_tables, scratch):
        values, rows = Counter(), Counter()
        for text in brute.distinct_lines(tables)[0].values():
            kinds = [(p, brute.family(v)) for p, _, _, v in _walk(brute.parse(text) or {}) if v is not None]
            values.update(kinds)
            rows.update(set(kinds))
        got = nested.nested_schema_crawl(spark, tables)
        assert {(r.path, r.type): (r.n_rows, r.n_values) for r in got.collect()} == {k: (rows[k], values[k]) for k in values}


def test_items_can_be_rebuilt_from_their_values_and_flat_tables_join(spark, each_tables, scratch):
    out = f"{scratch}/flat"
    _lines(spark, ODD).write.parquet(f"{scratch}/policy_items.parquet")
    for tables in (each_tables, scratch):
        want = Counter()
        for (file, line), text in brute.distinct_lines(tables)[0].items():
            want.update((file, line, lp, p, pos, "null" if v is None else json.dumps(v)) for p, lp, pos, v in _walk(brute.parse(text) or {})
                        if not (isinstance(v, (dict, list)) and v))
        got = nested.item_relational_load(spark, tables, output_dir=f"{out}/{tables[-4:]}")
        text = F.coalesce(F.to_json("value"), F.lit("null"))
        number = lambda t: json.dumps(json.loads(t))
        assert Counter((*r[:5], number(r[5])) for r in got.select(*got.columns[:5], text).collect()) == Counter(
            {(*k[:5], number(k[5])): n for k, n in want.items()})
    flat = spark.read.parquet(f"{out}/{each_tables[-4:]}/*drivers")
    ages = [v["age"] for t in brute.distinct_lines(each_tables)[0].values() for v in (brute.parse(t) or {}).get("drivers") or [] if v.get("age")]
    assert flat.where("age is not null").count() == len(ages) > 0 and {"export_file", "line_no", "positions"} <= set(flat.columns)


def _times_parsed(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def test_unfolding_does_not_repeat_the_parse_for_a_filter(spark, scratch, monkeypatch):
    steps = []
    monkeypatch.setattr(nested, "written", lambda df, label: steps.append(df) or written(df, label))
    objects = counted_objects(_lines(spark, ODD))
    levels = nested.unfold(objects, "line_no")
    assert _times_parsed(steps[0]) == _times_parsed(objects)
    assert [{r.line_no for r in level.collect()} for level in levels[:2]] == [{0, 1}, {0}]


def test_only_objects_and_lists_are_written_between_levels(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(nested, "written", lambda df, label: steps.append(written(df, label)) or steps[-1])
    nested.unfold(counted_objects(_lines(spark, ODD)), "line_no")
    assert [step.count() for step in steps] == [3, 3, 5, 1, 0]


def _keys_by_trying_all(rows, columns):
    rows = set(rows)
    unique = lambda s: len({tuple(r[columns.index(c)] for c in s) for r in rows}) == len(rows)
    found = []
    for size in range(len(columns) + 1):
        found += [s for s in combinations(sorted(columns), size) if not any(set(k) <= set(s) for k in found) and unique(s)]
    return found


def test_smallest_keys_equal_trying_all_sets(spark, each_tables):
    for table in ("car_policies", "order_items"):
        rows = spark.read.parquet(f"{each_tables}/{table}.parquet")
        plain = [tuple("nan" if v != v else v for v in r) for r in rows.collect()]
        want = {",".join(k): any(r[rows.columns.index(c)] is None for r in plain for c in k) for k in _keys_by_trying_all(plain, rows.columns)}
        got = discovery.key_candidates(spark, each_tables, tables=[table])
        assert {r["columns"]: r.has_null for r in got.collect()} == want
    small = spark.createDataFrame([(1, None, "a"), (None, 1, "a"), (2, 2, "b"), (2, 2, "b")], "x int, y int, z string")
    assert discovery.smallest_keys(small) == [("x",), ("y",)] and discovery.smallest_keys(small.limit(1)) == [()]


def test_keys_are_right_when_different_rows_share_a_hash_and_equal_ones_do_not(spark, monkeypatch):
    odd = spark.sql("""SELECT * FROM VALUES (0.0D, 'a', 1), (-0.0D, 'b', 1), (double('NaN'), 'a', 2), (double('NaN'), 'c', 2), (1.0D, 'd', NULL),
                       (1.0D, 'e', NULL), (NULL, 'e', 3), (NULL, 'f', 3), (NULL, 'f', 3) AS t(x, y, z)""")
    assert discovery.smallest_keys(odd) == [("x", "y"), ("y", "z")]
    cased = spark.sql("SELECT x COLLATE UTF8_LCASE AS x, y, z FROM VALUES ('a', 1, 1), ('A', 2, 1), ('b', 1, 1), ('b', 1, 2) AS t(x, y, z)")
    assert discovery.smallest_keys(cased) == [("x", "y", "z")]
    together = discovery._together
    monkeypatch.setattr(discovery, "_together", lambda columns: F.pmod(together(columns), F.lit(2)))
    assert discovery._agreeing_columns(odd.distinct(), ["x", "y"]) == []
    assert discovery._agreeing_columns(odd.distinct(), ["x"]) == [{"x", "z"}]


def test_only_rows_with_repeated_hashes_are_compared_in_full(spark, monkeypatch):
    plans, frame = [], type(spark.range(0))
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: (collect(df), plans.append(df._jdf.queryExecution().optimizedPlan().toString()))[0])
    rows = spark.range(1000).selectExpr("id", "id % 999 as x", "cast(id as string) as y")
    assert discovery._agreeing_columns(rows, ["x"]) == [{"x"}]
    compared, _, below = plans[0].partition("Join LeftSemi")
    assert "min(row" in compared and "min(row" not in below


def test_renamed_fields_are_told_by_their_values(spark):
    earlier = spark.range(60_000).selectExpr("id", "id * 3 as code", "id % 5 as make", "cast(id as string) as label", "null as gone")
    later = spark.range(60_000).selectExpr("id", "id * 3.0D as number", "if(id % 7 = 0, -id, id * 3) as other", "id % 5 + 3 as maker",
                                           "cast(id as string) as title", "id as digits")
    got = {(r.removed_field, r.added_field): r for r in discovery.renamed_fields(earlier, later).collect()}
    assert len(got) == 4 * 5 and {k for k, r in got.items() if r.renamed} == {("code", "number"), ("label", "title")}
    values = {"code": {3 * k for k in range(60_000)}, "other": {-k if k % 7 == 0 else 3 * k for k in range(60_000)}}
    exact = len(values["code"] & values["other"]) / len(values["code"] | values["other"])
    assert got["code", "other"].similarity == pytest.approx(exact, abs=0.05)
    assert got["make", "maker"].similarity == 2 / 8 and got["label", "digits"].similarity == 0 == got["gone", "title"].similarity


def test_layouts_of_times_match_sql(spark, each_tables):
    got = discovery.time_layout_crawl(spark, each_tables)
    assert rows_of(got) == duck_rows(each_tables, discovery.TIME_LAYOUTS_SQL, ["taxi_trips", "trip_feed"])


def test_day_and_month_are_told_apart_only_by_dates_that_differ(spark):
    texts = {"a": ["01/02/2020", "13/02/2020"], "b": ["01/02/2020", "02/13/2020"], "c": ["01/02/2020", "31/31/2020"], "d": ["01/02/20201"],
             "e": ["0000-01-01", "2023-02-29", "2024-02-29x", None]}
    df = spark.createDataFrame([(k, t) for k, ts in texts.items() for t in ts], "k string, text string")
    got = {(r.k, r.layout): (r.date_order, r.n_rows, r.n_dates) for r in discovery.text_layouts(df, "k").collect()}
    assert got == {("a", "99/99/9999"): ("dmy", 2, 2), ("b", "99/99/9999"): ("mdy", 2, 2), ("c", "99/99/9999"): ("ambiguous", 2, 1),
                   ("d", "99/99/99999"): (None, 1, None), ("e", "9999-99-99"): ("ymd", 2, 0), ("e", "9999-99-99A"): ("ymd", 1, 1)}


def test_dates_are_read_once_for_all_texts_that_start_with_them(spark):
    df = spark.createDataFrame([("2024-02-29 10:00:00",), ("2024-02-29 11:00:00",), ("2023-02-29 11:00:00",), ("",), ("12",), (None,)], "text string")
    got = discovery.text_layouts(df)
    assert {tuple(r) for r in got.collect()} == {("9999-99-99 99:99:99", "ymd", 3, 2), ("", None, 1, None), ("99", None, 1, None)}
    counted, _, below = got._jdf.queryExecution().optimizedPlan().toString().rpartition("Aggregate")
    assert "try_cast" in counted and "try_cast" not in below
