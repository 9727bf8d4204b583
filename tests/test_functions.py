import datetime as dt

from pyspark.sql import functions as F

from itemflow.functions import (
    decimal_text_to_double,
    family_of,
    integer_text_to_long,
    parse_datetime_utc,
    parse_object,
    variant_to_double,
    variant_to_long,
)
from itemflow.functions.variants import canonical_members, canonical_text, json_value_text, member


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_decimal_text_is_strict(spark):
    kept = ["5e-2", "0.69", "0.50", "0.5", "0.05", "0", ".6", "-0.1", " 0.3", "1.", "+2"]
    dropped = ["0,45", "NaN", "abc", "", "   ", "١.٢", "1d", "Infinity", None, "1e", "--1"]
    got = col_values(spark, kept + dropped, decimal_text_to_double)
    assert got[: len(kept)] == [0.05, 0.69, 0.5, 0.5, 0.05, 0.0, 0.6, -0.1, 0.3, 1.0, 2.0]
    assert got[len(kept):] == [None] * len(dropped)


def test_integer_text(spark):
    got = col_values(spark, ["7", " -3 ", "+4", "7.5", "1e2", "99999999999999999999", "x", None],
                     integer_text_to_long)
    assert got == [7, -3, 4, None, None, None, None, None]


def test_datetime_layouts(spark):
    values = ["2026-01-01 00:06:52", "2026-01-01T01:06:52+01:00", "2026-01-01T00:06:52Z",
              "2026-01-01T00:06:52", "01/02/2026 03:04", "2026-02-30 10:00:00", "unknown", "", None,
              "2026-01-01", "2026-01-01 00:06"]
    got = col_values(spark, values, parse_datetime_utc)
    want = dt.datetime(2026, 1, 1, 0, 6, 52)
    assert got[:4] == [want] * 4
    assert got[4:] == [None] * 7


def test_datetime_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-01-01 00:00:00",)], "v string")
        epoch = df.select(F.unix_timestamp(parse_datetime_utc(F.col("v")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp())


def test_parse_object_and_families(spark):
    # Made-up item lines covering each JSON value family and broken forms.
    text = ('{"a":7,"b":"7","c":7.5,"d":7.0,"e":1e2,"f":null,"g":true,"h":[1],"i":{"y":1}}')
    broken = ['{"a":1,"a":2}', '{"a":', "[1,2]", '"str"', "", "   ", '{"a":1} x', "null", '{"a":{"b":1,"b":2}}']
    objs = col_values(spark, [text, *broken], lambda c: parse_object(c).isNotNull())
    assert objs == [True] + [False] * len(broken)
    df = spark.createDataFrame([(text,)], "t string").select(parse_object(F.col("t")).alias("o"))
    fams = df.select(*[family_of(member(F.col("o"), k)).alias(k) for k in "abcdefghi"]).first().asDict()
    assert fams == {"a": "long", "b": "string", "c": "double", "d": "double", "e": "double", "f": None,
                    "g": "boolean", "h": "array", "i": "struct"}
    longs = df.select(*[variant_to_long(member(F.col("o"), k)).alias(k) for k in "abcdefghi"]).first()
    assert list(longs) == [7, 7, 7, 7, 100, None, 1, None, None]
    doubles = df.select(*[variant_to_double(member(F.col("o"), k)).alias(k) for k in "abcdeg"]).first()
    assert list(doubles) == [7.0, 7.0, 7.5, 7.0, 100.0, None]
    texts = df.select(*[json_value_text(member(F.col("o"), k)).alias(k) for k in "abhi"]).first()
    assert list(texts) == ["7", "7", "[1]", '{"y":1}']


def test_canonical_text(spark):
    # Made-up items: same members in another order and spacing are equal; 3, 3.0 and "3" differ.
    rows = ['{"a":3,"b":"x"}', '{ "b" : "x", "a" : 3 }', '{"a":3.0,"b":"x"}', '{"a":"3","b":"x"}',
            '{"a":3,"b":"x","c":null}', '{"a":7.5}', '{"a":7.50}']
    canon = col_values(spark, rows, canonical_text)
    assert canon[0] == canon[1]
    assert len({canon[0], canon[2], canon[3], canon[4]}) == 4
    assert canon[5] == canon[6]
    nested = col_values(spark, ['{"a":[{"n":3}]}', '{"a":[{"n":3.0}]}', '{"a":[{"n":30e-1}]}', '{"a":[{"n":"3"}]}', '{"a":[{"n":"l3"}]}',
                                r'{"a":"say \"3\" \\"}', r'{"a":"say \"3.0\" \\"}', r'{"\u0061":"say \u00223\" \\"}'], canonical_text)
    assert nested[1] == nested[2] and nested[5] == nested[7]
    assert len(set(nested)) == 6
    members = col_values(spark, ['{"b":null,"a":-0}'], canonical_members)
    assert set(members[0]) == {"a", "b"} and members[0]["b"] == "null"


def test_datetime_with_explicit_format(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # the second is an hour that New York's clocks skip
        df = spark.createDataFrame([("01/02/2026 03:04",), ("03/08/2026 02:30",), ("13/45/2026 03:04",), (None,)], "v string")
        got = [r[0] for r in df.select(F.unix_timestamp(parse_datetime_utc(F.col("v"), "MM/dd/yyyy HH:mm")))
               .collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = [dt.datetime(2026, 1, 2, 3, 4, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc)]
    assert got == [*(int(t.timestamp()) for t in want), None, None]


def test_select_fields_and_apply_mapping(spark):
    import pytest
    from itemflow.operators.projection import apply_mapping, select_fields

    df = spark.createDataFrame([(1, "2.5", (7, "x"))], "a int, b string, s struct<p:int,q:string>")
    assert select_fields(df, ["b", "a"]).columns == ["b", "a"]
    with pytest.raises(KeyError):
        select_fields(df, ["a", "nope"])
    assert select_fields(df, ["a", "nope"], missing="ignore").columns == ["a"]
    nested = select_fields(df, ["s.q"])
    assert nested.schema.simpleString() == "struct<s:struct<q:string>>"
    mapped = apply_mapping(df, [("b", "string", "b_num", "double"), ("a", "int", "a_text", "string"),
                                ("gone", "string", "gone", "bigint")])
    assert mapped.columns == ["b_num", "a_text", "gone"]
    assert tuple(mapped.first()) == (2.5, "1", None)
    with pytest.raises(ValueError):
        apply_mapping(df, [("b", "long", "b_num", "double")])
    deep = spark.sql("SELECT named_struct('p', named_struct('q', 1, 'r', 2), 'x', 3) AS s")
    assert select_fields(deep, ["s.p.q"]).schema.simpleString() == "struct<s:struct<p:struct<q:int>>>"
    assert select_fields(deep, ["s.p.q", "s"]).schema == deep.select("s").schema
