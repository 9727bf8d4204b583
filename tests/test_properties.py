"""Property tests: exports round-trip, key checks partition their input, items unpack exactly."""

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from itemflow.operators.keys import split_by_status, tag_keys
from itemflow.plans.policies import pack_items
from itemflow.sinks.files import read_csv, read_json, read_one_csv, write_csv, write_json

# Text with separators, quotes, line breaks, padding and non-ASCII characters.
awkward = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t\\{}é€0')), max_size=8))
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(st.integers(-5, 5), awkward), min_size=1, max_size=6))
def test_csv_round_trip(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "i int, m string")
    out = os.path.join(str(tmp_path), uuid.uuid4().hex)
    write_csv(df, out, single_file=True)
    back = read_csv(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert sorted(map(tuple, read_one_csv(spark, out, df.schema).collect()), key=repr) == sorted(rows, key=repr)


@SLOW
@given(st.lists(st.tuples(st.integers(-5, 5), awkward), min_size=1, max_size=6))
def test_json_round_trip(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "i int, m string")
    out = os.path.join(str(tmp_path), uuid.uuid4().hex)
    write_json(df, out)
    back = read_json(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "", None, " a"]), st.sampled_from(["0.5", "0.50", "", None])),
                min_size=1, max_size=12))
def test_key_check_partitions_input(spark, rows):
    tagged = tag_keys(spark.createDataFrame(rows, "k string, s string"), ["k", "s"])
    valid, flagged = split_by_status(tagged)
    assert valid.count() + flagged.count() == len(rows)
    counts = {}
    for k, s in rows:
        counts[(k, s)] = counts.get((k, s), 0) + 1
    for r in tagged.collect():
        missing = r["k"] in (None, "") or r["s"] in (None, "")
        want = "missing_key" if missing else "duplicate_key" if counts[(r["k"], r["s"])] > 1 else "valid"
        assert r["status"] == want


@SLOW
@given(st.lists(st.tuples(awkward, st.one_of(st.none(), st.integers(-2**62, 2**62)),
                          st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))),
                min_size=1, max_size=5))
def test_pack_items_unpacks_to_the_rows(spark, rows):
    df = spark.createDataFrame(rows, "s string, l bigint, d double")
    back = pack_items(df).select(F.try_variant_get("item", "$.s", "string"), F.try_variant_get("item", "$.l", "bigint"),
                                 F.try_variant_get("item", "$.d", "double"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_one_large_csv_file_is_read_in_many_tasks(spark, scratch):
    # Made-up notes: line breaks, quotes and separators, so that records cross lines and splits of the file.
    notes = ["plain", "", None, 'a\nb', '"\n"', '\n\n,"', "x\r\ny", " pad ", '"', "\n" * 40, 'é,\n"ü"\n']
    rows = [(k, notes[k % len(notes)], notes[k // 7 % len(notes)]) for k in range(3000)]
    schema = "id long, `a b` string, c string"
    files = write_csv(spark.createDataFrame(rows, schema), f"{scratch}/one", single_file=True)
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        (file,) = files
        assert spark.read.text(file).rdd.getNumPartitions() > 20
        got = read_one_csv(spark, file, spark.createDataFrame([], schema).schema)
        assert sorted(map(tuple, got.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
