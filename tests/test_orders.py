import glob
import json
import os
from collections import Counter

from itemflow.plans import orders as O
from tests.conftest import duck_rows, rows_of


def test_export_keeps_duplicates_and_omits_nulls(spark, tables, scratch):
    out = os.path.join(scratch, "o")
    got = O.order_item_export(spark, tables, output_path=out)
    assert rows_of(got) == duck_rows(tables, O.ORDER_ITEM_IDS_SQL, ["order_items"])
    lines = [json.loads(x) for f in glob.glob(os.path.join(out, "*.json")) for x in open(f)]
    assert all(set(x) <= {"orderId", "itemId"} for x in lines)
    assert any("orderId" not in x for x in lines)


def test_partitioned_export(spark, tables, scratch):
    out = os.path.join(scratch, "p")
    got = O.order_item_partitioned_export(spark, tables, output_path=out)
    assert rows_of(got) == duck_rows(tables, O.ORDER_ITEM_FLAGGED_SQL, ["order_items"])
    assert all(d.startswith("flag=") for d in os.listdir(out) if not d.startswith(("_", ".")))


def test_key_check(spark, each_tables):
    tables = each_tables
    got = O.order_item_key_check(spark, tables)
    assert rows_of(got) == duck_rows(tables, O.ORDER_ITEM_KEY_CHECK_SQL, ["order_items"])


def test_companions_of_a_very_large_order_are_those_of_small_ones(spark, monkeypatch):
    # Made-up orders: one holds every item, as a placeholder id would.
    rows = [("all", f"I{k}") for k in range(40)] + [(f"o{k % 9}", f"I{k * 7 % 40}") for k in range(60)]
    lines = spark.createDataFrame(rows, "orderId string, itemId string")
    items = {}
    for order, item in set(rows):
        items.setdefault(order, set()).add(item)
    pairs = Counter((a, b) for held in items.values() for a in held for b in held if a < b)
    for block in (1_000, 6, 1):
        monkeypatch.setattr(O, "ITEMS_PER_BLOCK", block)
        held = lines.distinct().withColumnRenamed("itemId", "item")
        assert Counter(tuple(r) for r in O._pairs_of_orders(held).collect()) == pairs
    assert rows_of(O.companions(lines)) == rows_of(O.companions(lines.union(lines)))
