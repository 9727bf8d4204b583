import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_shrink_then_mix_then_pack(spark, each_tables):
    docs = spark.read.parquet(f"{each_tables}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.save(stage(spark, docs, each_tables), "stage")
        assert docs.columns == columns and 0.8 * n < docs.count() <= n, name
        n = docs.count()
    mixed = corpus_pipeline.mix(spark, docs, each_tables)
    assert mixed.columns == columns and mixed.join(docs, "doc_id", "left_anti").count() == 0


def test_every_stage_takes_odd_and_missing_rows(spark, unkeyed, nothing):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for docs in (unkeyed, nothing):
        for name, stage in corpus_pipeline.STAGES:
            got = stage(spark, docs, tables)
            assert got.count() >= 0, name


def test_only_copies_are_dropped_where_ids_are_missing_or_shared(spark, unkeyed):
    tables = ""
    kept = corpus_pipeline.drop_copies(spark, unkeyed, tables)
    assert kept.columns == unkeyed.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["7", "8", "None"]
    # Made-up texts of two sources that both count from 1.
    texts = [(1, "a cat sat on the mat", "a"), (1, "rain fell all over the town", "b"), (2, "a cat  sat on the mat", "a"),
             (2, "nobody came to the old harbour", "b"), (2, "nobody came to the old harbour", "b")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    exact = {(r.doc_id, r.text) for r in corpus_pipeline.drop_copies(spark, docs, tables).collect()}
    assert exact == {(1, texts[1][1]), (2, texts[2][1]), (2, texts[3][1])}
    near = sorted((r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, tables).collect())
    assert near == sorted([texts[0][:2], texts[1][:2], texts[3][:2]])


def test_columns_with_the_names_of_verdicts_pass_through(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(60)
    own = ["accepted", "tail", "expected_grade", "_row", "_take", "group", "size"]
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in own})
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert all(r[c] == f"{c} of {r.doc_id}" for r in kept.collect() for c in own), name
