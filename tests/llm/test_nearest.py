import math

import numpy as np
from pyspark.sql import functions as F

from itemflow.llm import nearest


def brute_force(vectors, queries, k):
    """The k nearest others of each query by cosine, ties to the smaller id."""
    unit = {i: np.array(v) / math.sqrt(sum(x * x for x in v)) for i, v in vectors.items()}
    return {q: sorted((i for i in unit if i != q), key=lambda i: (-round(float(unit[q] @ unit[i]), 12), i))[:k] for q in queries}


def found_by_query(df):
    hits = {}
    for r in df.orderBy("query_id", "rank").collect():
        hits.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(hits[r.query_id])
    return hits


def test_codes_within_a_radius_are_all_found():
    codes = np.random.default_rng(2).integers(0, 256, (500, 8)).astype(np.uint8)
    codes[:50] = codes[0] ^ (codes[:50] & codes[50:100] & codes[100:150])  # near one another
    index = nearest.CodeIndex(codes)
    distance = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for radius in (0, 1, 5, 7, 8, 13, 20, 29, 40, 64):
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(distance <= radius).tolist()


def test_nine_in_ten_neighbours_are_found_for_any_length_of_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ROWS_PER_BLOCK", 300)
    random = np.random.default_rng(4)
    for dim in (3, 40, 200):
        points = random.normal(size=(900, dim))
        points[300:600] = points[:300] + 0.2 * random.normal(size=(300, dim))
        vectors = dict(enumerate(points.tolist()))
        rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
        got = found_by_query(nearest.nearest_vectors(rows, F.col("vec_id") % 20 == 0))
        want = brute_force(vectors, range(0, 900, 20), 5)
        assert got.keys() == want.keys()
        assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) >= 0.95, dim


def test_odd_vectors_ties_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.5, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, None), (6, [None, 1.0]),
            (7, [math.nan, 1.0]), (8, [math.inf, 1.0]), (9, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), (10, [-1.0, 0.0]), (11, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("kept out"))
    hits = nearest.nearest_vectors(df, F.col("vec_id").isin(0, 4, 5, 9), k=3)
    assert [tuple(r) for r in hits.orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.0)]
    assert nearest.nearest_vectors(df, F.lit(True), k=9).where("query_id = 3").count() == 4
    assert nearest.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_many_copies_of_a_vector_give_the_smallest_ids(spark):
    rows = spark.range(3000).selectExpr("id as vec_id", "if(id < 2900, array(0.1D, 0.7D, 0.3D), array(id, 1D, 5D)) as embedding")
    got = found_by_query(nearest.nearest_vectors(rows, F.col("vec_id").isin(0, 40)))
    assert got == {0: [1, 2, 3, 4, 5], 40: [0, 1, 2, 3, 4]}
