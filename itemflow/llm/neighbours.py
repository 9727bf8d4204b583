"""Find near-duplicate embeddings by cross-polytope hashing.

A vector is rotated pseudo-randomly by sign flips and fast Hadamard transforms; its hash is the axis,
with sign, that it then lies closest to.  Two such hashes name a bucket of a table.  Each vector also
looks into the buckets of its runner-up axes.  Vectors that meet are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.common import save
from itemflow.llm.components import connected_components

#: Bucket entries that one task compares at a time, and the largest bucket compared in one piece.
ENTRIES_PER_TASK, LARGEST_BUCKET = 20_000, 2_000
#: Pairs compared at a time.
PAIRS = 200_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width must be a power of two."""
    n, d = x.shape
    step = 1
    while step < d:
        pairs = x.reshape(n, d // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
        step *= 2
    return x


def bucket_codes(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Buckets of each vector as (vector, table, probe); probe 0 is its own, the others are looked into.

    A probe replaces one hash of the table by the runner-up axis.
    """
    n, d = vectors.shape
    width = 1 << max(1, (d - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :d] = vectors
    codes = np.zeros((n, tables, hashes + 1), np.int64)
    signs = np.random.default_rng(d).choice([-1.0, 1.0], (tables, hashes, 3, width))  # the same in every task
    for t in range(tables):
        best, second = np.empty((2, hashes, n), np.int64)
        for h in range(hashes):
            y = padded
            for s in signs[t, h]:
                y = hadamard(y * s)
            size = np.abs(y)
            for found in (best, second):
                axis = size.argmax(axis=1)
                found[h] = 2 * axis + (y[np.arange(n), axis] > 0)
                size[np.arange(n), axis] = -1
        for probe in range(hashes + 1):
            code = np.full(n, t, np.int64)
            for h in range(hashes):
                code = code * (2 * width) + (second if probe == h + 1 else best)[h]
            codes[:, t, probe] = code
    return codes


def _pairs_within(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs inside consecutive runs of rows, at most about ``PAIRS`` at a time."""
    partners = np.concatenate([np.arange(s - 1, -1, -1) for s in sizes]) if len(sizes) else np.zeros(0, np.int64)
    ends = np.cumsum(partners)
    start = 0
    while start < len(partners):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS, side="right")))
        left = np.repeat(np.arange(start, stop), partners[start:stop])
        if len(left):
            first = np.repeat(ends[start:stop] - partners[start:stop], partners[start:stop])
            yield left, left + 1 + np.arange(len(left)) + (ends[start - 1] if start else 0) - first
        start = stop


def _roots(n: int, a: np.ndarray, b: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the connected row that comes first by ``order``."""
    root = order.copy()
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == root).all():
            return root
        root = new


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to norm 1 in double precision."""
    v = np.stack(vectors.to_numpy()).astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)  # first, so that no square overflows or vanishes
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def link_entries(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Compare the vectors that share a bucket: ``(node, links, root)`` for those with a link.

    A pair that meets in several buckets, its own or looked into, counts only in the first of them, so that ``links`` (copies
    linked) can be summed over all buckets.
    """
    rows = rows.sort_values("bucket", kind="stable")
    unit = unit_vectors(rows["v"])
    codes = np.stack(rows["codes"].to_numpy())
    codes = codes.reshape(len(rows), -1, rows["probes"].iloc[0])
    node, copies, side = (rows[c].to_numpy() for c in ("node", "copies", "side"))
    bucket, code = rows["bucket"].to_numpy(), rows["code"].to_numpy()
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    links, edges = np.zeros(len(rows), np.int64), []
    for a, b in _pairs_within(np.diff(np.r_[starts, len(rows)])):
        near = np.flatnonzero(np.einsum("ij,ij->i", unit[a], unit[b]) >= least)
        for k in range(0, len(near), 50_000):
            i, j = a[near[k:k + 50_000]], b[near[k:k + 50_000]]
            fits = (side[i] == 0) | (side[i] != side[j])  # of a split bucket, only pairs across its two parts
            i, j = i[fits], j[fits]
            low = np.full(len(i), np.iinfo(np.int64).max)
            for probe in range(codes.shape[2]):  # the smallest code that both list
                own = codes[i, :, probe]
                shared = (codes[j] == own[:, :, None]).any(axis=2)
                low = np.minimum(low, np.where(shared, own, np.iinfo(np.int64).max).min(axis=1))
            once = low == code[i]
            links += np.bincount(i[once], copies[j[once]], len(rows)).astype(np.int64)
            links += np.bincount(j[once], copies[i[once]], len(rows)).astype(np.int64)
            edges.append((i, j))
    if not edges:
        return pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
    a, b = (np.concatenate(x) for x in zip(*edges, strict=True))
    distinct, place = np.unique(node, return_inverse=True)
    root = distinct[_roots(len(distinct), place[a], place[b], np.arange(len(distinct)))]
    total = np.bincount(place, links, len(distinct)).astype(np.int64)
    told = (total > 0) | (root != distinct)
    return pd.DataFrame({"node": distinct[told], "links": total[told], "root": root[told]})


def near_neighbours(rows: DataFrame, least: float = 0.9, tables: int = 8) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``rows(vec_id, embedding)``.

    Vectors with a cosine of at least ``least`` are linked.  Null and zero vectors and those with null
    or non-finite components link with nothing.  Equal vectors are compared once and counted as often as they
    occur.  Buckets stay small as the table grows, since more hashes then name a bucket and more
    tables make up for it.  A large bucket is cut into parts that are compared pair by pair in
    separate tasks.  Vectors of different lengths never link.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = rows.select("vec_id", F.when(sound & F.exists(vector, lambda x: x != 0), F.col("embedding")).alias("v"))
    groups = save(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    n, d = groups.agg(F.count("*"), F.max(F.size("v"))).first()
    hashes = max(2, round(math.log(max(n, 2)) / math.log(4 * (d or 1)))) if n else 2
    tables *= 2 ** (hashes - 2)
    spark = rows.sparkSession
    if not n:
        found = spark.createDataFrame([], "node long, links long, root long")
    else:
        found = save(_compare(groups, least, tables, hashes), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    result = (groups.join(links, "node", "left").join(roots, "node", "left")
              .select("v", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root")))
    return (rows.join(result, "v", "left")
            .select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _compare(groups: DataFrame, least: float, tables: int, hashes: int) -> DataFrame:
    probes = hashes + 1

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["v"].map(len)):
                codes = bucket_codes(unit_vectors(rows["v"]), tables, hashes)
                yield rows.assign(codes=list(codes.reshape(len(rows), -1)))[["node", "copies", "v", "codes"]]

    kind = groups.schema["v"].dataType.simpleString()
    coded = save(groups.mapInPandas(hashed, f"node long, copies long, v {kind}, codes array<long>"), "buckets")
    entries = coded.withColumn("width", F.size("v")).withColumn("code", F.explode(F.array_distinct("codes")))
    sizes = entries.groupBy("width", "code").agg(F.count("*").alias("n")).where("n > 1")
    shards = max(entries.sparkSession.sparkContext.defaultParallelism, entries.count() // ENTRIES_PER_TASK)
    parts = F.ceil(F.col("n") / LARGEST_BUCKET)
    split = (entries.join(sizes, ["width", "code"])
             .withColumn("part", F.pmod(F.xxhash64("node"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .withColumn("bucket", F.xxhash64("width", "code", F.least("part", "other"), F.greatest("part", "other")))
             .withColumn("side", F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2))
             .withColumn("probes", F.lit(probes)).withColumn("shard", F.pmod("bucket", F.lit(shards))))
    return (split.select("shard", "bucket", "code", "side", "node", "copies", "codes", "v", "probes").groupBy("shard", "probes")
            .applyInPandas(lambda rows: link_entries(rows, least), "node long, links long, root long"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and verdict of every vector of the ``embeddings`` table."""
    return near_neighbours(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
