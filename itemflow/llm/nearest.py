"""Find each query's nearest vectors by multi-index hashing of learned binary codes.

A rotation learned from a sample turns vectors into 64 bits, of which nearer vectors share more.  Codes
are split into eight bytes and indexed by each of them.  Two codes that differ in at most r bits differ in few
bits of some byte (the pigeonhole principle), so looking up all byte values that close finds every code
within the radius r.  The vectors found are ranked by their exact cosines.

Each query widens its radius until a vector as near as its current worst hit would hardly lie beyond it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.llm.common import save

BITS, PARTS = 64, 8
#: Numbers in the sample that the rotation is learned from: it bounds what the driver holds at any vector length.
SAMPLE_NUMBERS = 1 << 21
#: Vectors, and queries, that one task compares at a time.
ROWS_PER_BLOCK = 10_000
#: Standard deviations of the distance between codes by which a radius exceeds the expected one.
MARGIN = 2.0
_DISTANCE = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)).astype(np.uint8)
#: Values of a byte by their distance from 0: those within radius r are the first _WITHIN[r].
_FROM_ZERO = np.argsort(_DISTANCE[0], kind="stable")
_WITHIN = np.cumsum(np.bincount(_DISTANCE[0]))


def learn_rotation(sample: np.ndarray, bits: int = BITS, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the unit vectors in ``sample`` and a projection whose signs are their codes.

    The principal axes are rotated, in turns with the signs, until the projections lie close to plus and minus
    one.  Vectors shorter than the code are first spread over it by orthogonal directions.
    """
    random = np.random.default_rng(bits)
    mean = sample.mean(axis=0)
    centred = sample - mean
    dim = centred.shape[1]
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :bits]
    if dim < bits:
        axes = axes @ np.linalg.qr(random.normal(size=(bits, dim)))[0].T
    projected = centred @ axes
    turn = np.linalg.qr(random.normal(size=(bits, bits)))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return mean, axes @ turn


def binary_codes(unit: np.ndarray, rotation: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The code of each unit vector as a row of bytes."""
    mean, axes = rotation
    return np.packbits((unit - mean) @ axes > 0, axis=1)


class CodeIndex:
    """Codes indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(codes[:, j], kind="stable") for j in range(codes.shape[1])]
        self.start = [np.r_[0, np.cumsum(np.bincount(codes[:, j], minlength=256))] for j in range(codes.shape[1])]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Numbers of all codes that differ from ``code`` in at most ``radius`` bits.

        If a code is further than its byte's radius in every byte, these add up to more than ``radius``.
        """
        parts = len(self.order)
        found = np.zeros(len(self.codes), bool)
        for j in range(parts):
            near = (radius - j) // parts
            if near >= 0:
                start = self.start[j]
                for value in _FROM_ZERO[:_WITHIN[min(near, 8)]] ^ int(code[j]):
                    found[self.order[j][start[value]:start[value + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[_DISTANCE[self.codes[rows], code].sum(axis=1) <= radius]


def safe_radius(cosine: float, bits: int = BITS, margin: float = MARGIN) -> int:
    """The radius within which a vector with this cosine lies almost surely."""
    share = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    return min(bits, math.ceil(bits * share + margin * math.sqrt(bits * share * (1 - share))))


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision, the same for equal vectors wherever they stand."""
    return (vectors * query).sum(axis=1) / np.sqrt((vectors**2).sum(axis=1)) / np.sqrt((query**2).sum())


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int, rotation: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` for each of ``queries``, both with ``vec_id`` and ``v``."""
    hits: list[pd.DataFrame] = []
    if len(queries) and len(rows):
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["v"]).astype(np.float64)
        wanted = np.stack(queries["v"]).astype(np.float64)
        unit, unit_wanted = (x / np.abs(x).max(axis=1, keepdims=True) for x in (vectors, wanted))
        unit, unit_wanted = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (unit, unit_wanted))
        index = CodeIndex(binary_codes(unit, rotation))
        for own, query, direction, code in zip(queries["vec_id"], wanted, unit_wanted, binary_codes(unit_wanted, rotation), strict=True):
            radius = 0
            while True:
                near = index.within(code, radius)
                near = near[ids[near] != own]
                about = unit[near] @ direction
                worst = np.partition(about, -k)[-k] if len(about) >= k else -1.0
                if radius >= (needed := safe_radius(worst)):
                    break
                radius = min(needed, max(8, 2 * radius))
            near = near[about >= worst - 1e-9]
            score = cosines(vectors[near], query)
            best = np.lexsort((ids[near], -score))[:k]
            hits.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(hits) if hits else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def sound_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, v`` of the rows that can be compared: with an id, finite numbers only, and not all zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .select("vec_id", F.col("embedding").alias("v")))


def _sample(rows: DataFrame, n: int, dim: int) -> np.ndarray:
    """Unit vectors of a fixed sample by id, at most about ``SAMPLE_NUMBERS`` numbers."""
    most = max(2 * BITS, SAMPLE_NUMBERS // dim)
    if n > most:
        rows = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < math.ceil(1_000_000 * most / n))
    got = np.array([r.v for r in rows.select("v").collect()], np.float64).reshape(-1, dim)
    return got / np.maximum(np.linalg.norm(got, axis=1, keepdims=True), 1e-300)


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` nearest other vectors of each row where ``is_query`` holds.

    ``rows(vec_id, embedding)`` are compared by cosine, ties to the smaller id.  Vectors that are null or zero or
    hold null or non-finite components take no part, nor do those of another length than most.  Rows with
    the query's own id are not its hits.  All rows are indexed, in blocks; each block of queries visits
    each block of rows, so that a task holds one block of both.
    """
    sound = save(sound_vectors(rows), "vectors")
    lengths = sound.groupBy(F.size("v").alias("dim")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dim").first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n, dim = lengths.n, lengths.dim
    sound = sound.where(F.size("v") == dim)
    rotation = learn_rotation(_sample(sound, n, dim))
    queries = sound.where(is_query)
    row_blocks, query_blocks = (max(1, -(-m // ROWS_PER_BLOCK)) for m in (n, queries.count()))
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = queries.select("vec_id", "v", block(query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))
    held = sound.select("vec_id", "v", every(query_blocks).alias("query_block"), block(row_blocks).alias("row_block"))
    cell = ["query_block", "row_block"]
    found = (asked.groupBy(*cell).cogroup(held.groupBy(*cell))
             .applyInPandas(lambda q, r: search_block(q, r, k, rotation), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector of the ``embeddings`` table."""
    rows = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(rows, F.col("vec_id") % 50 == 0)
