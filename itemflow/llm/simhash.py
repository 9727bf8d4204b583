"""Find near-duplicate documents by SimHash fingerprints.

Fingerprints within ``distance`` bits differ in at most as many of their eight bytes, so such a pair
shares at least ``8 - distance`` bytes at the same positions.  An inverted index lists fingerprints
by the values of several byte positions at once; pairs that meet in it are kept if the tally of shared
positional bytes reaches that minimum, and then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.common import save
from itemflow.llm.components import connected_components

#: Longest list of the index whose pairs are compared one by one.
LONGEST_LIST = 200


def fingerprint_of(text: str, words: int) -> int:
    """64-bit SimHash of a text's word shingles (XXH64 with seed 42), as a signed integer.

    Words are split at ASCII white space and A to Z lower-cased.  A text with fewer words is one
    shingle; one without words has fingerprint zero.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    if len(parts) <= words:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(parts), 42)], np.uint64)
    else:
        joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
        starts = np.zeros(len(parts) + 1, np.int64)
        np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[:-words].tolist(), (starts[words:] - 1).tolist())], np.uint64)
    bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        part = hashes[k:k + 65_536]
        bits += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(len(part), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of a text column as a long; a null text counts as empty."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint_of(t or "", words) for t in batch], dtype="int64")

    return of(text)


def _index_lists(distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any pair within ``distance`` bits agrees on one set whole.

    The eight positions form ``distance + 2`` runs; at least two of them hold no differing bit.
    """
    runs = [tuple(int(x) for x in r) for r in np.array_split(np.arange(8), distance + 2)]
    return [a + b for a, b in combinations(runs, 2)]


def _mask(positions: tuple[int, ...]) -> int:
    return int(np.array([sum(0xFF << 8 * p for p in positions)], np.uint64).view(np.int64)[0])


def link_fingerprints(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between ``nodes(node, fp)`` with distinct fingerprints, enough to join every
    pair within ``distance`` bits, directly or through others within it.

    A list of the index longer than ``LONGEST_LIST`` would give very many pairs.  Its fingerprints are
    linked exactly without pairs: two fingerprints are within 2 bits just if some value is within one
    bit of both, so each joins the smallest node at each of its 65 such values.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2 bits")
    lists = [F.struct(F.lit(k).alias("list"), F.col("fp").bitwiseAND(F.lit(_mask(p))).alias("value"))
             for k, p in enumerate(_index_lists(distance))]
    entries = save(nodes.withColumn("entry", F.explode(F.array(*lists))).select("node", "fp", "entry.list", "entry.value"), "index")
    lengths = entries.groupBy("list", "value").agg(F.count("*").alias("n")).where("n > 1")
    short = entries.join(lengths.where(F.col("n") <= LONGEST_LIST).drop("n"), ["list", "value"])
    x, y = short.alias("x"), short.alias("y")
    differ = F.col("x.fp").bitwiseXOR(F.col("y.fp"))
    shared = sum((F.when(differ.bitwiseAND(F.lit(_mask((p,)))) == 0, 1).otherwise(0) for p in range(8)), F.lit(0))
    pairs = x.join(y, (F.col("x.list") == F.col("y.list")) & (F.col("x.value") == F.col("y.value"))
                   & (F.col("x.node") < F.col("y.node")) & (shared >= 8 - distance) & (F.bit_count(differ) <= distance))
    links = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    crowded = (entries.join(lengths.where(F.col("n") > LONGEST_LIST).drop("n"), ["list", "value"], "left_semi")
               .select("node", "fp").distinct())
    return links.union(_link_crowded(crowded, distance))


def _link_crowded(nodes: DataFrame, distance: int) -> DataFrame:
    flips = [F.lit(0)] + [F.lit(_mask_bit(b)) for b in range(64)] if distance else [F.lit(0)]
    near = nodes.withColumn("near", F.explode(F.transform(F.array(*flips), lambda m: F.col("fp").bitwiseXOR(m.cast("long")))))
    if distance == 1:  # only one of the two may be flipped
        near = near.withColumn("own", F.col("near") == F.col("fp"))
        own = near.where("own").select("near", F.col("node").alias("b"))
        return near.where("not own").join(own, "near").select(F.col("node").alias("a"), "b")
    smallest = near.groupBy("near").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return near.join(smallest, "near").where("node <> b").select(F.col("node").alias("a"), "b").distinct()


def _mask_bit(bit: int) -> int:
    return int(np.array([1 << bit], np.uint64).view(np.int64)[0])


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is
    the smallest id reachable over links.  Fingerprint zero, that of texts without words, links like any
    other.  Rows without an id are grouped too, but never name a group that has another id.
    """
    prints = save(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "fingerprints")
    nodes = save(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
                 .withColumn("node", F.coalesce("first_id", F.lit(2**63 - 1))), "nodes")
    roots = connected_components(link_fingerprints(nodes, distance))
    groups = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "first_id").alias("component_id"))
    return prints.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
