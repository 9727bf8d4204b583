"""Remove texts that are equal apart from white space, batch by batch.

A snapshot holds the texts accepted so far and never changes, so each part of it gets a static
binary fuse filter once.  Digests of a new batch are first grouped among themselves, then screened by
the filters; only those that may be known join the snapshot's exact digests.  The texts of each group are
then compared byte by byte, so that equal digests alone never remove a text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm import fuse_filter
from itemflow.llm.common import WHITE_SPACE, save

#: Digests for each filter: one filter is some 100 kB and its task holds a few MB.
KEYS_PER_FILTER = 100_000
_FILTER = "part int, seed int, segment int, segments int, cells binary"
_KEY = ["digest", "n_bytes"]
_GROUP = "digest string, n_bytes long, copies long, best struct<chars:long,no_id:boolean,doc_id:long>"


def digest(bare: Column) -> Column:
    """What texts are grouped by before their bytes are compared: the SHA-256 in hexadecimal digits."""
    return F.sha2(bare, 256)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, chars, bare, digest, n_bytes`` of each row: ``bare`` is the text without white space."""
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.char_length(text).cast("long").alias("chars"),
                        F.translate(text, WHITE_SPACE, "").alias("bare"))
            .select("*", digest(F.col("bare")).alias("digest"), F.octet_length("bare").cast("long").alias("n_bytes")))


def group_copies(digests: DataFrame, key: list[str] = _KEY) -> DataFrame:
    """One row per distinct text: the number of copies and the best one (longest, then smallest id)."""
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    return digests.groupBy(*key).agg(F.count("*").alias("copies"), best.alias("best"))


def _with_part(groups: DataFrame, parts: int) -> DataFrame:
    return groups.withColumn("part", F.pmod(F.conv(F.substring("digest", 1, 8), 16, 10).cast("long"), F.lit(parts)).cast("int"))


def _keys(digests: pd.Series) -> np.ndarray:
    """The last 64 bits of each digest."""
    return np.array([int(d[-16:], 16) for d in digests], np.uint64)


def build_filters(snapshot: DataFrame, parts: int) -> DataFrame:
    """One filter for each part of the snapshot's digests."""
    def build(part: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(part[0], *fuse_filter.build(np.unique(_keys(rows["digest"]))))],
                            columns=["part", "seed", "segment", "segments", "cells"])

    return _with_part(snapshot.select("digest"), parts).groupBy("part").applyInPandas(build, _FILTER)


def screen(groups: DataFrame, filters: DataFrame, parts: int) -> DataFrame:
    """Add ``known``: false if the snapshot surely lacks the digest, true if it may hold it."""
    def look(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros(len(rows), bool)
        for f in held.itertuples():
            known |= fuse_filter.contains(_keys(rows["digest"]), f.seed, f.segment, f.segments, f.cells)
        return rows.drop(columns="part").assign(known=known)

    return (_with_part(groups, parts).groupBy("part").cogroup(filters.groupBy("part"))
            .applyInPandas(look, f"{_GROUP}, known boolean"))


def add_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Groups of copies after adding a batch's groups to a snapshot's, both as ``group_copies`` gives them."""
    parts = max(snapshot.count(), batch.count()) // KEYS_PER_FILTER + 1  # a part holds few digests of either
    parts = max(parts, snapshot.sparkSession.sparkContext.defaultParallelism)
    screened = save(screen(batch, save(build_filters(snapshot, parts), "filters"), parts), "screened")
    maybe = screened.where("known").select(*_KEY, F.col("copies").alias("new_copies"), F.col("best").alias("new_best"))
    merged = snapshot.join(maybe, _KEY, "left").select(
        *_KEY, (F.col("copies") + F.coalesce("new_copies", F.lit(0))).alias("copies"), F.least("best", "new_best").alias("best"))
    new = screened.where("not known").drop("known").union(
        screened.where("known").drop("known").join(snapshot.select(_KEY), _KEY, "left_anti").select(*_KEY, "copies", "best"))
    return merged.unionByName(new)


def unequal_groups(texts: DataFrame, grouped: DataFrame) -> DataFrame:
    """Keys of the groups of two or more whose texts are not all the same bytes.

    Texts meet the rows of such groups by their own id, so a large group stays spread; each task then sends only the
    first and the last text of a group in byte order, which are equal just if all are.
    """
    repeated = grouped.where("copies > 1").select(F.col("doc_id").alias("id"), F.col("digest").alias("d")).distinct()
    same_row = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("digest").eqNullSafe(F.col("d"))  # "=" would hash texts twice
    met = texts.join(repeated.hint("merge"), same_row, "left_semi")
    return (met.groupBy(*_KEY).agg(F.min("bare").alias("first"), F.max("bare").alias("last"))
            .where("first <> last").select(*_KEY))


def find_copies(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs(doc_id, text)``.

    The earlier half of the ids is the snapshot and the later half a new batch.  Of equal texts the
    longest original stays, then the smallest id; a null text counts as empty.  Rows that repeat an id
    and its text share one verdict.  Different texts with one digest are told apart by their bytes.
    """
    texts = text_digests(docs)
    digests = save(texts.drop("bare"), "digests")
    middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    early = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    groups = add_batch(save(group_copies(digests.where(early)), "snapshot"), group_copies(digests.where(~early)))
    grouped = save(digests.join(groups, _KEY), "grouped")
    unequal = save(unequal_groups(texts, grouped), "unequal")
    if not unequal.isEmpty():
        apart, by_text = texts.join(unequal, _KEY, "left_semi"), [*_KEY, "bare"]
        apart = apart.join(group_copies(apart, by_text), by_text)
        grouped = grouped.join(unequal, _KEY, "left_anti").unionByName(apart.drop("bare"))
    return grouped.select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which of the group stays."""
    return find_copies(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
