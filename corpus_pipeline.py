"""From raw documents to training sequences: grade, de-duplicate, mix and pack.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written and read again as
the next stage's documents.  All but the last return the columns of ``docs``; columns that a stage doesn't
need pass through.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm import exact_dedup, mixing, packing, quality, simhash
from itemflow.llm.common import keep_one_each, number_rows, save

#: Near duplicates: words of a shingle, and bits in which fingerprints may differ.
SHINGLE_WORDS, MOST_BITS = 3, 2


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _passing_others(stage: Stage) -> Stage:
    """Let columns that a stage doesn't know pass through it, whatever their names."""
    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = {c: f"other {k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
        return stage(spark, docs.withColumnsRenamed(others), tables_dir).toDF(*docs.columns)

    return apart


@_passing_others
def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likelier poor than sound, by the ratings in the ``labels`` table."""
    labels = quality.label_grades(spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
    return quality.grade_documents(docs, labels).where("accepted").select(*docs.columns)


@_passing_others
def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that is equal apart from white space: the longest, then the smallest id."""
    rows = number_rows(docs)
    copies = exact_dedup.find_copies(rows.select(F.col("_row").alias("doc_id"), "text"))
    length = F.char_length(F.coalesce("text", F.lit("")))
    return keep_one_each(rows, copies.selectExpr("doc_id as _row", "keep_id as group"), -length).select(*docs.columns)


@_passing_others
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    rows = number_rows(docs)
    alike = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), SHINGLE_WORDS, MOST_BITS)
    return keep_one_each(rows, alike.selectExpr("doc_id as _row", "component_id as group")).select(*docs.columns)


@_passing_others
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks: never, in part, or up to three times."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the token ids of all texts into pieces and place them in sequences of 4096."""
    return packing.pack(docs, packing.vocabulary_path())


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
