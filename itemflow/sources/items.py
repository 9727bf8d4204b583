"""Exported item lines: ``(export_file, line_no, exported_at, item)``, one JSON item per line.

A line may have been read twice; rows equal in ``(export_file, line_no)`` are copies, so a
line counts once.  Each distinct line is parsed once into a VARIANT object and gets an ingest
status:

* ``rejected``      - not one JSON object, or a member name repeated;
* ``missing_key``   - ``policy_id`` or ``age_of_car`` absent, null, not a JSON string, or empty;
* ``duplicate_key`` - another accepted line of the same export file has the same key (exact
                      text); every such line is flagged, none preferred;
* ``valid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.variants import member, parse_object, variant_to_string
from itemflow.operators.keys import tag_keys

LINE_ID = ["export_file", "line_no"]
ITEM_KEY = ["policy_id", "age_of_car"]
REJECTED = "rejected"
INGEST_COLUMNS = ["export_file", "line_no", "policy_id", "age_of_car", "item", "status"]


def distinct_lines(lines: DataFrame, *, count_copies: bool = False) -> DataFrame:
    """One row per (export_file, line_no); ``copies`` counts the input rows when asked.

    A partial aggregate on the line id: copies collapse before the shuffle.
    """
    if not count_copies:
        return lines.dropDuplicates(LINE_ID)
    others = [c for c in lines.columns if c not in LINE_ID]
    return lines.groupBy(*LINE_ID).agg(*[F.first(c).alias(c) for c in others],
                                       F.count(F.lit(1)).alias("copies"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``item`` (VARIANT object or NULL) and the key members as text.

    Each step is its own projection so the parse and the member look-ups run once per line.
    """
    parsed = lines.withColumnRenamed("item", "text").withColumn("item", parse_object(F.col("text")))
    keyed = (parsed.withColumn("_pid", member(F.col("item"), "policy_id"))
             .withColumn("_age", member(F.col("item"), "age_of_car")))
    return (keyed.withColumn("policy_id", variant_to_string(F.col("_pid")))
            .withColumn("age_of_car", variant_to_string(F.col("_age")))
            .drop("_pid", "_age"))


def ingest_lines(lines: DataFrame, *, keep: tuple[str, ...] = (), already_distinct: bool = False) -> DataFrame:
    """Distinct lines with ``policy_id``, ``age_of_car``, ``item`` and ``status``.

    ``keep`` names extra columns to carry (``text`` of rejected lines, ``exported_at``, ``copies``); pass
    ``already_distinct`` when copies were collapsed before (e.g. by :func:`distinct_lines`).
    """
    # Lines are parsed before copies collapse, so the parse runs on the map side of one shuffle
    # that both sides of the key check share.
    parsed = parse_lines(lines).withColumn("text", F.when(F.col("item").isNull(), F.col("text")))
    if not already_distinct:
        parsed = parsed.dropDuplicates(LINE_ID)
    prior = F.when(F.col("item").isNull(), F.lit(REJECTED))
    tagged = tag_keys(parsed, ITEM_KEY, within=["export_file"], prior_status=prior)
    return tagged.select(*INGEST_COLUMNS, *keep)


def counted_objects(lines: DataFrame) -> DataFrame:
    """Distinct lines that are one JSON object (``item`` not NULL), the lines a crawl counts."""
    return parsed_where(parse_lines(distinct_lines(lines)), F.col("item").isNotNull())


def parsed_where(parsed: DataFrame, condition: Column) -> DataFrame:
    """The parsed lines for which ``condition`` is true.

    A random number from 0 up to 1 is always less than 1 and never less than 0.  It keeps the optimizer from moving the
    filter below the parse, which would then run once more for each of its conditions.
    """
    kept = F.coalesce(condition, F.lit(False)).cast("double") > F.col("_chance")
    return parsed.withColumn("_chance", F.rand(0)).filter(kept).drop("_chance")
