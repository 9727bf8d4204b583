"""The store's change feed: ``(seq, policy_id, age_of_car, op, new_image, event_time, loaded_at)``.

Records are delivered at least once: rows with the same ``seq`` are copies of one change.  The
key is ``(policy_id, age_of_car)`` as exact text, and ``seq`` orders changes - not arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.variants import member, parse_object, variant_to_string

CHANGE_KEY = ["policy_id", "age_of_car"]
OPS = ("INSERT", "MODIFY", "REMOVE")


def image_status(op: Column, image: Column, policy_id: Column, age_of_car: Column) -> Column:
    """Whether a change record can be applied: ``unknown_op``, ``bad_image``,
    ``image_on_remove`` or ``valid``.

    An INSERT or MODIFY needs an image that is one JSON object without repeated member names
    whose ``policy_id`` and ``age_of_car`` members equal the record's key as exact text.
    """
    parsed = parse_object(image)
    pid = variant_to_string(member(parsed, "policy_id"))
    age = variant_to_string(member(parsed, "age_of_car"))
    image_ok = parsed.isNotNull() & pid.eqNullSafe(policy_id) & age.eqNullSafe(age_of_car) & pid.isNotNull() \
        & age.isNotNull()
    return (F.when(~op.isin(*OPS) | op.isNull(), F.lit("unknown_op"))
            .when(op.isin("INSERT", "MODIFY") & ~F.coalesce(image_ok, F.lit(False)), F.lit("bad_image"))
            .when((op == "REMOVE") & image.isNotNull(), F.lit("image_on_remove"))
            .otherwise(F.lit("valid")))


def latest_change(changes: DataFrame, columns: tuple[str, ...] = ("seq", "op", "new_image", "event_time",
                                                                   "loaded_at")) -> DataFrame:
    """Per key, the change with the highest seq (whatever its arrival), as flat columns.

    Copies of a seq are identical, so a max per key needs no de-duplication first; the
    aggregate combines map-side, so a key that changes very often is reduced before the shuffle.
    """
    best = F.max_by(F.struct(*columns), F.col("seq")).alias("_latest")
    return (changes.groupBy(*CHANGE_KEY).agg(best)
            .select(*CHANGE_KEY, *[F.col(f"_latest.{c}").alias(c) for c in columns]))


def in_key_order(changes: DataFrame, *columns: str) -> DataFrame:
    """Distinct changes with their neighbours in their key's seq order.

    Adds ``previous`` and ``following`` (structs of seq and ``columns``, NULL at the ends) and ``version``, the
    number of the key's changes up to this one that are not REMOVEs.  A key's changes are dealt out by
    stretches of 2^20 seqs, whose last and first changes and counts are then linked, so that a key with very
    many changes does not land in one task.
    """
    step, stretch = F.struct("seq", *columns), [*CHANGE_KEY, "_stretch"]
    kept = F.when(~F.col("op").eqNullSafe(F.lit("REMOVE")), 1)
    once = changes.dropDuplicates(["seq"]).withColumn("_stretch", F.shiftright("seq", 20))
    inner, outer = Window.partitionBy(*stretch).orderBy("seq"), Window.partitionBy(*CHANGE_KEY).orderBy("_stretch")
    ends = (once.groupBy(*stretch).agg(F.min_by(step, "seq").alias("first"), F.max_by(step, "seq").alias("last"), F.count(kept).alias("n"))
            .select(*stretch, F.lag("last").over(outer).alias("_last"), F.lead("first").over(outer).alias("_first"),
                    (F.sum("n").over(outer) - F.col("n")).alias("_n")))
    return (once.withColumns({"previous": F.lag(step).over(inner), "following": F.lead(step).over(inner), "version": F.count(kept).over(inner)})
            .join(ends, stretch)
            .withColumns({"previous": F.coalesce("previous", "_last"), "following": F.coalesce("following", "_first"),
                          "version": F.col("version") + F.col("_n")})
            .drop("_stretch", "_last", "_first", "_n"))


def current_items(latest: DataFrame) -> DataFrame:
    """Keys whose latest change is not a REMOVE."""
    return latest.filter(F.col("op") != "REMOVE")
