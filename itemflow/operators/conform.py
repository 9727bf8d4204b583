"""Conforming a source to a registered target schema.

Columns are matched by name.  A target column missing from the source is filled with NULL; a
source column the target lacks fails the load.  Types convert without failing the job: text
to timestamp via :func:`itemflow.functions.times.parse_datetime_utc`, numbers with ``try_cast``
(out-of-range values become NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.functions.times import parse_datetime_utc


def convert(c: Column, source: T.DataType | None, target: T.DataType) -> Column:
    """One column converted from ``source`` to ``target`` type; NULL where it cannot be."""
    if source is None:
        return F.lit(None).cast(target)
    if source == target:
        return c
    if isinstance(target, T.TimestampType) and isinstance(source, T.StringType):
        return parse_datetime_utc(c)
    return c.try_cast(target)


def conform(df: DataFrame, target: T.StructType, *, allow_extra: bool = False) -> DataFrame:
    """Select ``df`` in the target's column order and types."""
    source = {f.name: f.dataType for f in df.schema.fields}
    extra = [n for n in source if n not in target.fieldNames()]
    if extra and not allow_extra:
        raise ValueError(f"source fields missing from the target: {extra}")
    cols = [convert(F.col(f"`{f.name}`") if f.name in source else F.lit(None), source.get(f.name), f.dataType)
            .alias(f.name) for f in target.fields]
    return df.select(*cols)


def schema_actions(source: T.StructType, target: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """(field, source_type, target_type, action) for every field of either schema."""
    src = {f.name: f.dataType.simpleString() for f in source.fields}
    tgt = {f.name: f.dataType.simpleString() for f in target.fields}
    out = []
    for name in [*src, *[n for n in tgt if n not in src]]:
        s, t = src.get(name), tgt.get(name)
        if s is None:
            action = "fill_null"
        elif t is None:
            action = "fail"
        elif s == t:
            action = "copy"
        else:
            action = "convert"
        out.append((name, s, t, action))
    return out


def failed_conversions(df: DataFrame, target: T.StructType) -> DataFrame:
    """Per source column: NULLs in the source, and non-NULL values the conversion turns to NULL.

    One pass over the data with two conditional counts per column, then unpivoted.
    """
    tgt = {f.name: f.dataType for f in target.fields}
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        converted = convert(c, f.dataType, tgt[f.name]) if f.name in tgt else c
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n_null__{f.name}"))
        aggs.append(F.count(F.when(c.isNotNull() & converted.isNull(), 1)).alias(f"n_failed__{f.name}"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                         F.col(f"n_null__{f.name}").alias("n_null_source"),
                                         F.col(f"n_failed__{f.name}").alias("n_failed"))
                               for f in df.schema.fields])).alias("r")
    return wide.select(rows).select("r.*")
