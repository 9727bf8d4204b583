"""Projections, conversions and filters expressed as one ``select``/``filter`` each.

Catalyst merges consecutive projections and pushes filters and column pruning into the scan,
so composing these operators costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.functions.numbers import decimal_text_to_double


def select_fields(df: DataFrame, paths: Sequence[str], *, missing: str = "fail") -> DataFrame:
    """Keep the listed columns or dotted field paths, in list order.

    ``missing="fail"`` raises on an unknown column; ``missing="ignore"`` skips it (sparse items).
    A dotted path keeps its enclosing struct with only the selected members.
    """
    if missing not in ("fail", "ignore"):
        raise ValueError("missing must be 'fail' or 'ignore'")
    tree: dict[str, dict] = {}  # members to keep of each column; none means all of it
    for path in paths:
        head, *rest = path.split(".")
        if head not in df.columns:
            if missing == "fail":
                raise KeyError(f"no such column: {path!r}")
            continue
        whole, at = head in tree and not tree[head], tree.setdefault(head, {})
        if not rest or whole:
            tree[head] = {}
        for member in rest if not whole else ():
            at = at.setdefault(member, {})
    return df.select(*(_pick(F.col(f"`{name}`"), members).alias(name) for name, members in tree.items()))


def _pick(c: Column, members: dict[str, dict]) -> Column:
    """The column, or if ``members`` names some, a struct of only those."""
    if not members:
        return c
    return F.when(c.isNotNull(), F.struct(*(_pick(c.getField(m), below).alias(m) for m, below in members.items())))


def below(df: DataFrame, column: str, bound: float) -> DataFrame:
    """Rows whose ``column`` reads as a number strictly below ``bound``.

    Text columns are read strictly (see :mod:`itemflow.functions.numbers`): NULL, empty text,
    ``NaN``, comma decimals and non-ASCII digits are dropped rather than failing the job.
    Numeric columns are compared directly so the filter reaches the Parquet scan.
    """
    field = df.schema[column].dataType.simpleString()
    if field == "string":
        return df.filter(decimal_text_to_double(F.col(column)) < F.lit(bound))
    return df.filter(F.col(column) < F.lit(bound))


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Project, rename and convert in one step: ``(source, source type, target, target type)``.

    Unlisted columns are dropped and output follows list order.  Conversions are those of a
    load (text to timestamp in the accepted layouts, numbers with ``try_cast``); a failed
    conversion or an absent source column gives NULL.  A column that is not of its source type
    raises ``ValueError``; integers of any width pass for one another.
    """
    from itemflow.operators.conform import convert
    from itemflow.sources.catalog import spark_type

    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for src, src_type, dst, dst_type in mappings:
        target, declared, found = spark_type(dst_type), spark_type(src_type), types.get(src)
        if found is not None and found != declared and not (
                isinstance(found, T.IntegralType) and isinstance(declared, T.IntegralType)):
            raise ValueError(f"column {src!r} is {found.simpleString()}, not {src_type}")
        source = F.col(f"`{src}`") if src in types else F.lit(None)
        cols.append(convert(source, types.get(src), target).alias(dst))
    return df.select(*cols)


def timestamp_columns(df: DataFrame, columns: Sequence[str], fmt: str | None = None) -> DataFrame:
    """Replace text columns by UTC timestamps (accepted layouts, or ``fmt``); others unchanged."""
    from itemflow.functions.times import parse_datetime_utc

    return df.withColumns({c: parse_datetime_utc(F.col(f"`{c}`"), fmt) for c in columns})


def unreadable_numbers(df: DataFrame, column: str) -> DataFrame:
    """One row counting what :func:`below` would silently drop from ``column`` before comparing:
    NULLs, and texts that do not read as a number (empty, ``NaN``, comma decimals, non-ASCII
    digits, other text).  An opt-in aggregate, kept apart from the filter so it never blocks
    pushdown or makes the export count rows twice."""
    c = F.col(f"`{column}`")
    return df.agg(F.count(F.when(c.isNull(), 1)).alias("n_null"),
                  F.count(F.when(c.isNotNull() & decimal_text_to_double(c).isNull(), 1)).alias("n_unreadable"))
