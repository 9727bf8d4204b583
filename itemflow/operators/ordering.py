"""Orders and previews.

A key column stored as text sorts as text (code-point order), which agrees with numeric order
only for plain ``0.xx`` values: ``'5e-2'`` sorts above ``'0.69'``.  ``numeric_desc`` orders by
the value the text reads as instead, breaking ties on the text itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.numbers import decimal_text_to_double
from itemflow.runtime import work_root


def text_desc(column: str, tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Descending by the column's own (text) order, NULLs last, then ties ascending."""
    return [F.col(column).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie_breakers]]


def numeric_desc(column: str, tie_breakers: Sequence[str] = (), *, number: str | None = None) -> list[Column]:
    """Descending by the number the text reads as, then the text ascending, then ties ascending.

    ``number`` names a column that holds this number, so that a sort does not read the text again at each comparison.
    """
    value = F.col(number) if number else decimal_text_to_double(F.col(column))
    return [value.desc_nulls_last(), F.col(column).asc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie_breakers]]


def in_one_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` gathered into one partition that follows ``order``.

    Many tasks sort a range of the rows each and leave it in the checkpoint folder.  The one task that gathers them reads
    range after range and keeps no rows in memory, however many there are.
    """
    work_root(df.sparkSession)  # sets the checkpoint folder
    return df.orderBy(*order).checkpoint().coalesce(1)


def preview(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order`` is given (a top-n, no full sort)."""
    if order:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
    return df.limit(n)
