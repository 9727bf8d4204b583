"""Composite-key checks.

A store keyed by ``(partition key, sort key)`` refuses a second item with the same key, but an
export of it does not.  ``tag_keys`` marks every row: ``missing_key`` when a key part is NULL or
empty, ``duplicate_key`` when the key (exact text) occurs in more than one row - every such
row, with no winner chosen - else ``valid``.

Duplicates are found by an aggregate (partial counts per key before the shuffle) joined back to
the rows, not by a window: a window would push a hot key's rows through one task, while the
join lets adaptive execution split a skewed key or broadcast a small set of repeated keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID, MISSING, DUPLICATE = "valid", "missing_key", "duplicate_key"


def missing_key(keys: Sequence[str]) -> Column:
    """True when any key part is NULL or the empty string (white space alone is not empty)."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() | (F.col(k) == "") for k in keys])


def tag_keys(df: DataFrame, keys: Sequence[str], *, within: Sequence[str] = (), status: str = "status",
             prior_status: Column | None = None) -> DataFrame:
    """Add ``status`` to every row of ``df``; rows keep their columns and multiplicity.

    ``prior_status`` is an optional column that, when not NULL, is kept as the status and takes
    the row out of the duplicate count (e.g. lines already rejected by a parser).
    """
    columns = df.columns
    first = F.when(missing_key(keys), F.lit(MISSING))
    if prior_status is not None:
        first = F.coalesce(prior_status, first)
    tagged = df.withColumn("_first", first)
    # Count only rows without a prior status; a conditional count (not a filter) keeps the
    # optimizer from copying the status expression into a pushed-down predicate.
    cols = [*within, *keys]
    repeated = (tagged.groupBy(*cols).agg(F.count(F.when(F.col("_first").isNull(), 1)).alias("_rows"))
                .filter(F.col("_rows") > 1)
                .select(*[F.col(c).alias(f"_r_{c}") for c in cols], F.lit(True).alias("_repeated")))
    # A null-safe condition gives the same matches (rows with a NULL key part are never counted)
    # and, unlike plain equality, adds no inferred not-null filters below either side.
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    joined = tagged.join(repeated, cond, "left")
    out = F.coalesce(F.col("_first"), F.when(F.col("_repeated"), F.lit(DUPLICATE)), F.lit(VALID))
    return joined.select(*[F.col(c) for c in columns], out.alias(status))


def split_by_status(tagged: DataFrame, status: str = "status") -> tuple[DataFrame, DataFrame]:
    """(valid rows, flagged rows); together they equal the tagged input."""
    return tagged.filter(F.col(status) == VALID), tagged.filter(F.col(status) != VALID)
