"""Learning about a table from its rows: which columns identify them, which fields were renamed, how times are written."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.runtime import written
from itemflow.sources.tables import read_table

# ---------------------------------------------------------------------------------------------
# keys

#: Column sets whose distinct rows are estimated in one pass, and how far an estimate (off by 2% on average) may fall short.
SETS_PER_PASS, SHORTFALL = 64, 0.12
#: Repeated hashes whose rows are compared. Different rows share a hash of 64 bits so rarely that this many are never all by chance.
HASHES_COMPARED = 10_000


def smallest_keys(table: DataFrame) -> list[tuple[str, ...]]:
    """Every smallest set of columns in which no two different rows of ``table`` agree.

    The lattice of column sets is searched by size.  Sets that contain a key are skipped, and so are those in which two
    rows are known to agree: each set that fails shows such rows, which often agree in more columns.  One pass
    estimates the distinct rows of many sets at once, and only sets that come close to the number of rows are checked.
    A table with fewer than two different rows is identified by no columns at all.
    """
    rows = written(table.distinct(), "distinct")
    n = rows.count()
    if n < 2:
        return [()]
    keys: list[tuple[str, ...]] = []
    agreeing: list[set[str]] = []
    for column in rows.columns:
        agreeing += _agreeing_columns(rows, [c for c in rows.columns if c != column])
    known = lambda s: any(set(k) <= set(s) for k in keys) or any(set(s) <= a for a in agreeing)
    for size in range(1, len(rows.columns) + 1):
        sets = [s for s in combinations(sorted(rows.columns), size) if not known(s)]
        for start in range(0, len(sets), SETS_PER_PASS):
            some = sets[start:start + SETS_PER_PASS]
            about = rows.agg(*(F.hll_sketch_estimate(F.hll_sketch_agg(_together(s), 12)) for s in some)).first()
            for s, estimate in zip(some, about, strict=True):
                if estimate >= n * (1 - SHORTFALL) and not known(s):
                    found = _agreeing_columns(rows, s)
                    agreeing += found
                    keys += [] if found else [s]
    return keys


def _together(columns: Sequence[str]) -> Column:
    """A hash of several columns that tells a null from the neighbour's value."""
    return F.xxhash64(*(F.col(f"`{c}`") for c in columns), *(F.col(f"`{c}`").isNull() for c in columns))


def _agreeing_columns(rows: DataFrame, columns: Sequence[str], most: int = 100) -> list[set[str]]:
    """The columns in which different rows agree that agree in ``columns``, for up to ``most`` kinds of pairs; none if these identify the rows.

    No row may come twice.  Rows are shuffled as one hash each; only those whose hash is repeated are then compared in full.
    """
    if len(columns) in (0, len(rows.columns)):
        return []
    hashed = rows.select(F.struct(*(F.col(f"`{c}`").alias(str(k)) for k, c in enumerate(rows.columns))).alias("row"), _together(columns).alias("hash"))
    alike = hashed
    if " collate " not in rows.schema.simpleString():  # else equal texts can have different hashes
        repeated = hashed.groupBy("hash").count().where("count > 1").select("hash").orderBy("hash").limit(HASHES_COMPARED)
        alike = hashed.join(F.broadcast(repeated), "hash", "left_semi")
    pairs = (alike.groupBy(*(F.col(f"row.{rows.columns.index(c)}") for c in columns))
             .agg(F.min("row").alias("a"), F.max("row").alias("b"), F.count("*").alias("n")).where("n > 1"))
    equal = F.array_compact(F.array(*(F.when(F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")), F.lit(k)) for k in range(len(rows.columns)))))
    kinds = pairs.select(equal.alias("equal")).distinct().orderBy(F.size("equal").desc()).limit(most).collect()
    return [{rows.columns[k] for k in r.equal} for r in kinds]


def key_candidates(spark: SparkSession, tables_dir: str, *, tables: Sequence[str] = ("car_policies", "order_items")) -> DataFrame:
    """Every smallest set of columns that identifies the rows of each table, and whether nulls rule it out as a key."""
    found = []
    for name in tables:
        table = read_table(spark, tables_dir, name)
        keys = smallest_keys(table)
        nulls = table.agg(*(F.coalesce(F.bool_or(F.col(f"`{c}`").isNull()), F.lit(False)).alias(c) for c in table.columns)).first()
        found += [(name, ",".join(key), len(key), any(nulls[c] for c in key)) for key in keys]
    return spark.createDataFrame(found, "table_name string, columns string, n_columns long, has_null boolean")


# ---------------------------------------------------------------------------------------------
# renamed fields

#: Hashes kept of each field: the estimate of a similarity is then off by 0.008 on average at most.
SKETCH_SIZE = 4096


def _value_hash(column: str, kind: T.DataType) -> Column:
    """A hash by which numbers agree if their values do, whatever their types, and never with texts."""
    c = F.col(f"`{column}`")
    if isinstance(kind, (T.FloatType, T.DoubleType, T.DecimalType)):
        whole = c.try_cast("bigint")
        value = F.when(c == whole, whole.cast("string")).otherwise((c.cast("double") + F.lit(0.0)).cast("string"))
    else:
        value = c.cast("string") if isinstance(kind, T.AtomicType) else F.to_json(c)
    family = "number" if isinstance(kind, T.NumericType) else kind.typeName()
    return F.when(c.isNotNull(), F.xxhash64(F.lit(family), value))


def value_sketches(table: DataFrame, fields: Sequence[str], size: int = SKETCH_SIZE) -> dict[str, np.ndarray]:
    """The ``size`` smallest distinct hashes of each field's values, in order.

    The number of distinct values is estimated first, so that only hashes small enough to count are
    shuffled.  Sketches are small whatever the table's size.
    """
    if not fields:
        return {}
    hashes = table.select(*(_value_hash(f, table.schema[f].dataType).alias(str(k)) for k, f in enumerate(fields)))
    about = hashes.agg(*(F.approx_count_distinct(c) for c in hashes.columns)).first()
    limits = [2**63 - 1 if n <= 2 * size else int(2**64 * 2 * size / n) - 2**63 for n in about]
    small = F.array(*(F.when(F.col(c) <= limit, F.struct(F.lit(k).alias("field"), F.col(c).alias("hash")))
                      for k, (c, limit) in enumerate(zip(hashes.columns, limits, strict=True))))
    kept = (hashes.select(F.explode(F.array_compact(small)).alias("s")).select("s.*").distinct()
            .groupBy("field").agg(F.slice(F.sort_array(F.collect_list("hash")), 1, size).alias("hashes")).collect())
    found = {fields[r.field]: np.array(r.hashes, np.int64) for r in kept}
    return {f: found.get(f, np.zeros(0, np.int64)) for f in fields}


def sketch_similarity(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Values in both fields divided by those in either, from the smallest hashes of their union."""
    union = np.union1d(a, b)[:size]
    return float(np.isin(union, a, assume_unique=True)[np.isin(union, b, assume_unique=True)].sum() / len(union)) if len(union) else 0.0


def renamed_fields(earlier: DataFrame, later: DataFrame, least: float = 0.5) -> DataFrame:
    """Pair each field that only ``earlier`` has with each that only ``later`` has, by the values they share.

    A pair counts as ``renamed`` if its similarity is at least ``least`` and higher than any other of either field.
    """
    removed, added = ([c for c in x.columns if c not in y.columns] for x, y in ((earlier, later), (later, earlier)))
    old, new = value_sketches(earlier, removed), value_sketches(later, added)
    alike = {(r, a): sketch_similarity(old[r], new[a]) for r in removed for a in added}
    best = lambda pair: all(s < alike[pair] for other, s in alike.items() if other != pair and (other[0] == pair[0] or other[1] == pair[1]))
    rows = [(*pair, s, s >= least and best(pair)) for pair, s in alike.items()]
    return earlier.sparkSession.createDataFrame(rows, "removed_field string, added_field string, similarity double, renamed boolean")


# ---------------------------------------------------------------------------------------------
# layouts of times

TIME_COLUMNS = ("lpep_pickup_datetime", "lpep_dropoff_datetime")
_DATES = {"ymd": ("^9999-99-99(?!9)", (1, 4), (6, 2), (9, 2)), "mdy": ("^99/99/9999(?!9)", (7, 4), (1, 2), (4, 2)),
          "dmy": ("^99/99/9999(?!9)", (7, 4), (4, 2), (1, 2))}

# Reference SQL (DuckDB): layouts of time texts; a date that cannot be cast is none.
TIME_LAYOUTS_SQL = """
WITH texts AS (""" + " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS text FROM {t}"
                                        for t in ("taxi_trips", "trip_feed") for c in TIME_COLUMNS) + """),
laid AS (SELECT *, regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS layout FROM texts WHERE text IS NOT NULL),
read AS (SELECT *, regexp_matches(layout, '^9999-99-99([^9]|$)') AS iso, regexp_matches(layout, '^99/99/9999([^9]|$)') AS slashed,
                TRY_CAST(text[1:10] AS DATE) IS NOT NULL AND text[1:4] <> '0000' AS ymd,
                TRY_CAST(text[7:10] || '-' || text[1:2] || '-' || text[4:5] AS DATE) IS NOT NULL AND text[7:10] <> '0000' AS mdy,
                TRY_CAST(text[7:10] || '-' || text[4:5] || '-' || text[1:2] AS DATE) IS NOT NULL AND text[7:10] <> '0000' AS dmy FROM laid),
counts AS (SELECT table_name, column_name, layout, bool_or(iso) AS iso, bool_or(slashed) AS slashed, count(*) AS n_rows,
                  count(*) FILTER (WHERE ymd) AS ymd, count(*) FILTER (WHERE mdy) AS mdy, count(*) FILTER (WHERE dmy) AS dmy
           FROM read GROUP BY ALL)
SELECT table_name, column_name, layout,
       CASE WHEN iso THEN 'ymd' WHEN slashed AND mdy > dmy THEN 'mdy' WHEN slashed AND mdy < dmy THEN 'dmy'
            WHEN slashed THEN 'ambiguous' END AS date_order,
       n_rows, CASE WHEN iso THEN ymd WHEN slashed THEN greatest(mdy, dmy) END AS n_dates
FROM counts
"""


def _is_date(text: Column, year: tuple[int, int], month: tuple[int, int], day: tuple[int, int]) -> Column:
    """Whether the digits at these places are a day of the Gregorian calendar."""
    y, m, d = (F.substring(text, *at).try_cast("int") for at in (year, month, day))
    leap = (y % 4 == 0) & ((y % 100 != 0) | (y % 400 == 0))
    last = F.when(m == 2, F.when(leap, 29).otherwise(28)).when(m.isin(4, 6, 9, 11), 30).otherwise(31)
    return F.coalesce((y >= 1) & m.between(1, 12) & (d >= 1) & (d <= last), F.lit(False))


def text_layouts(texts: DataFrame, *keys: str) -> DataFrame:
    """Layouts of the column ``text`` by ``keys``: digits as 9, ASCII letters as A, and in which order dates are written.

    Only dates tell whether day or month comes first: more of a layout's texts are days of the calendar in the right order.
    Texts are counted by the date they start with before dates are read, since many texts share one.
    """
    layout = F.regexp_replace(F.regexp_replace("text", "[0-9]", "9"), "[A-Za-z]", "A")
    laid = texts.where("text is not null").withColumn("layout", layout)
    iso, slashed = (F.col("layout").rlike(_DATES[order][0]) for order in ("ymd", "mdy"))
    by_date = laid.groupBy(*keys, "layout", F.when(iso | slashed, F.substring("text", 1, 10)).alias("_date")).agg(F.count("*").alias("n_rows"))
    dates = {order: F.sum(F.when(_is_date(F.col("_date"), *at), F.col("n_rows")).otherwise(0)) for order, (_, *at) in _DATES.items()}
    counts = by_date.groupBy(*keys, "layout").agg(F.sum("n_rows").alias("n_rows"), *(n.alias(order) for order, n in dates.items()))
    order = (F.when(iso, "ymd").when(slashed & (F.col("mdy") > F.col("dmy")), "mdy").when(slashed & (F.col("mdy") < F.col("dmy")), "dmy")
             .when(slashed, "ambiguous"))
    n_dates = F.when(iso, F.col("ymd")).when(slashed, F.greatest("mdy", "dmy"))
    return counts.select(*keys, "layout", order.alias("date_order"), "n_rows", n_dates.alias("n_dates"))


def time_layout_crawl(spark: SparkSession, tables_dir: str, *, tables: Sequence[str] = ("taxi_trips", "trip_feed")) -> DataFrame:
    """In which layouts the trip sources write their times, and whether day or month comes first."""
    parts = [read_table(spark, tables_dir, t).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("text"))
             for t in tables for c in TIME_COLUMNS]
    return text_layouts(reduce(DataFrame.union, parts), "table_name", "column_name")
