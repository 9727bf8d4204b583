"""Jobs over exported item lines (``policy_items``): ingest, typed scans, schema crawls,
conversion to registered types, merging successive exports and comparing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemflow.functions.numbers import decimal_text_to_double, integer_text_to_long
from itemflow.functions.variants import (
    canonical_members,
    canonical_text,
    family_of,
    json_value_text,
    member,
    member_or_null,
    variant_to_double,
    variant_to_long,
    variant_to_string,
)
from itemflow.operators.conform import conform, convert
from itemflow.operators.keys import VALID
from itemflow.operators.ordering import text_desc
from itemflow.operators.projection import below, select_fields
from itemflow.operators.schema import (
    FAMILY_TYPE,
    discovered_schema,
    family_summary,
    member_families,
    schema_from_summary,
    type_summary,
)
from itemflow.plans.policies import AGE_BOUND, EXPORT_COLUMNS, EXPORT_SCHEMA
from itemflow.plans.snapshots import refresh_table
from itemflow.runtime import files_written, new_run_dir
from itemflow.sinks.files import read_csv, read_one_csv, write_csv
from itemflow.sinks.versioned import VersionedTable
from itemflow.sources.catalog import (
    FieldRegistry,
    create_table,
    registered_fields,
    registered_schema,
    spark_type,
    table_detail,
    unique_names,
)
from itemflow.sources.items import (
    INGEST_COLUMNS,
    ITEM_KEY,
    LINE_ID,
    counted_objects,
    distinct_lines,
    ingest_lines,
    parse_lines,
    parsed_where,
)
from itemflow.sources.tables import bind_tables, create_database, read_table

POLICY_SOURCE = "demo_policy_source"
# Documented members of a policy item, in the layout the store exports them; discovered fields
# come in this order, and any other field after them.
POLICY_ITEM_MEMBERS = ["policy_id", "age_of_car", "policy_tenure", "make", "model", "is_claim", "segment",
                       "notes", "drivers", "address"]

def _duck_is_object(t: str) -> str:
    """DuckDB test that text is one JSON object without repeated top-level member names."""
    return (f"(regexp_matches({t}, '^\\s*\\{{') AND regexp_matches({t}, '\\}}\\s*$') AND coalesce("
            f"CASE WHEN json_valid({t}) THEN json_type({t}) = 'OBJECT' "
            f"AND len(json_keys({t})) = len(list_distinct(json_keys({t}))) END, false))")


def _duck_text_member(t: str, name: str) -> str:
    return f"CASE WHEN json_type({t}, '$.{name}') = 'VARCHAR' THEN json_extract_string({t}, '$.{name}') END"


_DUCK_FAMILY = ("CASE e.type WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long' WHEN 'DOUBLE' THEN 'double' "
                "WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' "
                "WHEN 'OBJECT' THEN 'struct' END")

# Reference SQL (DuckDB): members of distinct item lines that are one JSON object, with families.
ITEM_MEMBERS_CTE = f"""
WITH lines AS (SELECT DISTINCT export_file, line_no, item FROM policy_items),
objs AS (SELECT export_file, line_no, item FROM lines WHERE {_duck_is_object("item")}),
members AS (
  SELECT export_file, line_no, e.key AS field, {_DUCK_FAMILY} AS type
  FROM objs, json_each(objs.item) AS e)
"""

# Reference SQL (DuckDB): (field, type, n_rows) over the item lines.
SCHEMA_CRAWL_SQL = ITEM_MEMBERS_CTE + """
SELECT field, type, count(*) AS n_rows FROM members WHERE type IS NOT NULL GROUP BY field, type
"""

# Reference SQL (DuckDB): new schema versions while replaying exports in file order.
SCHEMA_VERSION_HISTORY_SQL = ITEM_MEMBERS_CTE + """,
per_file AS (SELECT field, export_file, list(DISTINCT type) AS fams FROM members WHERE type IS NOT NULL
             GROUP BY field, export_file),
cum AS (SELECT field, export_file,
               array_to_string(list_sort(list_distinct(flatten(list(fams) OVER (
                 PARTITION BY field ORDER BY export_file ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))), ',')
               AS families
        FROM per_file),
prev AS (SELECT *, lag(families) OVER (PARTITION BY field ORDER BY export_file) AS before FROM cum)
SELECT export_file, field, families, CASE WHEN before IS NULL THEN 'added' ELSE 'widened' END AS change
FROM prev WHERE before IS NULL OR before <> families
"""

# Reference SQL (DuckDB): per export file, lines by ingest outcome and lines read more than once.
INGEST_QUALITY_SUMMARY_SQL = f"""
WITH copies AS (SELECT export_file, line_no, count(*) AS n_copies, any_value(item) AS item
                FROM policy_items GROUP BY export_file, line_no),
parsed AS (SELECT *, {_duck_is_object("item")} AS is_obj FROM copies),
keyed AS (SELECT *, CASE WHEN is_obj THEN {_duck_text_member("item", "policy_id")} END AS policy_id,
                    CASE WHEN is_obj THEN {_duck_text_member("item", "age_of_car")} END AS age_of_car FROM parsed),
first AS (SELECT *, CASE WHEN NOT is_obj THEN 'rejected'
                         WHEN policy_id IS NULL OR policy_id = '' OR age_of_car IS NULL OR age_of_car = ''
                         THEN 'missing_key' END AS s0 FROM keyed),
status AS (SELECT *, coalesce(s0, CASE WHEN sum(CASE WHEN s0 IS NULL THEN 1 ELSE 0 END) OVER (
                      PARTITION BY export_file, policy_id, age_of_car) > 1 THEN 'duplicate_key' ELSE 'valid' END)
                      AS status FROM first)
SELECT export_file, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'valid') AS n_valid,
       count(*) FILTER (WHERE status = 'rejected') AS n_rejected,
       count(*) FILTER (WHERE status = 'missing_key') AS n_missing_key,
       count(*) FILTER (WHERE status = 'duplicate_key') AS n_duplicate_key,
       count(*) FILTER (WHERE n_copies > 1) AS n_repeated
FROM status GROUP BY export_file
"""


def _duck_failures(name: str, data_type: str, converted: str) -> str:
    present = f"(json_type(item, '$.{name}') IS NOT NULL AND json_type(item, '$.{name}') <> 'NULL')"
    return (f"SELECT '{name}' AS field, '{data_type}' AS data_type, count(*) FILTER (WHERE NOT {present}) AS n_null, "
            f"count(*) FILTER (WHERE {present} AND ({converted}) IS NULL) AS n_failed FROM objs")


def _duck_long(t: str, name: str) -> str:
    j = f"json_extract({t}, '$.{name}')"
    s = f"json_extract_string({t}, '$.{name}')"
    return (f"CASE json_type({t}, '$.{name}') WHEN 'BIGINT' THEN TRY_CAST({j} AS BIGINT) "
            f"WHEN 'UBIGINT' THEN TRY_CAST({j} AS BIGINT) "
            f"WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST({j} AS DOUBLE)) AS BIGINT) "
            f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({s}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({s}) AS BIGINT) END "
            f"WHEN 'BOOLEAN' THEN CASE WHEN CAST({j} AS BOOLEAN) THEN 1 ELSE 0 END END")


def _duck_double(t: str, name: str) -> str:
    j = f"json_extract({t}, '$.{name}')"
    s = f"json_extract_string({t}, '$.{name}')"
    return (f"CASE json_type({t}, '$.{name}') WHEN 'BIGINT' THEN CAST({j} AS DOUBLE) "
            f"WHEN 'UBIGINT' THEN CAST({j} AS DOUBLE) WHEN 'DOUBLE' THEN CAST({j} AS DOUBLE) "
            f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({s}, "
            f"'\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN TRY_CAST(trim({s}) AS DOUBLE) END END")


# Reference SQL (DuckDB): item fields converted to the registered policy-source types.
ITEM_MATCH_CATALOG_SQL = f"""
WITH lines AS (SELECT DISTINCT export_file, line_no, item FROM policy_items),
objs AS (SELECT export_file, line_no, item FROM lines WHERE {_duck_is_object("item")})
SELECT export_file, line_no,
       {_duck_text_member("item", "policy_id")} AS policy_id,
       {_duck_text_member("item", "age_of_car")} AS age_of_car,
       {_duck_double("item", "policy_tenure")} AS policy_tenure,
       {_duck_long("item", "make")} AS make,
       {_duck_text_member("item", "model")} AS model,
       {_duck_long("item", "is_claim")} AS is_claim
FROM objs
"""

# Reference SQL (DuckDB): per registered policy-source field, absent or null values and values
# the conversion turns into NULL.
ITEM_CONVERSION_FAILURES_SQL = f"""
WITH lines AS (SELECT DISTINCT export_file, line_no, item FROM policy_items),
objs AS (SELECT export_file, line_no, item FROM lines WHERE {_duck_is_object("item")})
""" + "\nUNION ALL\n".join([
    _duck_failures("policy_id", "string", _duck_text_member("item", "policy_id")),
    _duck_failures("age_of_car", "string", _duck_text_member("item", "age_of_car")),
    _duck_failures("policy_tenure", "double", _duck_double("item", "policy_tenure")),
    _duck_failures("make", "bigint", _duck_long("item", "make")),
    _duck_failures("model", "string", _duck_text_member("item", "model")),
    _duck_failures("is_claim", "bigint", _duck_long("item", "is_claim")),
])

# Reference SQL (DuckDB): items loaded through the default mapping; a value of another family than its source type is NULL.
ITEM_MAPPING_LOAD_SQL = f"""
WITH lines AS (SELECT DISTINCT export_file, line_no, item FROM policy_items),
objs AS (SELECT export_file, line_no, item FROM lines WHERE {_duck_is_object("item")}),
texts AS (SELECT *, {_duck_text_member("item", "age_of_car")} AS age FROM objs)
SELECT export_file, line_no, {_duck_text_member("item", "policy_id")} AS policy_id,
       CASE WHEN regexp_full_match(age, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
            THEN TRY_CAST(trim(age) AS DOUBLE) END AS age_of_car,
       CASE WHEN json_type(item, '$.policy_tenure') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(item, '$.policy_tenure') AS DOUBLE) END AS policy_tenure,
       CASE WHEN json_type(item, '$.make') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(item, '$.make') AS BIGINT) END AS make,
       {_duck_text_member("item", "make")} AS make_text, {_duck_text_member("item", "model")} AS model,
       CASE WHEN json_type(item, '$.is_claim') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(item, '$.is_claim') AS BIGINT) END AS is_claim
FROM texts
"""

# Reference SQL (DuckDB): current items of young cars, in registered types.
STORE_EXPORT_SQL = f"""
WITH objs AS (SELECT export_file, line_no, item, {_duck_text_member("item", "policy_id")} AS policy_id,
                     {_duck_text_member("item", "age_of_car")} AS age_of_car
              FROM policy_items WHERE {_duck_is_object("item")}),
latest AS (SELECT * FROM objs WHERE policy_id <> '' AND age_of_car <> ''
           QUALIFY row_number() OVER (PARTITION BY policy_id, age_of_car ORDER BY export_file DESC, line_no DESC) = 1)
SELECT policy_id, {_duck_double("item", "policy_tenure")} AS policy_tenure, {_duck_long("item", "make")} AS make,
       {_duck_text_member("item", "model")} AS model, age_of_car, {_duck_long("item", "is_claim")} AS is_claim
FROM latest
WHERE regexp_full_match(age_of_car, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
  AND TRY_CAST(trim(age_of_car) AS DOUBLE) < 0.7
"""

INGEST_SCHEMA = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("policy_id", T.StringType()),
    T.StructField("age_of_car", T.StringType()),
    T.StructField("item", T.VariantType()),
    T.StructField("text", T.StringType()),
    T.StructField("status", T.StringType()),
])


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policy_items")


def _registered_order(spark: SparkSession, tables_dir: str) -> list[str]:
    """Column order for discovered item fields: registered fields, then the documented members."""
    catalog = read_table(spark, tables_dir, "catalog_fields")
    registered = [f.name for f in registered_schema(catalog, POLICY_SOURCE).fields]
    return registered + [m for m in POLICY_ITEM_MEMBERS if m not in registered]


# ---------------------------------------------------------------------------------------------
# ingest


def ingest(spark: SparkSession, lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to ``<output_dir>/valid`` and the others, with their reason, to
    ``<output_dir>/quarantine``; return both as read back.  Together they are the distinct lines.
    Rejected lines keep their text in the quarantine."""
    tagged = ingest_lines(lines, keep=("text",))
    tagged.write.partitionBy("status").parquet(f"{output_dir}/lines")
    written = spark.read.schema(INGEST_SCHEMA).parquet(f"{output_dir}/lines").select(*INGEST_COLUMNS, "text")
    valid = written.filter(F.col("status") == VALID).drop("text")
    quarantine = written.filter(F.col("status") != VALID)
    return valid, quarantine


def policy_item_ingest(spark: SparkSession, tables_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Parse exported item lines, check the composite key, split valid from quarantined lines.

    The lines are written once, partitioned by status (``lines/status=valid`` is the valid table, the
    other folders the quarantine); the result is every distinct line with its status.
    """
    out = output_dir or new_run_dir(spark, "policy_item_ingest")
    valid, quarantine = ingest(spark, _lines(spark, tables_dir), out)
    return valid.unionByName(quarantine.drop("text"))


def ingest_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: distinct lines by ingest outcome, and lines read more than once."""
    lines = distinct_lines(_lines(spark, tables_dir), count_copies=True)
    tagged = ingest_lines(lines, keep=("copies",), already_distinct=True)
    s = F.col("status")
    return tagged.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(s == "valid", 1)).alias("n_valid"),
        F.count(F.when(s == "rejected", 1)).alias("n_rejected"),
        F.count(F.when(s == "missing_key", 1)).alias("n_missing_key"),
        F.count(F.when(s == "duplicate_key", 1)).alias("n_duplicate_key"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("n_repeated"),
    )


# ---------------------------------------------------------------------------------------------
# schema discovery


def crawl(lines: DataFrame) -> DataFrame:
    """(field, type, n_rows) over the distinct lines that are one JSON object."""
    return type_summary(member_families(counted_objects(lines)))


SUMMARY_DDL = "field string, type string, n_rows bigint"


def register_items(spark: SparkSession, lines: DataFrame, schema: T.StructType, database: str, table: str) -> None:
    """Make ``database.table`` a typed copy of the items, so that later jobs read them by name.

    Fields whose names differ only in case get a number, since tables ignore case.  Without fields nothing changes.
    """
    if schema.fields:
        rows = scan_items(spark, lines, schema)[0].drop(*LINE_ID)
        refresh_table(spark, rows.toDF(*unique_names(rows.columns)), database, table, new_run_dir(spark, "items"))


def schema_crawl(spark: SparkSession, tables_dir: str, *, registry_dir: str | None = None,
                 table_name: str = POLICY_SOURCE, database: str | None = None) -> DataFrame:
    """Discover each item field's families, register the table's schema and make the table readable by name.

    One pass over the lines yields a small (field, family) summary; it gives both the returned
    type summary and the schema that replaces the table's registration (one family -> that
    type, several -> variant).  The registry starts from the catalog's registrations.  A source without
    items gives no rows and leaves the registration as it was.
    """
    lines = _lines(spark, tables_dir)
    members = member_families(counted_objects(lines))
    summary = family_summary(members)
    schema, _ = schema_from_summary(summary, first=_registered_order(spark, tables_dir))
    registry = FieldRegistry(spark, registry_dir or new_run_dir(spark, "catalog"))
    if registry.table.current_version() is None:
        registry.seed(read_table(spark, tables_dir, "catalog_fields"))
    if summary:
        registry.update(replace={table_name: schema})
        register_items(spark, lines, schema, database or create_database(spark, "crawl"), table_name)
    return spark.createDataFrame([(r["field"], r["type"], r["n_rows"]) for r in summary], SUMMARY_DDL)


def sampled_fraction(n_lines: int, min_share: float = 0.01, rel_error: float = 0.1, z: float = 4.0) -> float:
    """Sampling fraction so a (field, type) pair holding ``min_share`` of the lines is estimated
    within ``rel_error`` with ``z`` standard deviations to spare; the sample size stays roughly
    constant as the table grows, so large tables are crawled from a small part."""
    if n_lines <= 0:
        return 1.0
    k = (z / rel_error) ** 2  # needed expected sampled rows of a pair, before the (1 - f) factor
    return min(1.0, k / (k + min_share * n_lines))


def sampled_schema_discovery(spark: SparkSession, tables_dir: str, *, fraction: float | None = None,
                             seed: int = 17) -> DataFrame:
    """Estimate the (field, type, n_rows) summary from a hash sample of the lines.

    A line is kept when a hash of its id (and the seed) falls below the fraction, so both
    copies of a line are in or out together; counts are scaled by 1 / fraction.
    """
    lines = _lines(spark, tables_dir)
    f = fraction if fraction is not None else sampled_fraction(lines.count())
    place = F.xxhash64(F.lit(seed), *[F.col(c) for c in LINE_ID])  # even over all 64-bit numbers
    sample = lines if f >= 1 else lines.filter(place < F.lit(int(f * 2**64) - 2**63))
    return crawl(sample).select("field", "type", (F.col("n_rows") / F.lit(f)).alias("n_rows_est"))


def schema_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay exports in file order; one row per (file, field) whose family set grows.

    A field's family set only changes in the first export where one of its families appears,
    so the history follows from the first file per (field, family): a summary bounded by
    fields x families, however many exports there are.
    """
    members = member_families(counted_objects(_lines(spark, tables_dir)), carry=("export_file",))
    first_seen = members.groupBy("field", "type").agg(F.min("export_file").alias("first_file"))
    steps = first_seen.select("field", F.col("first_file").alias("export_file")).distinct()
    known = first_seen.withColumnRenamed("type", "known_type")
    grown = (steps.join(known, "field")
             .filter(F.col("first_file") <= F.col("export_file"))
             .groupBy("field", "export_file")
             .agg(F.array_join(F.array_sort(F.collect_set("known_type")), ",").alias("families"),
                  F.max(F.col("first_file") < F.col("export_file")).alias("seen_before")))
    change = F.when(F.col("seen_before"), F.lit("widened")).otherwise(F.lit("added"))
    return grown.select("export_file", "field", "families", change.alias("change"))


def schema_drift_update(spark: SparkSession, tables_dir: str, *, registry_dir: str | None = None,
                        database: str | None = None) -> DataFrame:
    """Compare the crawled policy source with its registration, record each change, update the
    registry and deprecate the order-items table whose source is gone.

    The registry update validates the new schema and writes one new version; if anything
    fails before that commit, the previous registrations stay current.  A changed schema also replaces that of
    the catalog table.  A source without items tells nothing of its fields, which then stay as they were.
    """
    catalog = read_table(spark, tables_dir, "catalog_fields")
    lines = _lines(spark, tables_dir)
    members = member_families(counted_objects(lines))
    schema, families = schema_from_summary(family_summary(members), first=_registered_order(spark, tables_dir))
    discovered = spark.createDataFrame(
        [(f, fams[0] if len(fams) == 1 else "variant") for f, fams in families.items()],
        "field string, new_type string")
    registered = registered_fields(catalog, POLICY_SOURCE).select(
        "field", F.when(F.col("data_type").isin("bigint", "int"), F.lit("long"))
        .otherwise(F.col("data_type")).alias("_old_family"), F.col("data_type").alias("old_type"))
    both = registered.join(discovered, "field", "full_outer")
    change = (F.when(F.col("old_type").isNull(), F.lit("added"))
              .when(F.col("new_type").isNull(), F.lit("removed"))
              .when(F.col("_old_family") != F.col("new_type"), F.lit("retyped"))
              .otherwise(F.lit("unchanged")))
    policy_rows = both.select(F.lit(POLICY_SOURCE).alias("table_name"), "field", "old_type", "new_type",
                              change.alias("change"))
    gone = registered_fields(catalog, "demo_order_items").select(
        "table_name", "field", F.col("data_type").alias("old_type"), F.lit(None).cast("string").alias("new_type"),
        F.lit("deprecated").alias("change"))
    result = policy_rows.unionByName(gone) if families else gone

    registry = FieldRegistry(spark, registry_dir or new_run_dir(spark, "catalog"))
    if registry.table.current_version() is None:
        registry.seed(catalog)
    registry.update(replace={POLICY_SOURCE: schema} if families else {}, deprecate=["demo_order_items"])
    register_items(spark, lines, schema, database or create_database(spark, "drift"), POLICY_SOURCE)
    return result


# ---------------------------------------------------------------------------------------------
# typed views of items


def _scan_schema(spark: SparkSession, tables_dir: str, objects: DataFrame):
    members = member_families(objects)
    return discovered_schema(members, first=_registered_order(spark, tables_dir))


def typed_columns(schema: T.StructType) -> list:
    """One column per discovered field: typed when it has one family, VARIANT otherwise."""
    cols = []
    for f in schema.fields:
        v = member_or_null(F.col("item"), f.name)
        if isinstance(f.dataType, T.VariantType):
            cols.append(v.alias(f.name))
        else:
            cols.append(F.try_variant_get(v, "$", f.dataType.simpleString()).alias(f.name))
    return cols


def scan_items(spark: SparkSession, lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines with their text) for the distinct lines."""
    parsed = parse_lines(distinct_lines(lines))
    rows = parsed.filter(F.col("item").isNotNull()).select(*[F.col(c) for c in LINE_ID], *typed_columns(schema))
    rejects = parsed.filter(F.col("item").isNull()).select(*LINE_ID, "text")
    return rows, rejects


def item_scan(spark: SparkSession, tables_dir: str, *, schema: T.StructType | None = None,
              rejects_dir: str | None = None) -> DataFrame:
    """Read exported item lines as typed columns; mixed-family fields stay VARIANT.

    Lines that are not one JSON object are written to ``rejects_dir`` with their text.  An integer beyond 64 bits
    is NULL in a column of integers.

    Without ``schema`` the columns come from a discovery pass over the lines; a caller that
    already knows the schema (e.g. from the registry) skips that pass.
    """
    lines = _lines(spark, tables_dir)
    if schema is None:
        schema, _ = _scan_schema(spark, tables_dir, counted_objects(lines))
    rows, rejects = scan_items(spark, lines, schema)
    rejects.write.parquet(rejects_dir or new_run_dir(spark, "rejected_items"))
    return rows


def item_make_struct(spark: SparkSession, tables_dir: str, *,
                     families: dict[str, list[str]] | None = None) -> DataFrame:
    """Each mixed-family field as a struct with one member per family; exactly one is set.

    ``families`` (field -> families seen) may come from an earlier crawl; otherwise a
    discovery pass over the same lines finds them.  Of an integer beyond 64 bits the ``long`` member is NULL.
    """
    lines = _lines(spark, tables_dir)
    objects = counted_objects(lines)
    if families is None:
        _, families = _scan_schema(spark, tables_dir, objects)
    mixed = [name for name, fams in families.items() if len(fams) > 1]
    typed = {"double": "double", "long": "bigint", "string": "string", "boolean": "boolean"}
    cols = []
    for name in mixed:
        v = member_or_null(F.col("item"), name)
        fam = family_of(v)
        parts = []
        for f in sorted(families[name]):
            value = F.try_variant_get(v, "$", typed[f]) if f in typed else F.to_json(v)
            parts.append(F.when(fam == f, value).alias(f))
        cols.append(F.when(v.isNotNull(), F.struct(*parts)).alias(name))
    return objects.select(*[F.col(c) for c in LINE_ID], *cols)


def match_catalog(objects: DataFrame, schema: T.StructType, also: tuple[Column, ...] = ()) -> DataFrame:
    """Convert each registered field to its registered type; NULL where it cannot be.

    ``also`` adds columns computed from the same objects.
    """
    cols = []
    for f in schema.fields:
        v = member(F.col("item"), f.name)
        t = f.dataType
        if isinstance(t, T.StringType):
            c = variant_to_string(v)
        elif isinstance(t, (T.LongType, T.IntegerType)):
            c = variant_to_long(v).try_cast(t.simpleString())
        elif isinstance(t, T.DoubleType):
            c = variant_to_double(v)
        else:
            c = F.try_variant_get(v, "$", t.simpleString())
        cols.append(c.alias(f.name))
    return objects.select(*[F.col(c) for c in LINE_ID], *cols, *also)


def item_match_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert item fields to the types registered for the policy table."""
    schema = registered_schema(read_table(spark, tables_dir, "catalog_fields"), POLICY_SOURCE)
    return match_catalog(counted_objects(_lines(spark, tables_dir)), schema)


def conversion_failures(objects: DataFrame, schema: T.StructType) -> DataFrame:
    """Per registered field: items where it is absent or null, and present values that the
    conversion to the registered type silently turns into NULL.  One pass, then unpivoted."""
    present = (member_or_null(F.col("item"), f.name).isNotNull().alias(f"_p_{f.name}") for f in schema.fields)
    both = match_catalog(objects, schema, tuple(present))
    aggs = []
    for f in schema.fields:
        is_present, value = F.col(f"_p_{f.name}"), F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(~is_present, 1)).alias(f"_n__{f.name}"))
        aggs.append(F.count(F.when(is_present & value.isNull(), 1)).alias(f"_f__{f.name}"))
    wide = both.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n__{f.name}").alias("n_null"), F.col(f"_f__{f.name}").alias("n_failed"))
        for f in schema.fields]))
    return wide.select(rows.alias("r")).select("r.*")


def item_conversion_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field registered for the policy source: items where it is absent or null, and values
    that converting to the registered type would silently turn into NULL."""
    schema = registered_schema(read_table(spark, tables_dir, "catalog_fields"), POLICY_SOURCE)
    return conversion_failures(counted_objects(_lines(spark, tables_dir)), schema)


#: What a load takes from policy items: member, source type, column, target type.
ITEM_MAPPING = [
    ("policy_id", "string", "policy_id", "string"),
    ("age_of_car", "string", "age_of_car", "double"),
    ("policy_tenure", "double", "policy_tenure", "double"),
    ("make", "long", "make", "long"),
    ("make", "string", "make_text", "string"),
    ("model", "string", "model", "string"),
    ("is_claim", "long", "is_claim", "long"),
]


def map_items(objects: DataFrame, mapping: list[tuple[str, str, str, str]]) -> DataFrame:
    """Columns picked from items by member and source type, then converted to their target types.

    A value of another family than the source type is NULL, never converted; ``double`` also takes integers.
    """
    cols = []
    for name, source, column, target in mapping:
        source_type, target_type = spark_type(FAMILY_TYPE.get(source, source)), spark_type(FAMILY_TYPE.get(target, target))
        v = member_or_null(F.col("item"), name)
        fits = family_of(v).isin(["double", "long"] if source == "double" else [source])
        value = F.when(fits, F.try_variant_get(v, "$", source_type.simpleString()))
        if source == "string" and target == "double":
            value = decimal_text_to_double(value)
        elif source == "string" and target == "long":
            value = integer_text_to_long(value)
        else:
            value = convert(value, source_type, target_type)
        cols.append(value.alias(column))
    return objects.select(*LINE_ID, *cols)


def item_mapping_load(spark: SparkSession, tables_dir: str, *, mapping: list[tuple[str, str, str, str]] | None = None,
                      database: str | None = None, table: str = "policy_item_values") -> DataFrame:
    """Append exported items to a typed table through a mapping; returns the rows that this run loaded.

    The table is created if it is absent.  Columns are matched by name.
    """
    rows = map_items(counted_objects(_lines(spark, tables_dir)), mapping or ITEM_MAPPING)
    database = database or create_database(spark, "load")
    name = f"`{database}`.`{table}`"
    if not spark.catalog.tableExists(name):
        create_table(spark, database, table, rows.schema, new_run_dir(spark, table))
    files = files_written(spark, table_detail(spark, name, "Location"),
                          lambda: conform(rows, spark.table(name).schema).write.insertInto(name))
    return spark.read.schema(spark.table(name).schema).parquet(*files) if files else spark.table(name).limit(0)


def item_csv_export(spark: SparkSession, tables_dir: str, *, output_path: str | None = None,
                    schema: T.StructType | None = None) -> DataFrame:
    """Export valid items as one CSV file; non-string and nested values as JSON text."""
    lines = _lines(spark, tables_dir)
    if schema is None:
        schema, _ = _scan_schema(spark, tables_dir, counted_objects(lines))
    valid = ingest_lines(lines).filter(F.col("status") == VALID)
    cols = [json_value_text(member_or_null(F.col("item"), f.name)).alias(f.name) for f in schema.fields]
    rows = valid.select(*LINE_ID, *cols)
    out = output_path or new_run_dir(spark, "item_csv_export")
    (file,) = write_csv(rows, out, single_file=True)
    text_schema = T.StructType([T.StructField("export_file", T.StringType()), T.StructField("line_no", T.LongType())]
                               + [T.StructField(f.name, T.StringType()) for f in schema.fields])
    return read_one_csv(spark, file, text_schema)


# ---------------------------------------------------------------------------------------------
# successive exports

UPSERT_SCHEMA = T.StructType([
    T.StructField("policy_id", T.StringType()),
    T.StructField("age_of_car", T.StringType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("item", T.VariantType()),
])


def keyed_items(lines: DataFrame) -> DataFrame:
    """Parsed lines that carry a whole key.  Copies of a line may remain: merging by key removes them."""
    whole = F.col("item").isNotNull() & (F.col(ITEM_KEY[0]) != "") & (F.col(ITEM_KEY[1]) != "")
    return parsed_where(parse_lines(lines), whole)


def latest_per_key(items: DataFrame) -> DataFrame:
    """Per key, the line latest in (export_file, line_no) order; partial aggregation per key."""
    order = F.struct("export_file", "line_no")
    best = F.max_by(F.struct("export_file", "line_no", "item"), order).alias("w")
    return items.groupBy(*ITEM_KEY).agg(best).select(*ITEM_KEY, "w.export_file", "w.line_no", "w.item")


def upsert_exports(spark: SparkSession, lines: DataFrame, table: VersionedTable) -> DataFrame:
    """Merge exports into the current-item table: a later item replaces the whole earlier one.

    Merging is a max per key over (existing rows + new lines), so rerunning with the same
    exports yields the same rows.  The result is written as the table's next version.
    """
    merged = latest_per_key(table.read().unionByName(keyed_items(lines).select(*UPSERT_SCHEMA.fieldNames())))
    version = table.commit(merged)
    return table.read(version)


def item_export_upsert(spark: SparkSession, tables_dir: str, *, table_dir: str | None = None) -> DataFrame:
    """Merge successive item exports into one current item table."""
    table = VersionedTable(spark, table_dir or new_run_dir(spark, "current_items"), UPSERT_SCHEMA)
    return upsert_exports(spark, _lines(spark, tables_dir), table)


def export_store(spark: SparkSession, database: str, table: str, output_path: str, *,
                 registrations: str = "catalog_fields", source: str = POLICY_SOURCE) -> list[str]:
    """Write the store's current items of young cars as one CSV file; returns the files written.

    ``table`` holds the exported lines and ``registrations`` the field types, both in ``database``.
    """
    schema = registered_schema(spark.table(f"`{database}`.`{registrations}`"), source)
    current = match_catalog(latest_per_key(keyed_items(spark.table(f"`{database}`.`{table}`"))), schema)
    rows = below(select_fields(current, EXPORT_COLUMNS), "age_of_car", AGE_BOUND)
    return write_csv(rows, output_path, single_file=True, order=text_desc("age_of_car", ["policy_id"]))


def store_export(spark: SparkSession, tables_dir: str, *, output_path: str | None = None) -> DataFrame:
    """The whole export from the raw store: merge exported items, type them, write young cars as one CSV file."""
    database = bind_tables(spark, tables_dir, ["policy_items", "catalog_fields"])
    files = export_store(spark, database, "policy_items", output_path or new_run_dir(spark, "store_export"))
    return read_csv(spark, files, EXPORT_SCHEMA)


def export_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each export after the first, classify every key it writes against earlier exports.

    Per (key, file) the file's last line for the key; the earlier state of a key is its item in
    the previous file (in file order) that wrote it.  A key has at most one row per file, so
    the window per key is bounded by the number of exports.
    """
    items = keyed_items(_lines(spark, tables_dir))
    per_file = (items.groupBy(*ITEM_KEY, "export_file")
                .agg(F.max_by(F.struct("line_no", "text"), F.col("line_no")).alias("w"))
                .select(*ITEM_KEY, "export_file", canonical_text(F.col("w.text")).alias("canon")))
    first_file = _lines(spark, tables_dir).agg(F.min("export_file")).first()[0]
    w = Window.partitionBy(*ITEM_KEY).orderBy("export_file")
    prev = per_file.withColumn("prev", F.lag("canon").over(w))
    change = (F.when(F.col("prev").isNull(), F.lit("inserted"))
              .when(F.col("prev") == F.col("canon"), F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    return (prev.filter(F.col("export_file") != F.lit(first_file))
            .select("export_file", *ITEM_KEY, change.alias("change")))


def item_key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy key, its exported versions in file order, with the members that changed at each step.

    A key has at most one row per export file, so the window per key is bounded by the number of exports.
    A member that is null differs from an absent one.
    """
    items = keyed_items(_lines(spark, tables_dir))
    line = F.max_by(F.struct("line_no", "exported_at", "item", "text"), F.col("line_no")).alias("w")
    per_file = (items.groupBy(*ITEM_KEY, "export_file").agg(line).select(*ITEM_KEY, "export_file", "w.*")
                .withColumn("now", canonical_members(F.col("text"))).drop("text"))
    in_order = Window.partitionBy(*ITEM_KEY).orderBy("export_file")
    steps = per_file.withColumns({"step": F.row_number().over(in_order).cast("long"), "before": F.lag("now").over(in_order)})
    now, before = F.col("now"), F.coalesce("before", F.create_map().cast("map<string,string>"))
    differs = F.filter(F.array_union(F.map_keys(now), F.map_keys(before)),
                       lambda k: ~F.try_element_at(now, k).eqNullSafe(F.try_element_at(before, k)))
    steps = steps.withColumn("changed_fields", F.array_sort(differs))
    change = (F.when(F.col("step") == 1, "inserted").when(F.size("changed_fields") == 0, "unchanged").otherwise("updated"))
    return steps.select(*ITEM_KEY, "step", "export_file", "line_no", "exported_at", change.alias("change"), "changed_fields", "item")
