"""Registered table schemas.

The catalog's registrations arrive as a table of fields: ``(table_name, field, data_type,
position, registered_at, status)``.  A schema is small (one row per column), so turning one
table's fields into a ``StructType`` on the driver is cheap and bounded by the column count.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark SQL type names used by registrations, and the Spark types they stand for.
TYPE_NAMES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "variant": T.VariantType(),
}


def spark_type(name: str) -> T.DataType:
    name = name.strip().lower()
    if name in TYPE_NAMES:
        return TYPE_NAMES[name]
    return T._parse_datatype_string(name)


def registered_fields(catalog: DataFrame, table: str) -> DataFrame:
    """The registered fields of one table, one row per field name (copies collapse)."""
    return (catalog.filter(F.col("table_name") == table)
            .dropDuplicates(["table_name", "field"])
            .select("table_name", "field", "data_type", "position", "status"))


def registered_schema(catalog: DataFrame, table: str) -> T.StructType:
    """One table's registered schema, columns in position order."""
    rows = registered_fields(catalog, table).orderBy("position").collect()
    if not rows:
        raise KeyError(f"table {table!r} is not registered")
    return T.StructType([T.StructField(r["field"], spark_type(r["data_type"]), True) for r in rows])


def type_ddl(dt: T.DataType) -> str:
    """The type's text; member names that are not plain words are quoted."""
    if isinstance(dt, T.StructType):
        name = lambda n: n if re.fullmatch(r"\w+", n, re.ASCII) else "`" + n.replace("`", "``") + "`"
        return "struct<" + ",".join(f"{name(f.name)}:{type_ddl(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{type_ddl(dt.elementType)}>"
    return dt.simpleString()


def schema_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {type_ddl(f.dataType)}" for f in schema.fields)


def unique_names(names: list[str], taken: Sequence[str] = ()) -> list[str]:
    """The names with a number after those that repeat an earlier or ``taken`` one, compared without case as tables do."""
    used, out = {t.lower() for t in taken}, []
    for name in names:
        new, k = name, 2
        while new.lower() in used:
            new, k = f"{name}_{k}", k + 1
        used.add(new.lower())
        out.append(new)
    return out


def create_table(spark: SparkSession, database: str, table: str, schema: T.StructType, location: str,
                 properties: dict[str, str] | None = None) -> str:
    """Register an external Parquet table with the given schema at ``location``."""
    name = f"`{database}`.`{table}`"
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    if properties:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES (" + ", ".join(f"'{k}'='{v}'" for k, v in properties.items()) + ")")
    return f"{database}.{table}"


def table_detail(spark: SparkSession, name: str, detail: str) -> str | None:
    """One line of a catalog table's description, such as ``Location`` or ``Type``."""
    rows = spark.sql(f"DESCRIBE FORMATTED {name}").where(F.col("col_name") == detail).collect()
    return rows[-1]["data_type"] if rows else None


FIELDS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])


class FieldRegistry:
    """The catalog's registrations kept as a versioned fields table.

    An update validates every new schema first and then writes one new version holding all
    changes; until that write commits, readers keep the previous registrations.
    """

    def __init__(self, spark: SparkSession, root: str):
        from itemflow.sinks.versioned import VersionedTable
        self.spark = spark
        self.table = VersionedTable(spark, root, FIELDS_SCHEMA)

    def seed(self, fields: DataFrame) -> int:
        return self.table.commit(fields.select(*[f.name for f in FIELDS_SCHEMA.fields]).dropDuplicates(
            ["table_name", "field"]))

    def fields(self) -> DataFrame:
        return self.table.read()

    def update(self, replace: dict[str, T.StructType] | None = None,
               deprecate: list[str] | None = None) -> int:
        replace = replace or {}
        deprecate = deprecate or []
        for name, schema in replace.items():
            validate_schema(name, schema)
        current = self.fields()
        kept = current.filter(~F.col("table_name").isin(list(replace)))
        now = F.current_timestamp()
        rows = [(name, f.name, type_ddl(f.dataType), i + 1)
                for name, schema in replace.items() for i, f in enumerate(schema.fields)]
        if rows:
            new = self.spark.createDataFrame(rows, "table_name string, field string, data_type string, position bigint")
            new = new.select("table_name", "field", "data_type", "position",
                             now.alias("registered_at"), F.lit("active").alias("status"))
            kept = kept.unionByName(new)
        if deprecate:
            kept = kept.withColumn("status", F.when(F.col("table_name").isin(deprecate), F.lit("deprecated"))
                                   .otherwise(F.col("status")))
        return self.table.commit(kept)


def validate_schema(name: str, schema: T.StructType) -> None:
    """A schema must be non-empty, have unique names (exact text) and parseable types."""
    if not schema.fields:
        raise ValueError(f"schema for {name!r} is empty")
    names = [f.name for f in schema.fields]
    if len(set(names)) != len(names):
        raise ValueError(f"schema for {name!r} repeats a field name")
    for f in schema.fields:
        if not isinstance(f.dataType, T.VariantType):
            T._parse_datatype_string(type_ddl(f.dataType))
