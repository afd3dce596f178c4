"""Declared table schemas: fixed column names, order and types, checked before a write.

``DataFrame.to(schema)`` fills a missing column with NULLs; ``enforce`` refuses instead, so a
written table never silently loses a column or changes a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    pass


def declared(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def enforce(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns in order, failing on a missing, extra or retyped column."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = [f.name for f in schema.fields]
    missing = [n for n in wanted if n not in actual]
    extra = [n for n in actual if n not in wanted]
    retyped = [n for n in wanted if n in actual and actual[n] != schema[n].dataType]
    if missing or extra or retyped:
        raise SchemaMismatch(f"{table}: missing {missing}, extra {extra}, retyped {retyped}")
    return df.select(*wanted)


def describe(schema: T.StructType) -> list[tuple[int, str, str]]:
    """(ordinal, column name, Spark SQL type name) per column."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
