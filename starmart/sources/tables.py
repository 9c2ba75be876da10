"""Typed reads of Parquet tables.

A table is read with the schema written in its files, checked against the
declared layout, and projected onto the declared columns in order, so a
column whose type drifted fails the job before any row is processed.
Only the Parquet footers are consulted for the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and select the declared columns in order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: column {field.name} is missing")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(*schema.fieldNames())


def read_table(spark: SparkSession, path: str, schema: T.StructType, table: str | None = None) -> DataFrame:
    """Read the Parquet table at ``path`` with the declared column types."""
    return conform(spark.read.parquet(path), schema, table or path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight source tables of the four order systems, typed."""
    return {
        name: read_table(spark, table_path(folder, name), schema, name)
        for name, schema in schemas.SOURCES.items()
    }


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three dimensions and the fact table stored in ``folder``, typed."""
    return {
        name: read_table(spark, table_path(folder, name), schema, name)
        for name, schema in schemas.WAREHOUSE.items()
    }
