"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dqremind import schemas


class SchemaMismatch(ValueError):
    """Raised when stored files do not have the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fails unless every declared column is present with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, strict: bool = False
) -> DataFrame:
    """Reads parquet at ``path`` with ``schema``.

    With ``strict`` the files' own schema is checked first (a footer read,
    no data), so a missing column or another type stops the job instead of
    reading as null.
    """
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str, strict: bool = False) -> DataFrame:
    return read_declared(spark, table_path(base_dir, name), schemas.INPUT_TABLES[name], strict)


@dataclass(frozen=True)
class TrackerTables:
    """The eight input tables of a reminder run."""

    projects: DataFrame
    user_accounts: DataFrame
    project_members: DataFrame
    group_members: DataFrame
    statuses: DataFrame
    resolutions: DataFrame
    project_settings: DataFrame
    send_log: DataFrame

    def replace(self, **changes: DataFrame) -> "TrackerTables":
        values = {name: getattr(self, name) for name in schemas.INPUT_TABLES}
        values.update(changes)
        return TrackerTables(**values)


def load_tables(spark: SparkSession, base_dir: str) -> TrackerTables:
    """Lazily reads all eight tables under ``base_dir``."""
    return TrackerTables(**{name: read_table(spark, base_dir, name) for name in schemas.INPUT_TABLES})


def tables_from_frames(**frames: DataFrame) -> TrackerTables:
    return TrackerTables(**frames)
