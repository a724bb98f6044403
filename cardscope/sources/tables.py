"""Read the source tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardscope import schemas


class MissingColumnError(ValueError):
    """A required column is absent from a table."""


def source_path(source_dir: str, name: str) -> str:
    """Parquet location of table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, schema: T.StructType, table_name: str) -> None:
    """Fail early, naming the table and columns, when a declared column is missing."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table_name} lacks required column(s): {', '.join(missing)}")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table and conform it to its declared schema.

    Columns are selected by name in declared order and cast to the declared
    type (a no-op when the file already has it); extra columns are ignored,
    so the scan reads only what the declared schema needs.
    """
    schema = schemas.SOURCE_SCHEMAS[name]
    df = spark.read.parquet(source_path(source_dir, name))
    require_columns(df, schema, name)
    return schemas.conform(df, schema)


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All three source tables, keyed by name."""
    return {name: read_source(spark, source_dir, name) for name in schemas.SOURCE_SCHEMAS}
