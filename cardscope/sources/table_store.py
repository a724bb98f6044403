"""Versioned tables: each write is a new folder, published by one log entry.

A writer puts the data in a fresh version folder and only then appends a
one-row entry to the table's ``_log`` dataset. Readers open the newest
logged version, so they never see a half-written table, and a job stopped
part-way leaves only an unpublished folder behind; running it again
publishes a complete new version.

A table can also be kept by day: its log entry then names one folder per
day, so a new version replaces the days that changed and shares the folders
of all others with the version before.
"""

from __future__ import annotations

import time
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One day of a table kept by day: its folder and number of rows.
DAYS = T.ArrayType(T.StructType([T.StructField("day", T.DateType()), T.StructField("path", T.StringType()), T.StructField("row_count", T.LongType())]))

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        # Set by streaming merges: the micro-batch and the stream checkpoint that produced the version.
        T.StructField("batch_id", T.LongType()),
        T.StructField("stream", T.StringType()),
        # Report date that the table was computed for, where it has one.
        T.StructField("as_of", T.DateType()),
        # Folders that make up the table together, where it has more than one.
        T.StructField("segments", T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("level", T.IntegerType())]))),
        # Folder of each day, for a table kept by day.
        T.StructField("days", DAYS),
    ]
)


class OtherDateError(ValueError):
    """A stored table was computed for another report date."""


class MissingTableError(FileNotFoundError):
    """A stored table has no published version."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _log_path(root: str, name: str) -> str:
    return f"{table_path(root, name)}/_log"


def latest_entry(spark: SparkSession, root: str, name: str):
    """Newest published log entry of a table, or None when there is none."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(_log_path(root, name))
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
    except Exception as exc:  # a missing folder raises an AnalysisException
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return rows[0] if rows else None


def new_version_path(root: str, name: str) -> tuple[int, str]:
    """A fresh, unpublished version folder for table ``name``."""
    version = time.time_ns()
    return version, f"{table_path(root, name)}/v{version}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, name: str, version: int, path: str, row_count: int,
            batch_id: int | None = None, stream: str | None = None, as_of: date | None = None,
            segments: list[tuple[str, int]] | None = None, days: list[tuple[date, str, int]] | None = None) -> None:
    """Make a fully written version folder the current one by appending its log entry."""
    entry = spark.createDataFrame([(version, path, int(row_count), batch_id, stream, as_of, segments, days)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").json(_log_path(root, name))


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest published version, or None."""
    entry = latest_entry(spark, root, name)
    return None if entry is None else entry["path"]


def read_days(spark: SparkSession, days: list[tuple[date, str, int]], schema: T.StructType) -> DataFrame:
    """Rows of the given days; no days give no rows."""
    if not days:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[path for _, path, _ in days])


def _write_by_day(df: DataFrame, column: str, path: str) -> list[tuple[date, str, int]]:
    """Write one folder per day; a day of any size is split over as many tasks as it needs."""
    df.withColumn("_day", F.col(column)).hint("rebalance", "_day").write.partitionBy("_day").parquet(path)
    schema = T.StructType([T.StructField("_day", T.DateType())])
    # One row per day of the calendar comes to the driver.
    counts = df.sparkSession.read.schema(schema).parquet(path).groupBy("_day").count().collect()
    return [(x["_day"], f"{path}/_day={x['_day']}", x["count"]) for x in counts]


def add_to_days(new: DataFrame, root: str, name: str, days: list[tuple[date, str, int]], column: str) -> tuple[list[tuple[date, str, int]], list[tuple[date, str, int]]]:
    """Add rows to a table kept by day; returns all its days and the added rows' own days, unpublished.

    Only days that get new rows are written: a new day as it is, an existing one
    again with its earlier rows. ``column`` is the date that never is NULL.
    """
    spark, (_, path) = new.sparkSession, new_version_path(root, name)
    added = _write_by_day(new, column, f"{path}/added")
    before, fresh = {x[0]: x for x in days}, {x[0]: x for x in added}
    both = sorted(before.keys() & fresh.keys())
    merged = []
    if both:
        merged = _write_by_day(read_days(spark, [x[day] for day in both for x in (before, fresh)], new.schema), column, f"{path}/merged")
    return sorted((before | fresh | {x[0]: x for x in merged}).values()), added


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: list[str] | None = None,
    row_count: int | None = None,
    as_of: date | None = None,
) -> int:
    """Write ``df`` as a new version of table ``name`` and publish it.

    Returns the number of rows written. The count is taken from the written
    files, not by recomputing ``df``.
    """
    spark = df.sparkSession
    version, path = new_version_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if row_count is None:
        row_count = spark.read.parquet(path).count()
    publish(spark, root, name, version, path, row_count, as_of=as_of)
    return int(row_count)


def read_table(spark: SparkSession, root: str, name: str, as_of: date | None = None) -> DataFrame:
    """Newest published version of table ``name``; raises naming it when absent or, with ``as_of``, of another date."""
    entry = latest_entry(spark, root, name)
    if entry is None:
        raise MissingTableError(f"stored table {name!r} not found under {root}")
    if as_of is not None and entry["as_of"] != as_of:
        raise OtherDateError(f"stored table {name!r} under {root} is for {entry['as_of']}, not {as_of}")
    if entry["days"]:
        return spark.read.parquet(*[x["path"] for x in entry["days"]])
    return spark.read.parquet(entry["path"])


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return latest_entry(spark, root, name) is not None
