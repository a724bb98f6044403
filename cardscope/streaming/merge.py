"""Stored tables that grow by the partial aggregates of a stream's micro-batches.

Every micro-batch writes its partials as a new segment. One log entry then
publishes the batch's id together with the list of live segments, so a batch
is either fully in the table or not at all. Once ``FAN`` segments of one level
have come together they are merged into one of the next level: a row is
rewritten once per level, not once per micro-batch. Readers merge the live
segments, of which each level has fewer than ``FAN``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardscope import schemas
from cardscope.sources import table_store

# Aggregates partials that share a key into one row with the same columns.
Merge = Callable[[DataFrame], DataFrame]

FAN = 8


def add_batch(root: str, name: str, stream: str, batch_id: int, partials: DataFrame, merge: Merge) -> bool:
    """Add one micro-batch's partial aggregates to table ``name``.

    ``stream`` identifies the stream (its checkpoint folder); a table starts
    anew with the first batch of another stream. Returns False, changing
    nothing, when the table already holds this batch (a replay after a restart).
    """
    spark = partials.sparkSession
    entry = table_store.latest_entry(spark, root, name)
    live = []
    if entry is not None and entry["stream"] == stream:
        if entry["batch_id"] >= batch_id:
            return False
        live = [(s["path"], s["level"]) for s in entry["segments"]]
    level, absorbed = 0, []
    while len(same := [path for path, at in live if at == level]) == FAN - 1:
        absorbed += same
        level += 1
    if absorbed:
        partials = merge(partials.unionByName(spark.read.schema(partials.schema).parquet(*absorbed)))
    version, path = table_store.new_version_path(root, name)
    partials.write.parquet(path)
    live = [(p, at) for p, at in live if p not in absorbed] + [(path, level)]
    rows = spark.read.parquet(path).count()
    table_store.publish(spark, root, name, version, path, rows, batch_id, stream, segments=live)
    return True


def read_merged(spark: SparkSession, root: str, name: str, merge: Merge) -> DataFrame:
    """All batches of table ``name`` merged into one row per key."""
    entry = table_store.latest_entry(spark, root, name)
    if entry is None:
        raise table_store.MissingTableError(f"stored table {name!r} not found under {root}")
    return merge(spark.read.parquet(*[s["path"] for s in entry["segments"]]))


def file_stream(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A landing folder of Parquet files of a source table, read as a stream in arrival order."""
    return (
        spark.readStream.schema(schemas.SOURCE_SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def run_to_end(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query: StreamingQuery = (
        stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
