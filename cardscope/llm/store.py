"""Intermediate tables in the shared checkpoint folder, and joins that broadcast only after a size check."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.session import checkpoint_dir

#: Rows of a few plain columns that may be broadcast; larger sides are joined by shuffle.
BROADCAST_ROWS = 500_000


class Workspace:
    """A fresh folder of one job below the shared checkpoint folder.

    ``keep`` writes a DataFrame there as Parquet and returns it reread, which
    cuts its lineage: a lost executor costs only the tasks that were running.
    The tables stay until the folder's own retention removes them, because the
    job's result may still read them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join, broadcasting ``small`` only when its counted rows stay within ``BROADCAST_ROWS``.

    ``small`` should be a stored table of narrow rows, as it is counted first.
    """
    if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return big.join(small, on, how)
