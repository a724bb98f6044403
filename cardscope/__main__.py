"""Command for schedulers: ``python -m cardscope SOURCE OUTPUT [AS_OF] [--only etl|train]``, or this file with spark-submit."""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import SparkSession

from cardscope import config
from cardscope.plans import churn, scheduled


def main(arguments: list[str] | None = None) -> int:
    """Run the parts asked for; 0 only when all of them succeeded."""
    parser = argparse.ArgumentParser(prog="cardscope", description="Process the card tables and train the churn model.")
    parser.add_argument("source", help="folder of the source tables")
    parser.add_argument("output", help="folder for the stored tables and the model, reachable by every executor")
    parser.add_argument("as_of", nargs="?", type=date.fromisoformat, default=config.DEFAULT_AS_OF, help="report date, YYYY-MM-DD")
    parser.add_argument("--only", choices=scheduled.PARTS, help="run one part alone")
    asked = parser.parse_args(arguments)
    parts = [asked.only] if asked.only else scheduled.PARTS
    spark = SparkSession.builder.appName("cardscope").getOrCreate()
    try:
        scheduled.run(spark, asked.source, asked.output, asked.as_of, parts).show(truncate=False)
        if "train" in parts:
            churn.feature_importance(spark, asked.source, asked.output).orderBy("rank").show(10, truncate=False)
    except Exception as error:
        print(f"cardscope: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
