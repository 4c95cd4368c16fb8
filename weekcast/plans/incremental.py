"""Streaming ingest job: weekly totals kept current as sale lines arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from weekcast.session import new_output_dir, shared_dir
from weekcast.sources.tables import table_path
from weekcast.streaming.weekly_totals import read_totals, start_weekly_totals


def incremental_weekly_sales(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Run the weekly-totals stream over the sale lines of ``data_dir`` and return the
    totals table it keeps (one row per item and week).

    Given the ``table_dir`` of an earlier run, it resumes there and reads only new files."""
    shared_dir(spark)
    out = table_dir or new_output_dir(spark, "incremental_weekly_sales")
    q = start_weekly_totals(spark, table_path(data_dir, "daily_sales"), os.path.join(out, "totals"),
                            os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return read_totals(spark, os.path.join(out, "totals"))
