"""Weekly item totals kept current while sale lines arrive.

Lines may arrive in any order: a file may bring lines loaded weeks ago, and a whole
batch may be delivered again.  Every line counts once.

* **Accepted lines.**  A line is known by its ``row_id``, whatever else a later delivery
  says.  Accepted ids are kept by id range, so a new micro-batch is compared only with
  the ranges of its own ids, however long the history is.
* **Totals.**  Each micro-batch writes the sums of its new lines under its own batch
  number; reading adds them up.  No stored partition is read and overwritten at once.
* **Failures and restarts.**  A replayed batch has the same number and replaces only
  what it wrote itself.  Offsets live in the checkpoint folder, which belongs to the
  table: a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekcast.functions.calendar import epoch_week_of, week_end_of_epoch
from weekcast.functions.choice import normalized_code
from weekcast.sources import fs
from weekcast.sources.tables import DAILY_SALES

#: Accepted lines are stored by ranges of so many ids.
IDS_PER_RANGE = 1_000_000


def sale_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw sale lines from the Parquet files of folder ``source`` (declared schema).

    When ``source`` is a single file, its folder is streamed with a file-name
    filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(DAILY_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_file(spark, source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current totals as ``item_id, week_end, epoch_week, sales``."""
    sums = spark.read.schema("item_id string, epoch_week bigint, sales double").parquet(
        os.path.join(table_dir, "sums", "batch=*"))
    return sums.groupBy("item_id", "epoch_week").agg(F.sum("sales").alias("sales")).select(
        "item_id", week_end_of_epoch(F.col("epoch_week")).alias("week_end"), "epoch_week", "sales")


def add_batch(table_dir: str):
    """``foreachBatch`` function that accepts the new lines of a batch and writes their weekly sums."""
    lines_dir = os.path.join(table_dir, "lines")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Of copies within a batch the first delivery counts.
        line = F.min(F.struct("loaded_at", "sale_date", normalized_code("item_code").alias("item_id"), "units")).alias("line")
        new = (batch.where(F.col("units") >= 1).groupBy("row_id").agg(line)
               .select("row_id", "line.sale_date", "line.item_id", "line.units", F.floor(F.col("row_id") / IDS_PER_RANGE).alias("id_range")))
        earlier = [n for n in fs.list_names(spark, lines_dir) if n.startswith("batch=") and int(n[6:]) < batch_id]
        if earlier:
            ranges = [r[0] for r in batch.select(F.floor(F.col("row_id") / IDS_PER_RANGE)).distinct().collect()]
            accepted = spark.read.schema(new.schema).option("basePath", lines_dir).parquet(*[os.path.join(lines_dir, n) for n in earlier])
            new = new.join(accepted.where(F.col("id_range").isin(ranges)).select("row_id"), "row_id", "left_anti")
        own = os.path.join(lines_dir, f"batch={batch_id}")
        kinds = new.schema
        (new.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("id_range").parquet(own))
        sums = spark.read.schema(kinds).parquet(own).groupBy(
            "item_id", epoch_week_of("sale_date").cast("bigint").alias("epoch_week")).agg(F.sum("units").alias("sales"))
        (sums.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(os.path.join(table_dir, "sums", f"batch={batch_id}")))

    return run


def start_weekly_totals(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``table_dir`` current from the lines under ``source``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps running.  Restarting with the same ``checkpoint_dir``
    resumes without counting a line twice.
    """
    writer = (sale_line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(add_batch(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
