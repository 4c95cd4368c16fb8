"""Ordered fills that stay distributed when one group is very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, group: str, order: list[str], value: str, out: str,
                 partitions: int | None = None) -> DataFrame:
    """``out`` = ``value``, or the latest earlier non-null ``value`` of the same ``group``.

    A distributed prefix scan, so a group is never gathered into one task:

    1. range-partition on ``(group, *order)``: each partition holds a sorted
       run of rows, and a large group is spread over many partitions;
    2. fill inside each (partition, group) run with a window;
    3. summarise each run by its last non-null value (one row per run);
    4. carry the latest summary of earlier partitions into the leading nulls
       of the next run (a window over the run summaries, whose number is
       bounded by the partition count).

    The partitioned rows are checkpointed so both uses see the same
    partitioning.
    """
    spark = df.sparkSession
    from weekcast.session import shared_dir

    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()

    run = Window.partitionBy("_pid", group).orderBy(*order)
    local = ranged.withColumn(
        "_local", F.last(value, ignorenulls=True).over(run.rowsBetween(Window.unboundedPreceding, 0))
    )
    last_in_run = ranged.where(F.col(value).isNotNull()).groupBy("_pid", group).agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_last")
    )
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = ranged.select("_pid", group).distinct().join(last_in_run, ["_pid", group], "left")
    carry = runs.withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier)).select("_pid", group, "_carry")
    filled = local.join(carry, ["_pid", group], "left")
    return filled.withColumn(out, F.coalesce("_local", "_carry")).drop("_pid", "_local", "_carry")
