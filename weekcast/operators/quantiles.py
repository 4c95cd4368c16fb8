"""Exact quantiles of columns with any number of distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import shared_dir


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probs: list[float]) -> DataFrame:
    """One row with, per entry of ``columns``, the array of its quantiles (linear interpolation, nulls ignored).

    The ``percentile`` aggregate gathers all distinct values of a column in one
    task.  Here values are counted, then range-partitioned, so that each task
    holds a run of the sorted values; the ranks before a run are the counts of
    the earlier runs (columns x partitions rows), and only the values at the
    wanted ranks leave their task.
    """
    spark = df.sparkSession
    shared_dir(spark)
    entries = F.array(*[F.struct(F.lit(name).alias("name"), c.cast("double").alias("value")) for name, c in columns.items()])
    counts = df.select(F.explode(entries).alias("e")).select("e.*").where("value IS NOT NULL").groupBy("name", "value").count()
    # Checkpointed, so both uses see the same partitioning.
    runs = (counts.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "name", "value")
            .withColumn("run", F.spark_partition_id()).checkpoint())
    column = Window.partitionBy("name")
    before = runs.groupBy("name", "run").agg(F.sum("count").alias("held")).select(
        "name", "run", F.sum("held").over(column).alias("total"),
        (F.sum("held").over(column.orderBy("run")) - F.col("held")).alias("before"))
    end = F.col("before") + F.sum("count").over(Window.partitionBy("name", "run").orderBy("value"))
    ranked = runs.join(F.broadcast(before), ["name", "run"]).withColumn("end", end)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("end")) & (rank >= F.col("end") - F.col("count")), F.col("value")))

    ranks = [F.lit(p) * (F.col("total") - 1) for p in probs]
    found = ranked.groupBy("name").agg(
        F.max("total").alias("total"), *[value_at(F.floor(r)).alias(f"low_{i}") for i, r in enumerate(ranks)],
        *[value_at(F.ceil(r)).alias(f"high_{i}") for i, r in enumerate(ranks)])
    quantiles = F.array(*[
        F.when(F.col(f"low_{i}") == F.col(f"high_{i}"), F.col(f"low_{i}"))
        .otherwise((F.ceil(r) - r) * F.col(f"low_{i}") + (r - F.floor(r)) * F.col(f"high_{i}")) for i, r in enumerate(ranks)])
    return found.select("name", quantiles.alias("q")).agg(
        *[F.max(F.when(F.col("name") == name, F.col("q"))).alias(name) for name in columns])
