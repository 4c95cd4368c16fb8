"""Forecasts of items with a short history, from how other items went on after a similar start.

Every item once had few weeks of sales.  Each such week of the past is an example: how
old the item was, how often it had sold, how long it had been quiet, and what it sold in
the weeks that followed, relative to its level.  Examples with the same start are summed
up before anything is compared, so the work grows with the sales, not with pairs of items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions.calendar import week_end_of_epoch
from weekcast.operators.features import item_weeks
from weekcast.operators.weekly import MIN_WEEKS

#: Upper ends of the classes of an item's age, share of weeks with sales and weeks since its last sale.
AGE_EDGES = (4, 8, 13, 26, 52)
PACE_EDGES = (0.1, 0.25, 0.5, 0.8)
QUIET_EDGES = (0, 2, 6, 12, 26)
#: Items first sold within this many weeks of the first recorded week may be older than they look.
UNSEEN_WEEKS = 8
#: A start with this many units behind it counts as much as all starts that have been quiet as long.
PRIOR_UNITS = 50.0


def _class_of(value: Column, edges: tuple) -> Column:
    return sum((value > edge).cast("int") for edge in edges)


def early_weeks(weekly: DataFrame, hi: int, weeks: int, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Per item and week with fewer than ``min_weeks`` weeks of sales so far: what was known and what ``followed``.

    ``weekly`` holds the weekly totals (item_id, epoch_week, sales) up to week ``hi``.
    """
    first = weekly.groupBy("item_id").agg(F.min("epoch_week").alias("first"))
    grid = first.select("item_id", "first", F.explode(F.sequence("first", F.lit(hi))).alias("epoch_week"))
    so_far = item_weeks().rowsBetween(-10_000, 0)
    sales = F.col("sales")
    rows = grid.join(weekly.select("item_id", "epoch_week", "sales"), ["item_id", "epoch_week"], "left").fillna(0.0, ["sales"])
    rows = rows.select(
        "item_id", "epoch_week", "first", (F.col("epoch_week") - F.col("first") + 1).alias("age"),
        F.count_if(sales > 0).over(so_far).alias("weeks_sold"), F.avg(sales).over(so_far).alias("mean_sales"),
        F.avg(sales).over(item_weeks().rowsBetween(-7, 0)).alias("_recent"),
        (F.col("epoch_week") - F.max(F.when(sales > 0, F.col("epoch_week"))).over(so_far)).alias("quiet"),
        F.collect_list("sales").over(item_weeks().rowsBetween(1, weeks)).alias("followed"))
    return rows.where(F.col("weeks_sold") < min_weeks).select(
        "item_id", "epoch_week", "first", "age", "weeks_sold", "mean_sales", "followed",
        ((F.col("mean_sales") + F.col("_recent")) / 2).alias("level"),
        _class_of(F.col("age"), AGE_EDGES).alias("age_class"),
        _class_of(F.col("weeks_sold") / F.col("age"), PACE_EDGES).alias("pace_class"),
        _class_of(F.col("quiet"), QUIET_EDGES).alias("quiet_class"))


def growth_after_start(early: DataFrame, lo: int) -> DataFrame:
    """Sales relative to the level, per kind of start and weeks ahead, over all items since week ``lo``."""
    told = early.where(F.col("first") >= lo + UNSEEN_WEEKS).select(
        "age_class", "pace_class", "quiet_class", "level", F.posexplode("followed").alias("at", "sales"))
    kinds = told.groupBy("age_class", "pace_class", "quiet_class", "at").agg(F.sum("sales").alias("sales"), F.sum("level").alias("level"))
    alike = kinds.groupBy("quiet_class", "at").agg((F.sum("sales") / F.sum("level")).alias("usual"))
    return kinds.join(alike, ["quiet_class", "at"]).select(
        "age_class", "pace_class", "quiet_class", "at", "usual",
        ((F.col("sales") + PRIOR_UNITS * F.col("usual")) / (F.col("level") + PRIOR_UNITS)).alias("growth"))


def forecast_short_histories(weekly: DataFrame, lo: int, hi: int, weeks: int = 13, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Forecast the ``weeks`` after ``hi`` for every item with fewer than ``min_weeks`` weeks of sales.

    ``item_id, week_end, epoch_week, weeks_sold, mean_sales, forecast``; ``mean_sales`` is the
    item's own mean since its first sale.  Items are expected to fade as others did, but not
    to grow: the growth after a start comes from a few items that took off.  A start like no other goes on as all starts that have
    been quiet as long, or else at its level.
    """
    early = early_weeks(weekly, hi, weeks, min_weeks).checkpoint()
    growth = growth_after_start(early, lo)
    usual = growth.groupBy("quiet_class", "at").agg(F.first("usual").alias("usual"))
    ahead = early.where(F.col("epoch_week") == hi).drop("epoch_week", "followed").withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    # One row per kind of start and week ahead, however many items there are.
    found = ahead.join(F.broadcast(growth.drop("usual")), ["age_class", "pace_class", "quiet_class", "at"], "left").join(
        F.broadcast(usual), ["quiet_class", "at"], "left")
    found = found.withColumn("epoch_week", (F.lit(hi + 1) + F.col("at")).cast("long"))
    return found.select("item_id", week_end_of_epoch("epoch_week").alias("week_end"), "epoch_week", "weeks_sold", "mean_sales",
                        (F.col("level") * F.least(F.coalesce("growth", "usual", F.lit(1.0)), F.lit(1.0))).alias("forecast"))
