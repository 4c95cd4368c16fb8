"""Weekly totals, the week calendar, the dense item x week panel and its splits.

Scale notes
-----------
* Weekly totals aggregate with a map-side partial sum, so a hot item is
  reduced to at most one row per week and task before anything is shuffled
  by item.
* The panel grid is generated per item with ``sequence`` over the span, which
  reaches every task as a scalar subquery (one value, computed once) instead
  of a join against a calendar table.
* The grid is joined to the weekly totals on (item_id, epoch_week); every
  item then has the same number of rows, so item-partitioned windows are
  evenly sized whatever the sales skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.calendar import epoch_week_of, week_end_of_epoch

MIN_WEEKS = 25


def weekly_sales(lines: DataFrame) -> DataFrame:
    """``item_id, week_end, epoch_week, sales``: one row per item and Sunday-ending week."""
    return (
        lines.select("item_id", epoch_week_of("sale_date").alias("epoch_week"), "units")
        .groupBy("item_id", "epoch_week")
        .agg(F.sum("units").alias("sales"))
        .select("item_id", week_end_of_epoch("epoch_week").alias("week_end"), "epoch_week", "sales")
    )


def item_weeks(weekly: DataFrame) -> DataFrame:
    """Per item: number of weeks with sales and its first and last epoch week."""
    return weekly.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.min("epoch_week").alias("first_epoch"),
        F.max("epoch_week").alias("last_epoch"),
    )


def qualified_items(weekly: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Items with at least ``min_weeks`` weeks of sales, with their first and last week."""
    return item_weeks(weekly).where(F.col("weeks") >= min_weeks)


def week_span(items: DataFrame) -> DataFrame:
    """One row ``lo, hi``: the first and last epoch week over ``items``."""
    return items.agg(F.min("first_epoch").alias("lo"), F.max("last_epoch").alias("hi"))


def week_calendar(span: DataFrame) -> DataFrame:
    """Every Sunday-ending week from ``lo`` to ``hi``, without gaps."""
    return span.select(F.explode(F.sequence("lo", "hi")).alias("epoch_week")).select(
        week_end_of_epoch("epoch_week").alias("week_end"), "epoch_week"
    )


def dense_panel(weekly: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Qualified items x every week of their span, zero-filled.

    ``item_id, week_end, epoch_week, sales``.  Items with fewer than
    ``min_weeks`` weeks of sales are absent.
    """
    items = qualified_items(weekly, min_weeks).select("item_id", "first_epoch", "last_epoch")
    span = week_span(items)
    grid = attach(items.select("item_id"), span).select(
        "item_id", F.explode(F.sequence("lo", "hi")).alias("epoch_week")
    )
    facts = weekly.select("item_id", "epoch_week", "sales")
    return grid.join(facts, ["item_id", "epoch_week"], "left").select(
        "item_id",
        week_end_of_epoch("epoch_week").alias("week_end"),
        "epoch_week",
        F.coalesce(F.col("sales"), F.lit(0.0)).alias("sales"),
    )


def assert_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Fail when a key repeats; return ``df`` unchanged otherwise.

    Runs one aggregation job over the keys only.
    """
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"key {keys} repeats, e.g. {dup[0].asDict()}")
    return df


def split_bounds(span: DataFrame) -> DataFrame:
    """Split boundaries of a panel span, one row, all bigint.

    ``n = hi - lo + 1``.  Tuning: train ends at ``lo + floor(0.7 n)``,
    validation at ``lo + floor(0.9 n)``, test runs to ``hi``.  Prediction:
    train ends at ``lo + floor(0.8 n)``, test runs to ``hi``.  The 52-weeks-ago
    marker is the test start minus 53, so a 52-week window is available.
    Shares are integer arithmetic, so no float rounding moves a boundary.
    """
    n = F.col("hi") - F.col("lo") + 1
    return span.select(
        F.col("lo").cast("bigint").alias("lo"),
        F.col("hi").cast("bigint").alias("hi"),
        n.cast("bigint").alias("n"),
        (F.col("lo") + F.floor(n * 7 / 10)).cast("bigint").alias("tune_train_end"),
        (F.col("lo") + F.floor(n * 9 / 10)).cast("bigint").alias("tune_val_end"),
        (F.col("lo") + F.floor(n * 8 / 10)).cast("bigint").alias("train_end"),
    ).withColumn("test_start", F.col("train_end") + 1)


def bounds_table(bounds: DataFrame) -> DataFrame:
    """The 14-row settings table ``section, key, value`` of :func:`split_bounds`."""
    tune = [
        ("epoch_train_start", F.col("lo")),
        ("epoch_train_end", F.col("tune_train_end")),
        ("epoch_val_start", F.col("tune_train_end") + 1),
        ("epoch_val_end", F.col("tune_val_end")),
        ("epoch_test_start", F.col("tune_val_end") + 1),
        ("epoch_test_end", F.col("hi")),
        ("epoch_52ago", F.col("tune_val_end") + 1 - 53),
    ]
    predict = [
        ("epoch_train_start", F.col("lo")),
        ("epoch_train_end", F.col("train_end")),
        ("epoch_val_start", F.lit(0)),
        ("epoch_val_end", F.lit(0)),
        ("epoch_test_start", F.col("test_start")),
        ("epoch_test_end", F.col("hi")),
        ("epoch_52ago", F.col("test_start") - 53),
    ]
    rows = [F.struct(F.lit(s).alias("section"), F.lit(k).alias("key"), v.cast("bigint").alias("value"))
            for s, entries in (("TUNE_DATE_RANGES", tune), ("PREDICTION_DATE_RANGES", predict))
            for k, v in entries]
    return bounds.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def with_bounds(panel: DataFrame, bounds: DataFrame) -> DataFrame:
    """Attach the one-row bounds to every panel row."""
    return attach(panel, bounds)


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a one-row frame (bounds, quantile edges, a mode) to each row.

    The row becomes one scalar subquery of a struct.  Spark runs the one-row
    plan once and hands the value to every task as a constant, so no join is
    planned and nothing scales with the rows of ``df``; the plan is analysed
    once, however many columns are read from it.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.select("*", *[packed[c].alias(c) for c in one_row.columns])
