"""Preprocessing jobs: clean lines, weekly totals, the dense panel and its splits,
plus the quality and summary tables a data team checks before modelling."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.calendar import week_end_of_epoch
from weekcast.operators import ingest
from weekcast.operators.weekly import (
    assert_unique,
    attach,
    bounds_table,
    item_weeks,
    qualified_items,
    week_calendar as calendar_of_span,
)
from weekcast.plans import common
from weekcast.plans.common import SQL_PANEL_CTE, SQL_WEEKLY_CTE
from weekcast.session import new_output_dir
from weekcast.sources import sinks, tables


def ingest_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw sale lines with the declared schema, keep one row per ``row_id``,
    normalise item codes, and split sellable lines from quarantined ones.

    Both outputs are written under the shared folder; the cleaned table is
    returned as a scan of what was written.
    """
    raw = tables.daily_sales(spark, data_dir)
    out = new_output_dir(spark, "ingest_daily_sales")
    sinks.write_parquet(ingest.quarantined_lines(raw), os.path.join(out, "quarantine"))
    return sinks.write_parquet(ingest.sellable_lines(raw), os.path.join(out, "lines"))


INGEST_DAILY_SALES_SQL = r"""
SELECT DISTINCT row_id, sale_date, upper(regexp_replace(item_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS item_id,
       units, loaded_at
FROM daily_sales WHERE units >= 1
"""


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item and Sunday-ending week with the summed units."""
    return common.weekly(spark, data_dir)


WEEKLY_SALES_SQL = f"""WITH {SQL_WEEKLY_CTE}
SELECT item_id, DATE '1970-01-04' + CAST(7 * epoch_week AS INTEGER) AS week_end, epoch_week, sales FROM w
"""


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified items x every week of the span, zero-filled; fails on a repeated key
    and writes the panel table."""
    panel = common.panel(spark, data_dir)
    out = new_output_dir(spark, "dense_panel")
    written = sinks.write_parquet(panel, out)
    return assert_unique(written, ["item_id", "week_end"])


DENSE_PANEL_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, week_end, epoch_week, sales FROM panel
"""


def min_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least 25 weeks of sales, their week count and first/last week."""
    return qualified_items(common.weekly(spark, data_dir)).select(
        "item_id",
        F.col("weeks").cast("bigint").alias("weeks"),
        week_end_of_epoch("first_epoch").alias("first_week"),
        week_end_of_epoch("last_epoch").alias("last_week"),
    )


MIN_WEEKS_SQL = f"""WITH {SQL_WEEKLY_CTE}
SELECT item_id, count(*) AS weeks,
       DATE '1970-01-04' + CAST(7 * min(epoch_week) AS INTEGER) AS first_week,
       DATE '1970-01-04' + CAST(7 * max(epoch_week) AS INTEGER) AS last_week
FROM w GROUP BY item_id HAVING count(*) >= 25
"""


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Sunday from the first to the last week of the weekly totals."""
    span = common.weekly(spark, data_dir).agg(F.min("epoch_week").alias("lo"), F.max("epoch_week").alias("hi"))
    return calendar_of_span(span)


WEEK_CALENDAR_SQL = f"""WITH {SQL_WEEKLY_CTE}
SELECT DATE '1970-01-04' + CAST(7 * g.e AS INTEGER) AS week_end, g.e AS epoch_week
FROM (SELECT min(epoch_week) lo, max(epoch_week) hi FROM w) s, LATERAL generate_series(s.lo, s.hi) AS g(e)
"""


def split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuning and prediction week boundaries as a 14-row settings table (written)."""
    settings = bounds_table(common.bounds_of(common.panel(spark, data_dir)))
    return sinks.write_parquet(settings.coalesce(1), new_output_dir(spark, "split_bounds"))


SPLIT_BOUNDS_SQL = f"""WITH {SQL_PANEL_CTE},
t AS (SELECT lo, hi, n, lo + (7 * n) // 10 AS tr, lo + (9 * n) // 10 AS va, train_end FROM b)
SELECT 'TUNE_DATE_RANGES' AS section, k AS key, CAST(v AS BIGINT) AS value FROM t,
  (VALUES ('epoch_train_start'), ('epoch_train_end'), ('epoch_val_start'), ('epoch_val_end'),
          ('epoch_test_start'), ('epoch_test_end'), ('epoch_52ago')) AS keys(k),
  LATERAL (SELECT CASE k WHEN 'epoch_train_start' THEN lo WHEN 'epoch_train_end' THEN tr
                         WHEN 'epoch_val_start' THEN tr + 1 WHEN 'epoch_val_end' THEN va
                         WHEN 'epoch_test_start' THEN va + 1 WHEN 'epoch_test_end' THEN hi
                         ELSE va + 1 - 53 END AS v)
UNION ALL
SELECT 'PREDICTION_DATE_RANGES', k, CAST(v AS BIGINT) FROM t,
  (VALUES ('epoch_train_start'), ('epoch_train_end'), ('epoch_val_start'), ('epoch_val_end'),
          ('epoch_test_start'), ('epoch_test_end'), ('epoch_52ago')) AS keys(k),
  LATERAL (SELECT CASE k WHEN 'epoch_train_start' THEN lo WHEN 'epoch_train_end' THEN train_end
                         WHEN 'epoch_val_start' THEN 0 WHEN 'epoch_val_end' THEN 0
                         WHEN 'epoch_test_start' THEN train_end + 1 WHEN 'epoch_test_end' THEN hi
                         ELSE train_end + 1 - 53 END AS v)
"""


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: panel items, first/last week and epoch, number of weeks, rows,
    and the number of items in the weekly totals before the 25-week rule."""
    weekly = common.weekly(spark, data_dir)
    panel = common.panel(spark, data_dir, weekly)
    p = panel.agg(
        F.count_distinct("item_id").alias("items"),
        F.min("week_end").alias("first_week"),
        F.max("week_end").alias("last_week"),
        F.min("epoch_week").alias("first_epoch"),
        F.max("epoch_week").alias("last_epoch"),
        F.count(F.lit(1)).alias("rows"),
    )
    raw = weekly.agg(F.count_distinct("item_id").alias("raw_items"))
    return attach(p, raw).select(
        F.col("items").cast("bigint"), "first_week", "last_week", "first_epoch", "last_epoch",
        (F.col("last_epoch") - F.col("first_epoch") + 1).alias("weeks"),
        F.col("rows").cast("bigint"), F.col("raw_items").cast("bigint"),
    )


PANEL_SUMMARY_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT count(DISTINCT item_id) AS items, min(week_end) AS first_week, max(week_end) AS last_week,
       min(epoch_week) AS first_epoch, max(epoch_week) AS last_epoch,
       max(epoch_week) - min(epoch_week) + 1 AS weeks, count(*) AS rows,
       (SELECT count(DISTINCT item_id) FROM w) AS raw_items
FROM panel
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item, sale date) pairs delivered on two or more distinct sale lines."""
    lines = ingest.distinct_lines(tables.daily_sales(spark, data_dir))
    return (
        lines.groupBy("item_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("item_id", "sale_date", F.col("copies").cast("bigint"))
    )


DUPLICATE_ROWS_SQL = r"""
WITH l AS (SELECT DISTINCT row_id, sale_date, upper(regexp_replace(item_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS item_id
           FROM daily_sales)
SELECT item_id, sale_date, count(DISTINCT row_id) AS copies FROM l GROUP BY 1, 2 HAVING count(DISTINCT row_id) >= 2
"""


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items of the weekly totals with their number of weeks and first/last year."""
    return item_weeks(common.weekly(spark, data_dir)).select(
        "item_id",
        F.col("weeks").cast("bigint").alias("n_weeks"),
        F.year(week_end_of_epoch("first_epoch")).alias("first_year"),
        F.year(week_end_of_epoch("last_epoch")).alias("last_year"),
    )


DISTINCT_ITEMS_SQL = f"""WITH {SQL_WEEKLY_CTE}
SELECT item_id, count(*) AS n_weeks,
       CAST(year(DATE '1970-01-04' + CAST(7 * min(epoch_week) AS INTEGER)) AS INTEGER) AS first_year,
       CAST(year(DATE '1970-01-04' + CAST(7 * max(epoch_week) AS INTEGER)) AS INTEGER) AS last_year
FROM w GROUP BY item_id
"""


def test_only_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that sell only after the end of training (bounds of the weekly totals)."""
    weekly = common.weekly(spark, data_dir)
    b = common.bounds_of(weekly).select("train_end")
    per_item = attach(weekly, b).groupBy("item_id").agg(
        F.min("epoch_week").alias("first_epoch"),
        F.count_if(F.col("epoch_week") <= F.col("train_end")).alias("in_train"),
    )
    return per_item.where(F.col("in_train") == 0).select(
        "item_id", week_end_of_epoch("first_epoch").alias("first_week")
    )


TEST_ONLY_ITEMS_SQL = f"""WITH {SQL_WEEKLY_CTE},
bw AS (SELECT min(epoch_week) + (8 * (max(epoch_week) - min(epoch_week) + 1)) // 10 AS train_end FROM w)
SELECT item_id, DATE '1970-01-04' + CAST(7 * min(epoch_week) AS INTEGER) AS first_week
FROM w, bw GROUP BY item_id, bw.train_end HAVING count(*) FILTER (WHERE epoch_week <= bw.train_end) = 0
"""


def _zero_counts_of(panel: DataFrame) -> DataFrame:
    b = common.bounds_of(panel).select("train_end")
    zero = F.col("sales") == 0
    pre = F.col("epoch_week") <= F.col("train_end")
    return attach(panel, b).groupBy("item_id").agg(
        F.count_if(zero & pre).cast("bigint").alias("zero_pre"),
        F.count_if(zero & ~pre).cast("bigint").alias("zero_post"),
    )


def zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel item, the number of zero-sales weeks up to and after the end of training."""
    return _zero_counts_of(common.panel(spark, data_dir))


ZERO_COUNTS_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, count(*) FILTER (WHERE sales = 0 AND epoch_week <= train_end) AS zero_pre,
       count(*) FILTER (WHERE sales = 0 AND epoch_week > train_end) AS zero_post
FROM panel, b GROUP BY item_id
"""


def drop_sparse(spark: SparkSession, data_dir: str, min_post: int = 10, min_pre: int = 20) -> DataFrame:
    """Optional panel filter: drop items with fewer than ``min_post`` zero weeks after
    training or fewer than ``min_pre`` before (the zero-week rule)."""
    panel = common.panel(spark, data_dir)
    counts = _zero_counts_of(panel)
    sparse = counts.where((F.col("zero_post") < min_post) | (F.col("zero_pre") < min_pre)).select("item_id")
    return panel.join(sparse, "item_id", "left_anti").select("item_id", "week_end", "epoch_week", "sales")


DROP_SPARSE_SQL = f"""WITH {SQL_PANEL_CTE},
z AS (
    SELECT item_id, count(*) FILTER (WHERE sales = 0 AND epoch_week <= train_end) AS zero_pre,
           count(*) FILTER (WHERE sales = 0 AND epoch_week > train_end) AS zero_post
    FROM panel, b GROUP BY item_id
)
SELECT item_id, week_end, epoch_week, sales FROM panel
WHERE item_id NOT IN (SELECT item_id FROM z WHERE zero_post < 10 OR zero_pre < 20)
"""


def predict_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows from 53 weeks before the first prediction week, written sorted by
    (epoch_week, item_id)."""
    panel = common.panel(spark, data_dir)
    b = common.bounds_of(panel).select("test_start")
    rows = (
        attach(panel, b)
        .where(F.col("epoch_week") >= F.col("test_start") - 53)
        .select("item_id", "week_end", "epoch_week", "sales")
        .orderBy("epoch_week", "item_id")
    )
    return sinks.write_parquet(rows, new_output_dir(spark, "predict_slice")).orderBy("epoch_week", "item_id")


PREDICT_SLICE_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, week_end, epoch_week, sales FROM panel, b WHERE epoch_week >= train_end + 1 - 53
ORDER BY epoch_week, item_id
"""


def mask_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hide actual sales from the first prediction week on.

    ``copy_sales`` keeps the actual value, ``predict_avg_sales`` is the running
    series the forecaster extends (actual before the test start, null after),
    and ``lag_1`` is only known while the previous week is before the test start.
    """
    from weekcast.operators.features import value_weeks_ago

    panel = common.panel(spark, data_dir)
    b = common.bounds_of(panel).select("test_start")
    before = F.col("epoch_week") < F.col("test_start")
    seeded = attach(panel, b).withColumn(
        "predict_avg_sales", F.when(before, F.col("sales"))
    )
    return seeded.select(
        "item_id", "week_end", "epoch_week",
        F.col("sales").alias("copy_sales"),
        "predict_avg_sales",
        value_weeks_ago("predict_avg_sales", 1).alias("lag_1"),
    )


MASK_FUTURE_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT p.item_id, p.week_end, p.epoch_week, p.sales AS copy_sales,
       CASE WHEN p.epoch_week < b.train_end + 1 THEN p.sales END AS predict_avg_sales,
       CASE WHEN p.epoch_week - 1 < b.train_end + 1 THEN q.sales END AS lag_1
FROM panel p CROSS JOIN b LEFT JOIN panel q ON q.item_id = p.item_id AND q.epoch_week = p.epoch_week - 1
"""


def partition_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for training weeks, 2 up to the last panel week, 3 beyond (prediction split)."""
    panel = common.panel(spark, data_dir)
    b = common.bounds_of(panel).select("train_end", "hi")
    e = F.col("epoch_week")
    label = F.when(e <= F.col("train_end"), 1).when(e <= F.col("hi"), 2).otherwise(3).cast("int")
    return attach(panel, b).select("item_id", "week_end", "epoch_week", label.alias("partition"))


PARTITION_LABEL_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, week_end, epoch_week,
       CAST(CASE WHEN epoch_week <= train_end THEN 1 WHEN epoch_week <= hi THEN 2 ELSE 3 END AS INTEGER) AS partition
FROM panel, b
"""


def top_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the largest total weekly sales (ties by item_id), ranked.

    A top-k report: ``orderBy().limit()`` plans as a per-partition top-k
    followed by a merge of ``k`` rows per partition.
    """
    totals = common.weekly(spark, data_dir).groupBy("item_id").agg(F.sum("sales").alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("item_id")).limit(k)
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("item_id"))))


TOP_ITEMS_SQL = f"""WITH {SQL_WEEKLY_CTE},
t AS (SELECT item_id, sum(sales) AS total FROM w GROUP BY item_id)
SELECT item_id, total, CAST(row_number() OVER (ORDER BY total DESC, item_id) AS INTEGER) AS rank
FROM t ORDER BY total DESC, item_id LIMIT 10
"""


def sample_items(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` distinct panel items.

    Items are ordered by a seeded hash of their id, so reruns and any
    partitioning pick the same set; the limit is the sampling itself.
    """
    items = common.panel(spark, data_dir).select("item_id").distinct()
    return items.orderBy(F.xxhash64(F.lit(seed), "item_id"), "item_id").limit(n)


def describe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of panel sales."""
    q = F.percentile("sales", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return common.panel(spark, data_dir).agg(
        F.count("sales").cast("bigint").alias("count"), F.avg("sales").alias("mean"),
        F.stddev_samp("sales").alias("std"), F.min("sales").alias("min"), q.alias("_q"),
        F.max("sales").alias("max"),
    ).select("count", "mean", "std", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
             F.col("_q")[2].alias("p75"), "max")


DESCRIBE_SALES_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT count(sales) AS count, avg(sales) AS mean, stddev_samp(sales) AS std, min(sales) AS min,
       quantile_cont(sales, 0.25) AS p25, quantile_cont(sales, 0.5) AS p50, quantile_cont(sales, 0.75) AS p75,
       max(sales) AS max
FROM panel
"""


def week_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median panel sales per (calendar year, ISO week), per ISO week, and overall.

    One grouping-sets aggregation computes all three levels in a single pass.
    """
    panel = common.panel(spark, data_dir).select(
        F.year("week_end").alias("year"), F.weekofyear("week_end").alias("woy"), "sales"
    )
    agg = panel.groupingSets(
        [["year", "woy"], ["woy"], []], "year", "woy"
    ).agg(F.percentile("sales", F.lit(0.5)).alias("median_sales"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "year_week").when(F.col("_g") == 2, "week").otherwise("all")
    return agg.select(level.alias("level"), F.col("year").cast("int"), F.col("woy").cast("int"), "median_sales")


WEEK_MEDIAN_SQL = f"""WITH {SQL_PANEL_CTE},
k AS (SELECT CAST(year(week_end) AS INTEGER) AS year, CAST(weekofyear(week_end) AS INTEGER) AS woy, sales FROM panel)
SELECT 'year_week' AS level, year, woy, quantile_cont(sales, 0.5) AS median_sales FROM k GROUP BY year, woy
UNION ALL
SELECT 'week', NULL, woy, quantile_cont(sales, 0.5) FROM k GROUP BY woy
UNION ALL
SELECT 'all', NULL, NULL, quantile_cont(sales, 0.5) FROM k
"""


def calendar_bump(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """What-if: multiply sellable lines dated 11-25 December by ``factor``."""
    lines = common.lines(spark, data_dir)
    d = F.col("sale_date")
    in_window = (F.month(d) == 12) & F.dayofmonth(d).between(11, 25)
    return lines.select(
        "row_id", F.when(in_window, F.col("units") * F.lit(factor)).otherwise(F.col("units")).alias("units_adj")
    )


CALENDAR_BUMP_SQL = r"""
SELECT DISTINCT row_id,
       CASE WHEN month(sale_date) = 12 AND day(sale_date) BETWEEN 11 AND 25 THEN units * 2.0 ELSE units END AS units_adj
FROM daily_sales WHERE units >= 1
"""


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines set aside by the ingest (null, zero, negative or fractional units),
    once per line, with the reason."""
    return ingest.quarantined_lines(tables.daily_sales(spark, data_dir))


QUARANTINED_LINES_SQL = r"""
SELECT DISTINCT row_id, sale_date, upper(regexp_replace(item_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS item_id, units, loaded_at,
       CASE WHEN units IS NULL THEN 'null_units' WHEN units = 0 THEN 'zero_units' WHEN units < 0 THEN 'negative_units'
            ELSE 'fractional_units' END AS reason
FROM daily_sales WHERE units IS NULL OR units < 1
"""


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals written as CSV with a header and read back with their schema
    (the exchange format of downstream tools)."""
    weekly = common.weekly(spark, data_dir)
    return sinks.write_csv(weekly, new_output_dir(spark, "weekly_sales_csv"))


CSV_ROUNDTRIP_SQL = WEEKLY_SALES_SQL


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense panel written as a typed Parquet snapshot and read back: the hand-over
    between the preprocessing and the model jobs, with every column type kept."""
    return sinks.write_parquet(common.panel(spark, data_dir), new_output_dir(spark, "panel_snapshot"))


PARQUET_ROUNDTRIP_SQL = DENSE_PANEL_SQL
