"""Shared building blocks of the jobs: sale lines, weekly totals, panel, bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.ingest import sellable_lines
from weekcast.operators.weekly import dense_panel, split_bounds, weekly_sales
from weekcast.session import shared_dir
from weekcast.sources import tables


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellable lines, once each: row_id, sale_date, item_id, units."""
    return sellable_lines(tables.daily_sales(spark, data_dir), loaded_at=False)


def weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals, checkpointed to the shared folder.

    Every job reads the totals several times (item qualification, span,
    panel facts, bounds).  Those reads prune different columns, so Spark could
    not reuse one shuffle for them and would scan and de-duplicate the raw
    lines once per read.  Materialising the totals (a small fraction of the
    lines) makes that one pass, and the checkpoint survives lost executors.
    """
    shared_dir(spark)
    return weekly_sales(lines(spark, data_dir)).checkpoint()


def panel(spark: SparkSession, data_dir: str, weekly_totals: DataFrame | None = None) -> DataFrame:
    return dense_panel(weekly_totals if weekly_totals is not None else weekly(spark, data_dir))


def bounds_of(df: DataFrame) -> DataFrame:
    """One-row split bounds of the epoch span of ``df``."""
    return split_bounds(df.agg(F.min("epoch_week").alias("lo"), F.max("epoch_week").alias("hi")))


# DuckDB statements shared by the SQL statements of the jobs.  ``w`` is the
# weekly totals, ``panel`` the dense panel and ``b`` its one-row bounds.
SQL_WEEKLY_CTE = r"""
lines AS (
    SELECT DISTINCT row_id, sale_date,
           upper(regexp_replace(item_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS item_id, units
    FROM daily_sales WHERE units >= 1
),
w AS (
    SELECT item_id,
           CAST(floor((date_diff('day', DATE '1970-01-04', sale_date) + 6) / 7) AS BIGINT) AS epoch_week,
           sum(units) AS sales
    FROM lines GROUP BY 1, 2
)"""

SQL_PANEL_CTE = SQL_WEEKLY_CTE + r""",
q AS (
    SELECT item_id, count(*) AS weeks, min(epoch_week) AS first_epoch, max(epoch_week) AS last_epoch
    FROM w GROUP BY item_id HAVING count(*) >= 25
),
span AS (SELECT min(first_epoch) AS lo, max(last_epoch) AS hi FROM q),
panel AS (
    SELECT q.item_id, g.epoch_week,
           DATE '1970-01-04' + CAST(7 * g.epoch_week AS INTEGER) AS week_end,
           coalesce(w.sales, 0.0) AS sales
    FROM q CROSS JOIN span CROSS JOIN LATERAL generate_series(span.lo, span.hi) AS g(epoch_week)
    LEFT JOIN w ON w.item_id = q.item_id AND w.epoch_week = g.epoch_week
),
b AS (
    SELECT lo, hi, hi - lo + 1 AS n, lo + (8 * (hi - lo + 1)) // 10 AS train_end FROM span
)"""
