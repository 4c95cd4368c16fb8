"""Time-series features of the dense panel.

Every per-item feature is a window over ``partitionBy(item_id)
.orderBy(epoch_week)``.  Features that share that specification are planned
by Catalyst as one shuffle, one sort and one Window operator, so adding a
feature adds no shuffle.  Frames never cross items: a trailing window at an
item's first weeks only sees that item's earlier weeks.

Per-item groups hold one row per panel week (the span is fixed), so every
window task is small and evenly sized regardless of how sales are skewed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.calendar import calendar_columns, holiday_flag, seasonal_phase, week_start_of_epoch
from weekcast.functions.choice import safe_ratio
from weekcast.operators.quantiles import exact_quantiles
from weekcast.operators.weekly import attach

LAGS = (1, 4, 13, 52)
PERIODS = (4, 13, 52)



def item_window():
    """All rows of the item."""
    return Window.partitionBy("item_id")


def item_weeks():
    """The item's rows in week order."""
    return Window.partitionBy("item_id").orderBy("epoch_week")



def value_weeks_ago(source: str, n: int) -> Column:
    """The item's ``source`` exactly ``n`` weeks earlier (by epoch value, not row)."""
    return F.max(source).over(item_weeks().rangeBetween(-n, -n))


def add_lags(df: DataFrame, lags: Iterable[int] = LAGS, source: str = "sales") -> DataFrame:
    """``lag_N``: sales N weeks earlier; null when that week is before the panel."""
    return df.withColumns({f"lag_{n}": value_weeks_ago(source, n) for n in lags})


def add_last_year(df: DataFrame, source: str = "sales") -> DataFrame:
    """``ly``: sales of the same week 52 weeks earlier."""
    return df.withColumn("ly", value_weeks_ago(source, 52))


def _trailing(n: int):
    return item_weeks().rowsBetween(-n, -1)


ROLLING_STATS = {
    "mean": lambda c: F.avg(c),
    "median": lambda c: F.percentile(c, F.lit(0.5)),
    "std": lambda c: F.stddev_samp(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}


def rolling_columns(stats: Iterable[str], periods: Iterable[int] = PERIODS,
                    source: str = "sales") -> dict[str, Column]:
    """Trailing statistics over the up-to-N rows before the current one."""
    return {
        f"roll_{s}_{n}": ROLLING_STATS[s](F.col(source)).over(_trailing(n))
        for s in stats
        for n in periods
    }


def add_rolling(df: DataFrame, stats: Iterable[str] = ("mean", "median", "std"),
                periods: Iterable[int] = PERIODS, source: str = "sales") -> DataFrame:
    """``roll_{stat}_{N}``; null without earlier rows (std: with fewer than two)."""
    return df.withColumns(rolling_columns(stats, periods, source))


def _earlier():
    return item_weeks().rowsBetween(Window.unboundedPreceding, -1)


def expanding_median_code(source: str = "sales") -> Column:
    """Median of all earlier values of the item, truncated to bigint; 0 at the first row."""
    med = F.percentile(F.col(source), F.lit(0.5)).over(_earlier())
    return F.coalesce(med.cast("bigint"), F.lit(0).cast("bigint"))


def expanding_mean(source: str = "sales") -> Column:
    """Mean of all earlier values of the item; null at the first row."""
    return F.avg(source).over(_earlier())


def life_to_date() -> Column:
    """1 for the item's first week, 2 for the next, and so on."""
    return F.row_number().over(item_weeks()).cast("bigint")


def age_in_slice() -> Column:
    """Weeks since the item's first week of the frame it is computed on (0-based)."""
    return (F.col("epoch_week") - F.min("epoch_week").over(item_window())).cast("bigint")


def build_ratio(lag_near: str, lag_far: str) -> Column:
    """``lag_near / (lag_far + 1e-8)`` rounded half-even to 2; 0 when either is null."""
    return F.coalesce(F.bround(safe_ratio(lag_near, lag_far), 2), F.lit(0.0))


def add_build_ratios(df: DataFrame, periods: Iterable[int] = PERIODS) -> DataFrame:
    """``build_N = lag_1 / lag_N`` for each period (needs the lag columns)."""
    return df.withColumns({f"build_{n}": build_ratio("lag_1", f"lag_{n}") for n in periods})


def iqr_bounds(source: str = "sales", multiplier: float = 1.5, window=None) -> dict[str, Column]:
    """Item quartiles (linear interpolation) and upper threshold ``q3 + m*(q3 - q1)``."""
    q = F.percentile(F.col(source), F.array(F.lit(0.25), F.lit(0.75))).over(window if window is not None else item_window())
    q1, q3 = q.getItem(0), q.getItem(1)
    return {"q1": q1, "q3": q3, "upper_threshold": q3 + F.lit(multiplier) * (q3 - q1)}


def add_outlier_flag(df: DataFrame, source: str = "sales", multiplier: float = 1.5) -> DataFrame:
    """``is_high_outlier``: sales strictly above the item's IQR upper threshold.

    The quartiles are a window over the item, reusing the panel's item
    partitioning instead of an aggregate plus a join back.
    """
    threshold = iqr_bounds(source, multiplier)["upper_threshold"]
    return df.withColumn("is_high_outlier", F.col(source) > threshold)


def add_calendar(df: DataFrame, day: str = "week_end") -> DataFrame:
    cols = calendar_columns(day)
    cols["week_start"] = week_start_of_epoch("epoch_week")
    return df.withColumns(cols)


def add_seasonal_phase(df: DataFrame) -> DataFrame:
    return df.withColumns(seasonal_phase("epoch_week"))


def add_holiday_flag(df: DataFrame, day: str = "week_end") -> DataFrame:
    return df.withColumn("holiday_flag", holiday_flag(day))


def week_medians(panel: DataFrame) -> DataFrame:
    """Median sales over all items per (calendar year, ISO week) of ``week_end``.

    The exact median is Spark's ``percentile`` aggregate, whose partial state
    is a value -> count map merged map-side, so a group ships its distinct
    values rather than all of its rows.
    """
    return panel.groupBy(F.year("week_end").alias("year"), F.weekofyear("week_end").alias("woy")).agg(
        F.percentile("sales", F.lit(0.5)).alias("m")
    )


def promo_spike_weeks(panel: DataFrame, threshold: float = 1.5, lookback: int = 3) -> DataFrame:
    """(year, woy) keys whose median spikes against the same week of earlier years.

    A key spikes when its median exceeds ``threshold`` times the median of
    the medians of the same ISO week in up to ``lookback`` earlier years.
    The range self-join runs on the (year, week) aggregate, whose size is
    bounded by the calendar span (at most 53 rows per year), not by the data.
    """
    m = week_medians(panel)
    cur = m.alias("c")
    prev = m.alias("p")
    joined = cur.join(
        prev,
        (F.col("c.woy") == F.col("p.woy"))
        & (F.col("p.year") >= F.col("c.year") - lookback)
        & (F.col("p.year") <= F.col("c.year") - 1),
    )
    base = joined.groupBy("c.year", "c.woy").agg(
        F.first("c.m").alias("m"), F.percentile("p.m", F.lit(0.5)).alias("prev_median")
    )
    return base.where(F.col("m") > F.lit(threshold) * F.col("prev_median")).select("year", "woy")


def apply_promo_spike(weeks: DataFrame, spikes: DataFrame) -> DataFrame:
    """Raise ``holiday_flag`` to 2 on weeks whose (year, woy) spiked.

    ``weeks`` holds ``week_end`` and ``holiday_flag``; ``spikes`` is bounded by
    the calendar span and is broadcast.
    """
    keyed = weeks.withColumns({"_y": F.year("week_end"), "_w": F.weekofyear("week_end")})
    marks = spikes.select(F.col("year").alias("_y"), F.col("woy").alias("_w"), F.lit(True).alias("_spike"))
    out = keyed.join(F.broadcast(marks), ["_y", "_w"], "left")
    raised = F.when(F.col("_spike") & (F.col("holiday_flag") < 2), F.lit(2)).otherwise(F.col("holiday_flag"))
    return out.withColumn("holiday_flag", raised.cast("int")).drop("_y", "_w", "_spike")


def quantile_edges(df: DataFrame, source: str, q: int = 5, out: str = "edges") -> DataFrame:
    """One row: the distinct 0, 1/q, ..., 1 quantiles of ``source`` (linear interpolation)."""
    return exact_quantiles(df, {out: F.col(source)}, [i / q for i in range(q + 1)]).select(F.array_distinct(out).alias(out))


def bin_by_edges(value, edges: str = "edges") -> Column:
    """Number of inner edges strictly below ``value`` (right-closed bins, lowest included)."""
    v = F.col(value) if isinstance(value, str) else value
    e = F.col(edges)
    inner = F.slice(e, 2, F.greatest(F.size(e) - 2, F.lit(0)))
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.size(F.filter(inner, lambda x: x < v))
    ).cast("int")


def add_quantile_bin(df: DataFrame, source: str, out: str, q: int = 5,
                     edges_from: DataFrame | None = None) -> DataFrame:
    """Bin ``source`` into ``q`` quantile bins whose edges come from ``edges_from`` (default: ``df``)."""
    edges = quantile_edges(edges_from if edges_from is not None else df, source, q, "_edges")
    return attach(df, edges).withColumn(out, bin_by_edges(source, "_edges")).drop("_edges")
