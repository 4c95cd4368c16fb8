"""The model feature table: the dense panel with every per-week feature.

One pass over the items' weekly series computes lags, rolling and expanding
statistics, ages and outlier thresholds; calendar attributes are column
expressions; the holiday flag comes from a per-week table whose size is
bounded by the calendar span; item cluster labels (one row per item) are
joined back on ``item_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.calendar import calendar_columns, holiday_flag, seasonal_phase, week_end_of_epoch
from weekcast.models.series import series_features
from weekcast.operators import features as ft

WINDOW_FEATURES = (
    ["ly", "lag_1", "lag_4", "lag_13", "lag_52"]
    + [f"roll_{s}_{n}" for s in ("mean", "median", "std") for n in ft.PERIODS]
    + ["is_high_outlier", "item_id_encoded", "life_to_date"]
)


def base_features(panel: DataFrame, known_until: int, promo: bool = True) -> DataFrame:
    """Panel + calendar, phase, ly, lags, builds, rolling stats, encoding, age,
    holiday flag and ``is_high_outlier``: whether last week's sales were above the
    item's outlier threshold, which is learned from the weeks up to ``known_until``.
    ``panel`` is dense: every item has every week.
    """
    series = series_features(panel, known_until, ft.LAGS, ft.PERIODS).withColumns(
        {"week_end": week_end_of_epoch("epoch_week"), "ly": F.col("lag_52")})
    df = series.select("item_id", "week_end", "epoch_week", "sales", *[c for c in WINDOW_FEATURES if c != "is_high_outlier"],
                       "outlier_threshold")
    df = df.withColumn("is_high_outlier", F.coalesce(F.col("lag_1") > F.col("outlier_threshold"), F.lit(False)))
    df = df.withColumns(calendar_columns("week_end")).withColumns(seasonal_phase("epoch_week"))
    df = ft.add_build_ratios(df).withColumn("copy_sales", F.col("sales"))

    weeks = panel.select("week_end").distinct().withColumn("holiday_flag", holiday_flag("week_end"))
    if promo:
        weeks = ft.apply_promo_spike(weeks, ft.promo_spike_weeks(panel))
    return df.join(F.broadcast(weeks), "week_end", "left")
