"""Forecast submissions: the current forecast per key and the evaluation frame.

Re-runs write a second row for the same (item, week, predictor) with a later
``run_at``; the current forecast is the latest run (ties: the larger value).
It is computed as ``max(struct(run_at, value))`` per key, an aggregate with
a map-side partial step that does not depend on arrival order and is not
affected by repeated copies of a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.choice import normalized_code

PREDICTORS = ["gbm_all", "gbm_kmeans", "gbm_hac", "gbm_seasonal", "gbm_volume", "gbm_avg", "additive"]
ENSEMBLE_MEMBERS = ["gbm_all", "gbm_kmeans", "gbm_hac", "gbm_seasonal"]
FORECAST_KEY = ["item_id", "week_end", "predictor"]


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, per ``keys``, the row with the latest ``run_at`` (ties: larger ``value``)."""
    latest = F.max(F.struct("run_at", "value")).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.value", "_latest.run_at")


def current_forecasts(submissions: DataFrame) -> DataFrame:
    """``item_id, week_end, predictor, value, run_at``: one current row per key."""
    rows = submissions.select(
        normalized_code("item_code").alias("item_id"), "week_end", "predictor", "value", "run_at"
    )
    return latest_per_key(rows, FORECAST_KEY)


def merge_runs(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` forecast rows into ``current``: a later run replaces an earlier one.

    Both inputs have the columns of :func:`current_forecasts`.  The result
    does not depend on which of the two holds which run.
    """
    return latest_per_key(current.unionByName(incoming), FORECAST_KEY)


def wide_forecasts(current: DataFrame, predictors: list[str] = PREDICTORS) -> DataFrame:
    """One row per (item_id, week_end) with one column per predictor (null if absent).

    A conditional aggregation over a fixed predictor list: the same as a
    pivot, without the extra job a pivot spends discovering its values.
    """
    cols = [F.max(F.when(F.col("predictor") == p, F.col("value"))).alias(p) for p in predictors]
    return current.groupBy("item_id", "week_end").agg(*cols)


def evaluation_frame(panel_with_ly: DataFrame, wide: DataFrame) -> DataFrame:
    """Panel rows that have a current forecast, with ``sales``, ``ly`` and every predictor."""
    return panel_with_ly.select("item_id", "week_end", "epoch_week", "sales", "ly").join(
        wide, ["item_id", "week_end"], "inner"
    )
