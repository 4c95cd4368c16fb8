"""Forecast evaluation jobs: current forecasts, per-item errors and winners,
overall totals, accuracy metrics and the tables behind the comparison charts.

All per-item results are one aggregation by item over the evaluation frame
(panel rows that have a forecast).  The best tree predictor of an item is
chosen inside that same aggregation with an ordered arg-min, so no second
pass over the rows is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.choice import argmin_in_order, count_present, mean_of_present
from weekcast.operators import features as ft
from weekcast.operators.forecasts import (
    ENSEMBLE_MEMBERS,
    current_forecasts,
    evaluation_frame,
    merge_runs,
    wide_forecasts,
)
from weekcast.operators.weekly import attach
from weekcast.plans import common
from weekcast.plans.common import SQL_PANEL_CTE
from weekcast.session import new_output_dir
from weekcast.sources import sinks, tables

# Tie orders of the comparisons: earlier names win ties.
MAE_ORDER = ["gbm_volume", "gbm_hac", "gbm_kmeans", "gbm_seasonal", "gbm_all"]
SUMMARY_ORDER = ["gbm_kmeans", "gbm_volume", "gbm_seasonal", "gbm_hac", "gbm_all"]
VOLUME_ORDER = ["gbm_avg", "gbm_all", "gbm_kmeans", "gbm_hac", "gbm_seasonal"]
CONTEST = ["ly", "yhat", "lgbm"]


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_forecasts(tables.forecast_submissions(spark, data_dir))


def _evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = ft.add_last_year(common.panel(spark, data_dir))
    return evaluation_frame(panel, wide_forecasts(_current(spark, data_dir)))


def _abs_err(c: str) -> Column:
    return F.abs(F.col(c) - F.col("sales"))


def _item_errors(e: DataFrame) -> DataFrame:
    """Per item: MAE and sum of every predictor and of ly, plus sums of sales and ly."""
    aggs = [F.sum("sales").alias("sum_sales"), F.sum("ly").alias("sum_ly"), F.avg(_abs_err("ly")).alias("mae_ly"),
            F.count(F.lit(1)).alias("e_rows")]
    for p in ["gbm_all", "gbm_kmeans", "gbm_hac", "gbm_seasonal", "gbm_volume", "gbm_avg", "additive"]:
        aggs += [F.avg(_abs_err(p)).alias(f"mae_{p}"), F.sum(p).alias(f"sum_{p}")]
    return e.groupBy("item_id").agg(*aggs)


def _with_best_tree(errors: DataFrame) -> DataFrame:
    """Add ``_best``: the tree predictor with the least MAE (ties in MAE_ORDER, null last)."""
    best = argmin_in_order([(p, F.col(f"mae_{p}"), F.col(f"sum_{p}")) for p in MAE_ORDER])
    return errors.withColumn("_best", best)


def best_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the tree predictor with the smallest mean absolute error."""
    errs = _with_best_tree(_item_errors(_evaluation(spark, data_dir)))
    return errs.select("item_id", F.col("_best.name").alias("best"), F.col("_best.err").alias("best_mae"))


# Evaluation frame in SQL: current forecasts (latest run, ties to the larger value)
# pivoted per item-week and joined to the panel with last year's sales.
SQL_EVAL_CTE = SQL_PANEL_CTE + r""",
fc AS (
    SELECT item_id, week_end, predictor, value, run_at FROM (
        SELECT upper(regexp_replace(item_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS item_id, week_end, predictor, value, run_at,
               row_number() OVER (PARTITION BY upper(regexp_replace(item_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), week_end, predictor
                                  ORDER BY run_at DESC, value DESC NULLS LAST) AS rn
        FROM forecast_submissions) WHERE rn = 1
),
wide AS (
    SELECT item_id, week_end,
           max(value) FILTER (WHERE predictor = 'gbm_all') AS gbm_all,
           max(value) FILTER (WHERE predictor = 'gbm_kmeans') AS gbm_kmeans,
           max(value) FILTER (WHERE predictor = 'gbm_hac') AS gbm_hac,
           max(value) FILTER (WHERE predictor = 'gbm_seasonal') AS gbm_seasonal,
           max(value) FILTER (WHERE predictor = 'gbm_volume') AS gbm_volume,
           max(value) FILTER (WHERE predictor = 'gbm_avg') AS gbm_avg,
           max(value) FILTER (WHERE predictor = 'additive') AS additive
    FROM fc GROUP BY item_id, week_end
),
e AS (
    SELECT p.item_id, p.week_end, p.epoch_week, p.sales, l.sales AS ly,
           wide.gbm_all, wide.gbm_kmeans, wide.gbm_hac, wide.gbm_seasonal, wide.gbm_volume, wide.gbm_avg, wide.additive
    FROM panel p JOIN wide ON wide.item_id = p.item_id AND wide.week_end = p.week_end
    LEFT JOIN panel l ON l.item_id = p.item_id AND l.epoch_week = p.epoch_week - 52
),
ie AS (
    SELECT item_id, count(*) AS e_rows, sum(sales) AS sum_sales, sum(ly) AS sum_ly, avg(abs(ly - sales)) AS mae_ly,
           avg(abs(gbm_all - sales)) AS mae_gbm_all, sum(gbm_all) AS sum_gbm_all,
           avg(abs(gbm_kmeans - sales)) AS mae_gbm_kmeans, sum(gbm_kmeans) AS sum_gbm_kmeans,
           avg(abs(gbm_hac - sales)) AS mae_gbm_hac, sum(gbm_hac) AS sum_gbm_hac,
           avg(abs(gbm_seasonal - sales)) AS mae_gbm_seasonal, sum(gbm_seasonal) AS sum_gbm_seasonal,
           avg(abs(gbm_volume - sales)) AS mae_gbm_volume, sum(gbm_volume) AS sum_gbm_volume,
           avg(abs(gbm_avg - sales)) AS mae_gbm_avg, sum(gbm_avg) AS sum_gbm_avg,
           avg(abs(additive - sales)) AS mae_additive, sum(additive) AS sum_additive
    FROM e GROUP BY item_id
)"""


def _sql_argmin(pairs: list[tuple[str, str, str]]) -> str:
    """SQL struct of the least error in list order, null errors last: (name, err, value)."""
    items = ", ".join(
        f"{{'missing': {err} IS NULL, 'err': {err}, 'ord': {i}, 'name': '{name}', 'value': {val}}}"
        for i, (name, err, val) in enumerate(pairs)
    )
    return f"list_sort([{items}])[1]"


SQL_BEST_TREE = _sql_argmin([(p, f"mae_{p}", f"sum_{p}") for p in MAE_ORDER])

BEST_PREDICTOR_SQL = f"""WITH {SQL_EVAL_CTE},
bt AS (SELECT item_id, {SQL_BEST_TREE} AS b FROM ie)
SELECT item_id, b.name AS best, b.err AS best_mae FROM bt
"""


def _contest(errors: DataFrame) -> DataFrame:
    """Per item MAE of ly, the additive model and the best tree predictor, with the winner."""
    b = _with_best_tree(errors)
    out = b.select("item_id", "mae_ly", F.col("mae_additive").alias("mae_yhat"),
                   F.col("_best.err").alias("mae_lgbm"))
    win = argmin_in_order([(n, F.col(f"mae_{n}"), F.lit(None)) for n in CONTEST])
    return out.withColumn("best_model", win["name"])


def merged_forecasts(panel: DataFrame, submissions: DataFrame) -> DataFrame:
    """Panel rows that ``submissions`` forecast, with sales, last year's sales and each predictor's current forecast."""
    return evaluation_frame(ft.add_last_year(panel), wide_forecasts(current_forecasts(submissions)))


def item_contest(merged: DataFrame) -> DataFrame:
    """Per item the sum of its sales, the mean absolute error of last year, the additive model and the best tree
    predictor (named), and the winner."""
    errors = _with_best_tree(_item_errors(merged))
    won = _contest(errors)
    return errors.select("item_id", "sum_sales", F.col("_best.name").alias("best_tree")).join(won, "item_id").select(
        "item_id", "sum_sales", "mae_ly", "mae_yhat", "best_tree", "mae_lgbm", "best_model")


def mae_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item MAE of last year, the additive model and the best tree predictor."""
    return _contest(_item_errors(_evaluation(spark, data_dir)))


SQL_CONTEST_CTE = f"""{SQL_EVAL_CTE},
ct0 AS (SELECT item_id, mae_ly, mae_additive AS mae_yhat, ({SQL_BEST_TREE}).err AS mae_lgbm FROM ie),
ct AS (SELECT *, ({_sql_argmin([(n, f"mae_{n}", "NULL") for n in CONTEST])}).name AS best_model FROM ct0)"""

MAE_BY_ITEM_SQL = f"""WITH {SQL_CONTEST_CTE}
SELECT item_id, mae_ly, mae_yhat, mae_lgbm, best_model FROM ct
"""


def total_error_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item |sum of forecast - sum of sales| for ly, the additive model and the best tree predictor."""
    b = _with_best_tree(_item_errors(_evaluation(spark, data_dir)))
    s = F.col("sum_sales")
    out = b.select(
        "item_id", "sum_sales",
        F.abs(F.col("sum_ly") - s).alias("total_error_ly"),
        F.abs(F.col("sum_additive") - s).alias("total_error_yhat"),
        F.abs(F.col("_best.value") - s).alias("total_error_lgbm"),
    )
    win = argmin_in_order([(n, F.col(f"total_error_{n}"), F.lit(None)) for n in CONTEST])
    return out.withColumn("best_model_by_sum", win["name"])


TOTAL_ERROR_BY_ITEM_SQL = f"""WITH {SQL_EVAL_CTE},
t AS (SELECT item_id, sum_sales, abs(sum_ly - sum_sales) AS total_error_ly, abs(sum_additive - sum_sales) AS total_error_yhat,
             abs(({SQL_BEST_TREE}).value - sum_sales) AS total_error_lgbm FROM ie)
SELECT *, ({_sql_argmin([(n, f"total_error_{n}", "NULL") for n in CONTEST])}).name AS best_model_by_sum FROM t
"""


def model_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many items each of ly, yhat and lgbm wins on mean absolute error."""
    return mae_by_item(spark, data_dir).groupBy("best_model").agg(F.count(F.lit(1)).alias("items"))


MODEL_WINS_SQL = f"""WITH {SQL_CONTEST_CTE}
SELECT best_model, count(*) AS items FROM ct GROUP BY best_model
"""


def overall_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of sales and of ly, yhat and lgbm forecasts, unit errors and the winner."""
    b = _with_best_tree(_item_errors(_evaluation(spark, data_dir)))
    g = b.agg(F.sum("sum_sales").alias("total_sales"), F.sum("sum_ly").alias("ly"),
              F.sum("sum_additive").alias("yhat"), F.sum("_best.value").alias("lgbm"))
    rows = F.array(*[F.struct(F.lit(n).alias("model"), F.lit(i).alias("ord"), F.col(n).alias("total"))
                     for i, n in enumerate(CONTEST)])
    long = g.select("total_sales", F.explode(rows).alias("r")).select(
        "r.model", "r.ord", "r.total", "total_sales",
        F.abs(F.col("r.total") - F.col("total_sales")).alias("unit_error"))
    w = Window.orderBy(F.col("unit_error").isNull(), "unit_error", "ord")
    return long.withColumn("winner", F.row_number().over(w) == 1).select(
        "model", "total", "total_sales", "unit_error", "winner")


OVERALL_ERROR_SQL = f"""WITH {SQL_EVAL_CTE},
g AS (SELECT sum(sum_sales) AS total_sales, sum(sum_ly) AS ly, sum(sum_additive) AS yhat,
             sum(({SQL_BEST_TREE}).value) AS lgbm FROM ie),
l AS (SELECT 'ly' AS model, 0 AS ord, ly AS total, total_sales FROM g UNION ALL
      SELECT 'yhat', 1, yhat, total_sales FROM g UNION ALL SELECT 'lgbm', 2, lgbm, total_sales FROM g),
u AS (SELECT *, abs(total - total_sales) AS unit_error FROM l)
SELECT model, total, total_sales, unit_error,
       row_number() OVER (ORDER BY unit_error IS NULL, unit_error, ord) = 1 AS winner FROM u
"""


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item sums of sales, ly, best tree predictor (truncated) and additive, with
    signed differences to sales."""
    errs = _item_errors(_evaluation(spark, data_dir))
    s = F.col("sum_sales")
    pick = argmin_in_order([(p, F.abs(F.col(f"sum_{p}") - s), F.col(f"sum_{p}")) for p in SUMMARY_ORDER])
    out = errs.select("item_id", F.col("sum_sales").alias("sales"), F.col("sum_ly").alias("ly"),
                      pick["value"].cast("bigint").alias("lgb"), F.col("sum_additive").alias("yhat"))
    return out.withColumns({
        "sales_diff_ly": F.col("ly") - F.col("sales"),
        "sales_diff_lgb": F.col("lgb") - F.col("sales"),
        "sales_diff_yhat": F.col("yhat") - F.col("sales"),
    })


SUMMARY_TABLE_SQL = f"""WITH {SQL_EVAL_CTE},
s AS (SELECT item_id, sum_sales AS sales, sum_ly AS ly,
             CAST(trunc(({_sql_argmin([(p, f"abs(sum_{p} - sum_sales)", f"sum_{p}") for p in SUMMARY_ORDER])}).value) AS BIGINT) AS lgb,
             sum_additive AS yhat FROM ie)
SELECT item_id, sales, ly, lgb, yhat, ly - sales AS sales_diff_ly, lgb - sales AS sales_diff_lgb,
       yhat - sales AS sales_diff_yhat FROM s
"""


def _volume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _volumes(_item_errors(_evaluation(spark, data_dir)))


def _volumes(errs: DataFrame) -> DataFrame:
    """Per item totals, the tree predictor whose total is closest to the sales total,
    and the distances of that total and of last year's total from the sales total."""
    s = F.col("sum_sales")
    pick = argmin_in_order([(p, F.abs(F.col(f"sum_{p}") - s), F.col(f"sum_{p}")) for p in VOLUME_ORDER])
    return errs.select(
        "item_id", "e_rows", F.col("sum_sales").alias("sales_auc"), pick["name"].alias("best_method"),
        F.col("sum_additive").alias("additive_auc"),
        pick["value"].alias("best_auc"), F.col("sum_ly").alias("ly_auc"),
    ).withColumns({
        "diff_best": F.abs(F.col("sales_auc") - F.col("best_auc")),
        "diff_ly": F.abs(F.col("sales_auc") - F.col("ly_auc")),
    })


VOLUME_COLUMNS = ["item_id", "sales_auc", "best_method", "best_auc", "ly_auc", "diff_best", "diff_ly"]


def volume_comparison(spark: SparkSession, data_dir: str, min_rows: int = 25) -> DataFrame:
    """Per item (with at least ``min_rows`` forecast weeks) total sales against the closest
    tree predictor's total and last year's total."""
    return _volume_table(spark, data_dir).where(F.col("e_rows") >= min_rows).select(*VOLUME_COLUMNS)


SQL_VOLUME_CTE = f"""{SQL_EVAL_CTE},
v0 AS (SELECT item_id, e_rows, sum_sales AS sales_auc,
              {_sql_argmin([(p, f"abs(sum_{p} - sum_sales)", f"sum_{p}") for p in VOLUME_ORDER])} AS pk,
              sum_ly AS ly_auc FROM ie),
v AS (SELECT item_id, e_rows, sales_auc, pk.name AS best_method, pk.value AS best_auc, ly_auc,
             abs(sales_auc - pk.value) AS diff_best, abs(sales_auc - ly_auc) AS diff_ly FROM v0)"""

VOLUME_COMPARISON_SQL = f"""WITH {SQL_VOLUME_CTE}
SELECT {', '.join(VOLUME_COLUMNS)} FROM v WHERE e_rows >= 25
"""


def ly_beats_model(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items where last year's total beats the closest tree predictor's total
    by the widest margin (top-k report)."""
    v = _volume_table(spark, data_dir).where(F.col("diff_ly") < F.col("diff_best"))
    return v.orderBy((F.col("diff_best") - F.col("diff_ly")).desc(), "item_id").limit(k).select(*VOLUME_COLUMNS)


LY_BEATS_MODEL_SQL = f"""WITH {SQL_VOLUME_CTE}
SELECT {', '.join(VOLUME_COLUMNS)} FROM v WHERE diff_ly < diff_best ORDER BY diff_best - diff_ly DESC, item_id LIMIT 10
"""


def model_beats_ly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items where the closest tree predictor's total beats last year's total
    by the widest margin (top-k report)."""
    v = _volume_table(spark, data_dir).where(F.col("diff_best") < F.col("diff_ly"))
    return v.orderBy((F.col("diff_ly") - F.col("diff_best")).desc(), "item_id").limit(k).select(*VOLUME_COLUMNS)


MODEL_BEATS_LY_SQL = f"""WITH {SQL_VOLUME_CTE}
SELECT {', '.join(VOLUME_COLUMNS)} FROM v WHERE diff_best < diff_ly ORDER BY diff_ly - diff_best DESC, item_id LIMIT 10
"""


SERIES_COLUMNS = ["item_id", "week_end", "epoch_week", "sales", "ly", "additive", "best_method", "best",
                  "sales_label", "ly_label", "additive_label", "best_label"]


def _volume_label(text: str, total: Column) -> Column:
    return F.concat(F.lit(f"{text} Vol: "), F.format_number(F.coalesce(total, F.lit(0.0)), 0))


def item_series(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 23) -> DataFrame:
    """The table behind the per-item comparison charts.

    For a repeatable sample of ``n`` items with forecasts (ordered by a seeded
    hash of the id, so any partitioning picks the same set), every forecast
    week's sales, last year's sales, the additive forecast and the tree
    predictor whose total over the forecast weeks is closest to the item's
    sales total (ties in the volume order), with the totals as
    thousands-separated chart labels (missing values count as 0).
    """
    e = _evaluation(spark, data_dir)
    picked = e.select("item_id").distinct().orderBy(F.xxhash64(F.lit(seed), "item_id"), "item_id").limit(n)
    # The sample holds n rows, so broadcasting it is bounded whatever the data size.
    rows = e.join(F.broadcast(picked), "item_id", "left_semi")
    totals = _volumes(_item_errors(rows)).select("item_id", "best_method", "sales_auc", "ly_auc",
                                                  "additive_auc", "best_auc")
    best = F.lit(None).cast("double")
    for p in reversed(VOLUME_ORDER):
        best = F.when(F.col("best_method") == p, F.col(p)).otherwise(best)
    return rows.join(totals, "item_id").select(
        "item_id", "week_end", "epoch_week", "sales", "ly", "additive", "best_method", best.alias("best"),
        _volume_label("Sales", F.col("sales_auc")).alias("sales_label"),
        _volume_label("LY Sales", F.col("ly_auc")).alias("ly_label"),
        _volume_label("Additive Sales", F.col("additive_auc")).alias("additive_label"),
        _volume_label("Best Tree", F.col("best_auc")).alias("best_label"),
    )


# The series of a given item list ({items}: quoted ids); the sample itself is a
# seeded hash order, which the statement takes as given.
SERIES_OF_ITEMS_SQL = f"""WITH {SQL_VOLUME_CTE}
SELECT e.item_id, e.week_end, e.epoch_week, e.sales, e.ly, e.additive, v.best_method,
       CASE v.best_method {" ".join(f"WHEN '{p}' THEN e.{p}" for p in VOLUME_ORDER)} END AS best,
       'Sales Vol: ' || format('{{:,.0f}}', coalesce(v.sales_auc, 0)) AS sales_label,
       'LY Sales Vol: ' || format('{{:,.0f}}', coalesce(v.ly_auc, 0)) AS ly_label,
       'Additive Sales Vol: ' || format('{{:,.0f}}', coalesce(ie.sum_additive, 0)) AS additive_label,
       'Best Tree Vol: ' || format('{{:,.0f}}', coalesce(v.best_auc, 0)) AS best_label
FROM e JOIN v USING (item_id) JOIN ie USING (item_id)
WHERE e.item_id IN ({{items}})
"""


def valid_items(spark: SparkSession, data_dir: str, min_weeks: int = 25) -> DataFrame:
    """Items with at least ``min_weeks`` known actual sales values between the first
    prediction week and the last panel week, among the weeks that have forecasts; the
    items the volume charts and comparisons consider."""
    e = _evaluation(spark, data_dir)
    b = common.bounds_of(common.panel(spark, data_dir)).select("test_start", "hi")
    rows = attach(e, b).where(F.col("epoch_week").between(F.col("test_start"), F.col("hi")))
    return rows.groupBy("item_id").agg(F.count("sales").alias("weeks")).where(F.col("weeks") >= min_weeks)


VALID_ITEMS_SQL = f"""WITH {SQL_EVAL_CTE}
SELECT item_id, count(sales) AS weeks FROM e, b WHERE epoch_week BETWEEN train_end + 1 AND hi
GROUP BY item_id HAVING count(sales) >= 25
"""


def sum_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals of actual sales, last year's sales and the averaged forecast."""
    return _evaluation(spark, data_dir).groupBy("week_end").agg(
        F.sum("sales").alias("sales"), F.sum("ly").alias("ly"), F.sum("gbm_avg").alias("predicted"))


SUM_BY_DATE_SQL = f"""WITH {SQL_EVAL_CTE}
SELECT week_end, sum(sales) AS sales, sum(ly) AS ly, sum(gbm_avg) AS predicted FROM e GROUP BY week_end
"""

MERGED_COLUMNS = ["item_id", "week_end", "sales", "ly", "gbm_all", "gbm_kmeans", "gbm_hac", "gbm_seasonal",
                  "gbm_volume", "gbm_avg", "additive"]


def merge_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per forecast item-week: actual sales, ly and every predictor; written."""
    merged = _evaluation(spark, data_dir).select(*MERGED_COLUMNS)
    return sinks.write_parquet(merged, new_output_dir(spark, "merge_forecasts"))


MERGE_FORECASTS_SQL = f"""WITH {SQL_EVAL_CTE}
SELECT {', '.join(MERGED_COLUMNS)} FROM e
"""


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null main and three cluster forecasts per item-week."""
    wide = wide_forecasts(_current(spark, data_dir), ENSEMBLE_MEMBERS)
    return wide.select("item_id", "week_end", mean_of_present(ENSEMBLE_MEMBERS).alias("avg_value"),
                       count_present(ENSEMBLE_MEMBERS).alias("n_models"))


ENSEMBLE_MEAN_SQL = f"""WITH {SQL_EVAL_CTE}
SELECT item_id, week_end,
       (coalesce(gbm_all, 0) + coalesce(gbm_kmeans, 0) + coalesce(gbm_hac, 0) + coalesce(gbm_seasonal, 0))
         / nullif((gbm_all IS NOT NULL)::INT + (gbm_kmeans IS NOT NULL)::INT + (gbm_hac IS NOT NULL)::INT
                  + (gbm_seasonal IS NOT NULL)::INT, 0) AS avg_value,
       CAST((gbm_all IS NOT NULL)::INT + (gbm_kmeans IS NOT NULL)::INT + (gbm_hac IS NOT NULL)::INT
            + (gbm_seasonal IS NOT NULL)::INT AS INTEGER) AS n_models
FROM wide
"""


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R^2 of every predictor (and of ly as a naive forecast) against
    actual sales, over the forecast weeks where the predictor has a value; written.

    A predictor without any value has 0 rows and no metrics; R^2 is null where
    sales don't vary.
    """
    panel = ft.add_last_year(common.panel(spark, data_dir)).select("item_id", "week_end", "sales", "ly")
    cur = _current(spark, data_dir)
    scored = cur.select("item_id", "week_end", "predictor", F.col("value").alias("f")).join(
        panel, ["item_id", "week_end"], "inner")
    ly_rows = panel.join(cur.select("item_id", "week_end").distinct(), ["item_id", "week_end"], "left_semi")
    long = scored.select("predictor", "f", "sales").unionByName(
        ly_rows.select(F.lit("ly").alias("predictor"), F.col("ly").alias("f"), "sales"))
    err = F.col("f") - F.col("sales")
    spread = F.var_pop(F.when(F.col("f").isNotNull(), F.col("sales"))) * F.count("f")
    out = long.groupBy("predictor").agg(
        F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"), F.sqrt(F.avg(err * err)).alias("rmse"),
        (1 - F.try_divide(F.sum(err * err), spread)).alias("r2"), F.count("f").alias("rows"))
    return sinks.write_parquet(out, new_output_dir(spark, "forecast_metrics"))


FORECAST_METRICS_SQL = f"""WITH {SQL_EVAL_CTE},
sc AS (SELECT fc.predictor, fc.value AS f, p.sales FROM fc JOIN panel p ON p.item_id = fc.item_id AND p.week_end = fc.week_end
       UNION ALL SELECT 'ly', ly, sales FROM e),
mn AS (SELECT predictor, avg(sales) FILTER (WHERE f IS NOT NULL) AS mean_sales FROM sc GROUP BY predictor)
SELECT predictor, avg(abs(f - sales)) AS mae, avg((f - sales) ^ 2) AS mse, sqrt(avg((f - sales) ^ 2)) AS rmse,
       1 - sum((f - sales) ^ 2) / nullif(sum((sales - mean_sales) ^ 2) FILTER (WHERE f IS NOT NULL), 0) AS r2,
       count(f) AS rows
FROM sc JOIN mn USING (predictor) GROUP BY predictor
"""


def upsert_forecasts(spark: SparkSession, data_dir: str, current: str | None = None) -> DataFrame:
    """Merge all forecast runs into the current forecast table, keyed by
    (item_id, week_end, predictor); a later run replaces an earlier one.

    ``current`` is the folder of the table so far, if there is one.  The merged
    table is written to a new folder, which takes its place, so readers of the old
    one are not disturbed.
    """
    incoming = _current(spark, data_dir)
    known = spark.read.schema(incoming.schema).parquet(current) if current else incoming.limit(0)
    merged = merge_runs(known, incoming)
    return sinks.write_parquet(merged, new_output_dir(spark, "current_forecasts"))


UPSERT_FORECASTS_SQL = f"""WITH {SQL_EVAL_CTE}
SELECT item_id, week_end, predictor, value, run_at FROM fc
"""


def predictor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable predictor labels ('gbm_kmeans' -> 'Kmeans') and comma-separated totals."""
    subs = tables.forecast_submissions(spark, data_dir).dropDuplicates(["sub_id"])
    label = F.initcap(F.replace(F.replace(F.col("predictor"), F.lit("gbm_"), F.lit("")), F.lit("_"), F.lit(" ")))
    return subs.groupBy("predictor").agg(F.sum("value").alias("_t")).select(
        "predictor", label.alias("label"), F.format_number(F.coalesce("_t", F.lit(0.0)), 0).alias("total"))


PREDICTOR_LABELS_SQL = r"""
WITH s AS (SELECT DISTINCT sub_id, predictor, value FROM forecast_submissions),
t AS (SELECT predictor, coalesce(sum(value), 0) AS t FROM s GROUP BY predictor)
SELECT predictor,
       array_to_string(list_transform(string_split(replace(replace(predictor, 'gbm_', ''), '_', ' '), ' '),
                       lambda x: upper(x[1]) || lower(x[2:])), ' ') AS label,
       format('{:,.0f}', t) AS total
FROM t
"""


def recluster_guard(spark: SparkSession, data_dir: str, max_null_share: float = 0.5) -> DataFrame:
    """Per forecast week, the share of null averaged forecasts and whether it is low
    enough (at most ``max_null_share``) to re-cluster items on predicted sales."""
    avg_rows = _current(spark, data_dir).where(F.col("predictor") == "gbm_avg")
    g = avg_rows.groupBy("week_end").agg(
        (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).alias("null_share"))
    return g.withColumn("recluster", F.col("null_share") <= max_null_share)


RECLUSTER_GUARD_SQL = f"""WITH {SQL_EVAL_CTE}
SELECT week_end, count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share,
       count(*) FILTER (WHERE value IS NULL) / count(*) <= 0.5 AS recluster
FROM fc WHERE predictor = 'gbm_avg' GROUP BY week_end
"""
