"""Feature jobs over the dense panel: calendar, lags, rolling and expanding
statistics, build ratios, outliers, holiday flags, quantile bins, per-item
summaries and what-if adjustments."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.calendar import thanksgiving, week_start_of_epoch
from weekcast.functions.numeric import floor_log2
from weekcast.operators import features as ft
from weekcast.operators.weekly import attach, qualified_items, week_calendar, week_span
from weekcast.plans import common
from weekcast.plans.common import SQL_PANEL_CTE
from weekcast.session import new_output_dir
from weekcast.sources import sinks, tables

KEY = ["item_id", "week_end", "epoch_week"]


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.panel(spark, data_dir)


def _panel_weeks(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Distinct panel weeks, generated from the span of the qualified items (or of ``panel``)."""
    if panel is not None:
        return week_calendar(panel.agg(F.min("epoch_week").alias("lo"), F.max("epoch_week").alias("hi")))
    items = qualified_items(common.weekly(spark, data_dir))
    return week_calendar(week_span(items))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO week, month, quarter, half-year, year and Thursday week start of each panel week."""
    return ft.add_calendar(_panel(spark, data_dir)).select(*KEY, "woy", "moy", "qoy", "soy", "year", "week_start")


CALENDAR_FEATURES_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, week_end, epoch_week, CAST(weekofyear(week_end) AS INTEGER) AS woy,
       CAST(month(week_end) AS INTEGER) AS moy, CAST(quarter(week_end) AS INTEGER) AS qoy,
       CAST(CASE WHEN month(week_end) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS soy,
       CAST(year(week_end) AS INTEGER) AS year,
       DATE '1970-01-01' + CAST(7 * epoch_week AS INTEGER) AS week_start
FROM panel
"""


def seasonal_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of the week's position in a 52-week year."""
    return ft.add_seasonal_phase(_panel(spark, data_dir)).select(*KEY, "epoch_week_sin", "epoch_week_cos")


SEASONAL_PHASE_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, week_end, epoch_week, sin(2 * pi() * epoch_week / 52) AS epoch_week_sin,
       cos(2 * pi() * epoch_week / 52) AS epoch_week_cos
FROM panel
"""


def _shifted_sql(cols: dict[str, int]) -> str:
    """Self-joins of the panel at fixed week offsets (``name -> offset``)."""
    sel = ", ".join(f"s{i}.sales AS {name}" for i, name in enumerate(cols))
    joins = "\n".join(
        f"LEFT JOIN panel s{i} ON s{i}.item_id = p.item_id AND s{i}.epoch_week = p.epoch_week - {n}"
        for i, (name, n) in enumerate(cols.items())
    )
    return f"SELECT p.item_id, p.week_end, p.epoch_week, p.sales, {sel} FROM panel p\n{joins}"


def last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of the same item 52 weeks earlier (``ly``)."""
    return ft.add_last_year(_panel(spark, data_dir)).select(*KEY, "sales", "ly")


LAST_YEAR_SQL = f"WITH {SQL_PANEL_CTE}\n" + _shifted_sql({"ly": 52})


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales 1, 4, 13 and 52 weeks earlier."""
    return ft.add_lags(_panel(spark, data_dir)).select(*KEY, "sales", "lag_1", "lag_4", "lag_13", "lag_52")


LAG_FEATURES_SQL = f"WITH {SQL_PANEL_CTE}\n" + _shifted_sql({"lag_1": 1, "lag_4": 4, "lag_13": 13, "lag_52": 52})


def _rolling_sql(func: str, names: list[str]) -> str:
    parts = []
    for name in names:
        n = int(name.rsplit("_", 1)[1])
        parts.append(
            f"{func.format(c='sales')} OVER (PARTITION BY item_id ORDER BY epoch_week "
            f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS {name}"
        )
    return f"WITH {SQL_PANEL_CTE}\nSELECT item_id, week_end, epoch_week, {', '.join(parts)} FROM panel"


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the up-to-N previous weeks (N = 4, 13, 52), current week excluded."""
    return ft.add_rolling(_panel(spark, data_dir), ["mean"]).select(*KEY, "roll_mean_4", "roll_mean_13", "roll_mean_52")


ROLLING_MEAN_SQL = _rolling_sql("avg({c})", ["roll_mean_4", "roll_mean_13", "roll_mean_52"])


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of the up-to-N previous weeks (N = 4, 13, 52), current week excluded."""
    return ft.add_rolling(_panel(spark, data_dir), ["median"]).select(
        *KEY, "roll_median_4", "roll_median_13", "roll_median_52")


ROLLING_MEDIAN_SQL = _rolling_sql("quantile_cont({c}, 0.5)", ["roll_median_4", "roll_median_13", "roll_median_52"])


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample std of the up-to-N previous weeks (N = 4, 13, 52), current week excluded."""
    return ft.add_rolling(_panel(spark, data_dir), ["std"]).select(*KEY, "roll_std_4", "roll_std_13", "roll_std_52")


ROLLING_STD_SQL = _rolling_sql("stddev_samp({c})", ["roll_std_4", "roll_std_13", "roll_std_52"])


def rolling_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of the up-to-N previous weeks (N = 4, 13, 52)."""
    cols = ["roll_min_4", "roll_min_13", "roll_min_52", "roll_max_4", "roll_max_13", "roll_max_52"]
    return ft.add_rolling(_panel(spark, data_dir), ["min", "max"]).select(*KEY, *cols)


ROLLING_MINMAX_SQL = (
    f"WITH {SQL_PANEL_CTE}\nSELECT item_id, week_end, epoch_week, "
    + ", ".join(
        f"{f}(sales) OVER (PARTITION BY item_id ORDER BY epoch_week ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS roll_{f}_{n}"
        for f in ("min", "max") for n in (4, 13, 52)
    )
    + " FROM panel"
)


def expanding_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id_encoded``: median of all earlier weeks of the item, truncated; 0 first."""
    return _panel(spark, data_dir).select(*KEY, ft.expanding_median_code().alias("item_id_encoded"))


EXPANDING_MEDIAN_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, week_end, epoch_week,
       coalesce(CAST(trunc(quantile_cont(sales, 0.5) OVER (PARTITION BY item_id ORDER BY epoch_week
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS BIGINT), 0) AS item_id_encoded
FROM panel
"""


def expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id_encoded_mean``: mean of all earlier weeks of the item; null first."""
    return _panel(spark, data_dir).select(*KEY, ft.expanding_mean().alias("item_id_encoded_mean"))


EXPANDING_MEAN_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, week_end, epoch_week,
       avg(sales) OVER (PARTITION BY item_id ORDER BY epoch_week
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS item_id_encoded_mean
FROM panel
"""


def life_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of each week in the item's panel history."""
    return _panel(spark, data_dir).select(*KEY, ft.life_to_date().alias("life_to_date"))


LIFE_TO_DATE_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, week_end, epoch_week, row_number() OVER (PARTITION BY item_id ORDER BY epoch_week) AS life_to_date
FROM panel
"""


def life_to_date_pred(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based age of each week within the prediction slice (from 53 weeks before the test start)."""
    panel = _panel(spark, data_dir)
    b = common.bounds_of(panel).select("test_start")
    sliced = attach(panel, b).where(F.col("epoch_week") >= F.col("test_start") - 53)
    return sliced.select(*KEY, ft.age_in_slice().alias("life_to_date"))


LIFE_TO_DATE_PRED_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, week_end, epoch_week,
       epoch_week - min(epoch_week) OVER (PARTITION BY item_id) AS life_to_date
FROM panel, b WHERE epoch_week >= train_end + 1 - 53
"""


def build_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """``build_N = lag_1 / (lag_N + 1e-8)`` rounded half-even to 2; 0 when a lag is missing."""
    df = ft.add_build_ratios(ft.add_lags(_panel(spark, data_dir)))
    return df.select(*KEY, "build_4", "build_13", "build_52")


BUILD_RATIO_SQL = f"""WITH {SQL_PANEL_CTE},
l AS ({_shifted_sql({"lag_1": 1, "lag_4": 4, "lag_13": 13, "lag_52": 52})})
SELECT item_id, week_end, epoch_week,
       coalesce(round_even(lag_1 / (lag_4 + 0.00000001), 2), 0.0) AS build_4,
       coalesce(round_even(lag_1 / (lag_13 + 0.00000001), 2), 0.0) AS build_13,
       coalesce(round_even(lag_1 / (lag_52 + 0.00000001), 2), 0.0) AS build_52
FROM l
"""


def iqr_threshold(spark: SparkSession, data_dir: str, multiplier: float = 1.5) -> DataFrame:
    """Per item quartiles of weekly sales (zeros included) and ``q3 + 1.5 IQR``; written."""
    q = F.percentile("sales", F.array(F.lit(0.25), F.lit(0.75)))
    per_item = _panel(spark, data_dir).groupBy("item_id").agg(q.alias("_q")).select(
        "item_id", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    out = per_item.withColumn("upper_threshold", F.col("q3") + F.lit(multiplier) * (F.col("q3") - F.col("q1")))
    return sinks.write_parquet(out, new_output_dir(spark, "iqr_threshold"))


IQR_THRESHOLD_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.75) AS q3,
       quantile_cont(sales, 0.75) + 1.5 * (quantile_cont(sales, 0.75) - quantile_cont(sales, 0.25)) AS upper_threshold
FROM panel GROUP BY item_id
"""


def outlier_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """``is_high_outlier``: the week's sales exceed the item's IQR upper threshold."""
    return ft.add_outlier_flag(_panel(spark, data_dir)).select(*KEY, "sales", "is_high_outlier")


OUTLIER_FLAG_SQL = f"""WITH {SQL_PANEL_CTE},
t AS (SELECT item_id, quantile_cont(sales, 0.75) + 1.5 * (quantile_cont(sales, 0.75) - quantile_cont(sales, 0.25)) AS th
      FROM panel GROUP BY item_id)
SELECT p.item_id, p.week_end, p.epoch_week, p.sales, p.sales > t.th AS is_high_outlier
FROM panel p JOIN t USING (item_id)
"""

SQL_HOLIDAY_CASE = """CAST(CASE WHEN month(week_end) = 12 THEN 3
     WHEN month(week_end) = 11 AND day(week_end) IN (4, 5) THEN 3
     WHEN month(week_end) = 10 AND day(week_end) = 31 THEN 2
     WHEN month(week_end) = 9 AND day(week_end) = 1 THEN 1
     WHEN month(week_end) = 7 AND day(week_end) = 4 THEN 1
     WHEN month(week_end) = 1 AND day(week_end) = 1 THEN 2
     WHEN month(week_end) IN (8, 11) THEN 2 ELSE 0 END AS INTEGER)"""


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail holiday intensity 0-3 of every panel week from fixed calendar rules."""
    return ft.add_holiday_flag(_panel_weeks(spark, data_dir))


HOLIDAY_FLAG_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT DISTINCT week_end, epoch_week, {SQL_HOLIDAY_CASE} AS holiday_flag FROM panel
"""


def promo_spike(spark: SparkSession, data_dir: str, threshold: float = 1.5, lookback: int = 3) -> DataFrame:
    """Holiday flag raised to 2 on weeks whose median sales spike against the same
    ISO week of up to three earlier years."""
    panel = _panel(spark, data_dir)
    spikes = ft.promo_spike_weeks(panel, threshold, lookback)
    weeks = ft.add_holiday_flag(_panel_weeks(spark, data_dir, panel))
    return ft.apply_promo_spike(weeks, spikes).select("week_end", "epoch_week", "holiday_flag")


PROMO_SPIKE_SQL = f"""WITH {SQL_PANEL_CTE},
m AS (SELECT year(week_end) AS y, weekofyear(week_end) AS w, quantile_cont(sales, 0.5) AS m FROM panel GROUP BY 1, 2),
s AS (SELECT c.y, c.w FROM m c JOIN m p ON p.w = c.w AND p.y BETWEEN c.y - 3 AND c.y - 1
      GROUP BY c.y, c.w, c.m HAVING c.m > 1.5 * quantile_cont(p.m, 0.5)),
wk AS (SELECT DISTINCT week_end, epoch_week, {SQL_HOLIDAY_CASE} AS f FROM panel)
SELECT week_end, epoch_week,
       CAST(CASE WHEN s.y IS NOT NULL AND f < 2 THEN 2 ELSE f END AS INTEGER) AS holiday_flag
FROM wk LEFT JOIN s ON s.y = year(week_end) AND s.w = weekofyear(week_end)
"""


def holiday_flag_dynamic(spark: SparkSession, data_dir: str, threshold: float = 1.5,
                         lookback: int = 2) -> DataFrame:
    """Date-exact holiday flag of each panel week: fixed-date holidays and the
    Thanksgiving family of the week's year matched on the week's end date, then
    raised to 2 on weeks whose median sales spike against the same ISO week of up
    to ``lookback`` earlier years."""
    from weekcast.functions.calendar import exact_date_holiday_flag

    panel = _panel(spark, data_dir)
    spikes = ft.promo_spike_weeks(panel, threshold, lookback)
    weeks = _panel_weeks(spark, data_dir, panel).withColumn("holiday_flag", exact_date_holiday_flag("week_end"))
    return ft.apply_promo_spike(weeks, spikes).select("week_end", "epoch_week", "holiday_flag")


_TG_SQL = "(make_date(year(week_end), 11, 1) + CAST((4 - dayofweek(make_date(year(week_end), 11, 1)) + 7) % 7 + 21 AS INTEGER))"

HOLIDAY_FLAG_DYNAMIC_SQL = f"""WITH {SQL_PANEL_CTE},
m AS (SELECT year(week_end) AS y, weekofyear(week_end) AS w, quantile_cont(sales, 0.5) AS m FROM panel GROUP BY 1, 2),
s AS (SELECT c.y, c.w FROM m c JOIN m p ON p.w = c.w AND p.y BETWEEN c.y - 2 AND c.y - 1
      GROUP BY c.y, c.w, c.m HAVING c.m > 1.5 * quantile_cont(p.m, 0.5)),
wk AS (SELECT DISTINCT week_end, epoch_week FROM panel),
f AS (SELECT week_end, epoch_week,
             CASE WHEN week_end IN ({", ".join(f"{_TG_SQL} + {k}" for k in (0, 1, 4, 7, 14, 21, 28))}) THEN 3
                  WHEN month(week_end) = 12 AND day(week_end) = 25 THEN 3
                  WHEN month(week_end) = 10 AND day(week_end) = 31 THEN 2
                  WHEN month(week_end) = 9 AND day(week_end) = 1 THEN 1
                  WHEN month(week_end) = 7 AND day(week_end) = 4 THEN 1
                  WHEN month(week_end) = 1 AND day(week_end) = 1 THEN 2
                  ELSE 0 END AS f
      FROM wk)
SELECT week_end, epoch_week, CAST(CASE WHEN s.y IS NOT NULL AND f < 2 THEN 2 ELSE f END AS INTEGER) AS holiday_flag
FROM f LEFT JOIN s ON s.y = year(week_end) AND s.w = weekofyear(week_end)
"""


def retail_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel year: Thanksgiving, Black Friday, Cyber Monday and the peak-season
    window from a week after Thanksgiving to 18 December, with its length in days."""
    years = _panel_weeks(spark, data_dir).select(F.year("week_end").alias("year")).distinct()
    tg = thanksgiving("year")
    start = F.date_add(tg, 7)
    end = F.make_date("year", F.lit(12), F.lit(18))
    return years.select(
        F.col("year").cast("int"), tg.alias("thanksgiving"), F.date_add(tg, 1).alias("black_friday"),
        F.date_add(tg, 4).alias("cyber_monday"), start.alias("season_start"), end.alias("season_end"),
        F.datediff(end, start).cast("int").alias("upper_window"),
    )


RETAIL_CALENDAR_SQL = f"""WITH {SQL_PANEL_CTE},
y AS (SELECT DISTINCT CAST(year(week_end) AS INTEGER) AS year FROM panel),
t AS (SELECT year, make_date(year, 11, 1) + CAST((4 - dayofweek(make_date(year, 11, 1)) + 7) % 7 + 21 AS INTEGER) AS tg FROM y)
SELECT year, tg AS thanksgiving, tg + 1 AS black_friday, tg + 4 AS cyber_monday, tg + 7 AS season_start,
       make_date(year, 12, 18) AS season_end, CAST(date_diff('day', tg + 7, make_date(year, 12, 18)) AS INTEGER) AS upper_window
FROM t
"""


def _train_rows(panel: DataFrame) -> DataFrame:
    b = common.bounds_of(panel).select("train_end")
    return attach(panel, b)


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item means of sales, lag_1, lag_52 and roll_mean_4 over the training weeks."""
    feats = ft.add_rolling(ft.add_lags(_panel(spark, data_dir), (1, 52)), ["mean"], (4,))
    train = _train_rows(feats).where(F.col("epoch_week") <= F.col("train_end"))
    return train.groupBy("item_id").agg(
        F.avg("sales").alias("mean_sales"), F.avg("lag_1").alias("mean_lag_1"),
        F.avg("lag_52").alias("mean_lag_52"), F.avg("roll_mean_4").alias("mean_roll_mean_4"))


SQL_ITEM_FEATURES_CTE = f"""{SQL_PANEL_CTE},
f AS (
    SELECT p.item_id, p.epoch_week, p.sales, l1.sales AS lag_1, l52.sales AS lag_52,
           avg(p.sales) OVER (PARTITION BY p.item_id ORDER BY p.epoch_week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_mean_4
    FROM panel p
    LEFT JOIN panel l1 ON l1.item_id = p.item_id AND l1.epoch_week = p.epoch_week - 1
    LEFT JOIN panel l52 ON l52.item_id = p.item_id AND l52.epoch_week = p.epoch_week - 52
)"""

ITEM_MEANS_SQL = f"""WITH {SQL_ITEM_FEATURES_CTE}
SELECT item_id, avg(sales) AS mean_sales, avg(lag_1) AS mean_lag_1, avg(lag_52) AS mean_lag_52,
       avg(roll_mean_4) AS mean_roll_mean_4
FROM f, b WHERE epoch_week <= train_end GROUP BY item_id
"""


def _trend_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item means of the trailing means and stds (4, 13, 52 weeks) over the training weeks."""
    from weekcast.models.clustering import TREND_RAW

    feats = ft.add_rolling(_panel(spark, data_dir), ["mean", "std"])
    train = _train_rows(feats).where(F.col("epoch_week") <= F.col("train_end"))
    return train.groupBy("item_id").agg(*[F.avg(c).alias(f"mean_{c}") for c in TREND_RAW])


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend-clustering inputs of every item with a missing mean replaced by the
    mean of that column over all items."""
    from weekcast.models.clustering import TREND_COLUMNS
    from weekcast.operators.scaling import mean_imputed

    return mean_imputed(_trend_means(spark, data_dir), TREND_COLUMNS)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean-imputed trend-clustering inputs centred and scaled to unit sample
    standard deviation per column (a column without spread becomes 0): the points
    the trend clustering groups."""
    from weekcast.models.clustering import trend_inputs

    return trend_inputs(_trend_means(spark, data_dir))


_TREND = ["roll_mean_4", "roll_mean_13", "roll_mean_52", "roll_std_4", "roll_std_13", "roll_std_52"]

SQL_TREND_CTE = f"""{SQL_PANEL_CTE},
r AS (
    SELECT item_id, epoch_week,
           {", ".join(f"{'avg' if c.startswith('roll_mean') else 'stddev_samp'}(sales) OVER (PARTITION BY item_id "
                      f"ORDER BY epoch_week ROWS BETWEEN {c.rsplit('_', 1)[1]} PRECEDING AND 1 PRECEDING) AS {c}"
                      for c in _TREND)}
    FROM panel
),
m AS (SELECT item_id, {", ".join(f"avg({c}) AS mean_{c}" for c in _TREND)} FROM r, b
      WHERE epoch_week <= train_end GROUP BY item_id),
i AS (SELECT item_id, {", ".join(f"coalesce(mean_{c}, avg(mean_{c}) OVER ()) AS mean_{c}" for c in _TREND)} FROM m)"""

MEAN_IMPUTE_SQL = f"""WITH {SQL_TREND_CTE}
SELECT * FROM i
"""

STANDARDIZE_SQL = f"""WITH {SQL_TREND_CTE}
SELECT item_id, {", ".join(
    f"CASE WHEN coalesce(stddev_samp(mean_{c}) OVER (), 0) = 0 THEN 0.0 "
    f"ELSE (mean_{c} - avg(mean_{c}) OVER ()) / stddev_samp(mean_{c}) OVER () END AS mean_{c}" for c in _TREND)}
FROM i
"""


def month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item x month training sales in long form; the month is that of the week's
    Thursday start.  The panel is dense, so every item has every month of the span."""
    train = _train_rows(_panel(spark, data_dir)).where(F.col("epoch_week") <= F.col("train_end"))
    month = F.trunc(week_start_of_epoch("epoch_week"), "month")
    return train.groupBy("item_id", month.alias("month")).agg(F.sum("sales").alias("sales"))


MONTH_PIVOT_SQL = f"""WITH {SQL_PANEL_CTE},
t AS (SELECT item_id, date_trunc('month', DATE '1970-01-01' + CAST(7 * epoch_week AS INTEGER)) AS month, sales
      FROM panel, b WHERE epoch_week <= train_end),
i AS (SELECT DISTINCT item_id FROM panel),
mo AS (SELECT DISTINCT month FROM t)
SELECT i.item_id, CAST(mo.month AS DATE) AS month, coalesce(sum(t.sales), 0.0) AS sales
FROM i CROSS JOIN mo LEFT JOIN t ON t.item_id = i.item_id AND t.month = mo.month
GROUP BY 1, 2
"""


def _volume_rows(panel: DataFrame) -> DataFrame:
    """Rows of the 53 weeks that end with the last training week."""
    tr = _train_rows(panel)
    return tr.where((F.col("epoch_week") >= F.col("train_end") - 52) & (F.col("epoch_week") <= F.col("train_end")))


def item_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item mean and total sales of the 53 weeks ending at the end of training."""
    return _volume_rows(_panel(spark, data_dir)).groupBy("item_id").agg(
        F.avg("sales").alias("volume"), F.sum("sales").alias("total"))


ITEM_VOLUME_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, avg(sales) AS volume, sum(sales) AS total FROM panel, b
WHERE epoch_week BETWEEN train_end - 52 AND train_end GROUP BY item_id
"""


def log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """``log_sales = ln(sales + 1)`` for training and ``back = exp(log_sales) - 1``."""
    df = _panel(spark, data_dir).withColumn("log_sales", F.log1p("sales"))
    return df.select("item_id", "week_end", "log_sales", F.expm1("log_sales").alias("back"))


LOG_SCALE_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT item_id, week_end, ln(sales + 1) AS log_sales, exp(ln(sales + 1)) - 1 AS back FROM panel
"""


def quantile_bins(spark: SparkSession, data_dir: str, q: int = 5) -> DataFrame:
    """Five quantile bins of panel sales, edges from all panel rows (right-closed)."""
    panel = _panel(spark, data_dir)
    return ft.add_quantile_bin(panel, "sales", "sales_bin", q).select("item_id", "week_end", "sales", "sales_bin")


def _sql_bins(value: str, source: str) -> str:
    """SQL: number of distinct inner quantile edges of ``source`` strictly below ``value``."""
    return f"""(SELECT CAST(count(*) AS INTEGER) FROM (
        SELECT DISTINCT unnest(quantile_cont({source}.x, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])) AS e FROM {source}) d
        WHERE d.e > (SELECT min(x) FROM {source}) AND d.e < (SELECT max(x) FROM {source}) AND d.e < {value})"""


QUANTILE_BINS_SQL = f"""WITH {SQL_PANEL_CTE},
src AS (SELECT sales AS x FROM panel)
SELECT item_id, week_end, sales, {_sql_bins('panel.sales', 'src')} AS sales_bin FROM panel
"""


def volume_cluster(spark: SparkSession, data_dir: str, q: int = 5) -> DataFrame:
    """Volume tier of each item: quantile bin of its mean sales over the 53 weeks ending
    at the end of training (``cluster_volume_fs``)."""
    vol = _volume_rows(_panel(spark, data_dir)).groupBy("item_id").agg(F.avg("sales").alias("volume"))
    return ft.add_quantile_bin(vol, "volume", "cluster_volume_fs", q)


VOLUME_CLUSTER_SQL = f"""WITH {SQL_PANEL_CTE},
v AS (SELECT item_id, avg(sales) AS volume FROM panel, b WHERE epoch_week BETWEEN train_end - 52 AND train_end GROUP BY item_id),
src AS (SELECT volume AS x FROM v)
SELECT item_id, volume, {_sql_bins('v.volume', 'src')} AS cluster_volume_fs FROM v
"""


def mode_carry_forward(spark: SparkSession, data_dir: str, window_weeks: int = 8) -> DataFrame:
    """Freeze a weekly label after training to the item's most common label of the
    last ``window_weeks`` training weeks (ties: smallest).

    The label is the volume tier ``floor(log2(sales + 1))``.  The mode is a
    window over the item, so it reuses the panel's item partitioning.
    """
    df = _train_rows(_panel(spark, data_dir)).withColumn("label", floor_log2(F.col("sales") + 1))
    e, te = F.col("epoch_week"), F.col("train_end")
    in_window = (e >= te - (window_weeks - 1)) & (e <= te)
    frozen = F.mode(F.when(in_window, F.col("label")), True).over(Window.partitionBy("item_id"))
    return df.select("item_id", "week_end", F.when(e > te, frozen).otherwise(F.col("label")).alias("frozen_label"))


MODE_CARRY_FORWARD_SQL = f"""WITH {SQL_PANEL_CTE},
l AS (SELECT item_id, week_end, epoch_week, CAST(floor(log2(sales + 1)) AS BIGINT) AS label FROM panel),
c AS (SELECT item_id, label, count(*) AS n FROM l, b WHERE epoch_week BETWEEN train_end - 7 AND train_end GROUP BY 1, 2),
m AS (SELECT item_id, label FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, label) AS r FROM c) WHERE r = 1)
SELECT l.item_id, l.week_end, CASE WHEN l.epoch_week > b.train_end THEN m.label ELSE l.label END AS frozen_label
FROM l CROSS JOIN b LEFT JOIN m ON m.item_id = l.item_id
"""


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item mean, sample std, min and max of weekly sales and the RMSE of
    last year's sales as a forecast, all rounded half-even to 2 places."""
    df = ft.add_last_year(_panel(spark, data_dir))
    err2 = F.when(F.col("ly").isNotNull(), F.pow(F.col("ly") - F.col("sales"), 2))
    agg = df.groupBy("item_id").agg(
        F.avg("sales").alias("mean"), F.stddev_samp("sales").alias("std"), F.min("sales").alias("min"),
        F.max("sales").alias("max"), F.sqrt(F.avg(err2)).alias("rmse_ly"))
    return agg.select("item_id", *[F.bround(c, 2).alias(c) for c in ("mean", "std", "min", "max", "rmse_ly")])


ITEM_STATS_SQL = f"""WITH {SQL_PANEL_CTE},
l AS ({_shifted_sql({"ly": 52})})
SELECT item_id, round_even(avg(sales), 2) AS mean, round_even(stddev_samp(sales), 2) AS std,
       round_even(min(sales), 2) AS min, round_even(max(sales), 2) AS max,
       round_even(sqrt(avg((ly - sales) * (ly - sales))), 2) AS rmse_ly
FROM l GROUP BY item_id
"""


def sum_by_item(spark: SparkSession, data_dir: str, weeks_back: int = 40) -> DataFrame:
    """Per item totals of sales and last year's sales from ``last week - weeks_back`` on."""
    df = ft.add_last_year(_panel(spark, data_dir))
    b = df.agg((F.max("epoch_week") - weeks_back).alias("start"))
    rows = attach(df, b).where(F.col("epoch_week") >= F.col("start"))
    return rows.groupBy("item_id").agg(F.sum("sales").alias("sales"), F.sum("ly").alias("ly"))


SUM_BY_ITEM_SQL = f"""WITH {SQL_PANEL_CTE},
l AS ({_shifted_sql({"ly": 52})})
SELECT item_id, sum(sales) AS sales, sum(ly) AS ly FROM l
WHERE epoch_week >= (SELECT max(epoch_week) - 40 FROM panel) GROUP BY item_id
"""


def trend_uplift(spark: SparkSession, data_dir: str, pct: float = 10.0) -> DataFrame:
    """What-if: linear uplift rising from 0 to ``pct`` percent across each item's weeks,
    rounded half-even and clipped below at 1."""
    df = _panel(spark, data_dir)
    i = (F.row_number().over(ft.item_weeks()) - 1).cast("double")
    m = F.count(F.lit(1)).over(ft.item_window()).cast("double")
    factor = F.when(m <= 1, F.lit(1.0)).otherwise(1 + F.lit(pct / 100.0) * i / (m - 1))
    return df.select("item_id", "week_end", F.greatest(F.lit(1.0), F.bround(F.col("sales") * factor, 0)).alias("adjusted"))


TREND_UPLIFT_SQL = f"""WITH {SQL_PANEL_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY epoch_week) - 1 AS i,
             count(*) OVER (PARTITION BY item_id) AS m FROM panel)
SELECT item_id, week_end,
       greatest(1.0, round_even(sales * CASE WHEN m <= 1 THEN 1.0 ELSE 1 + 0.1 * i / (m - 1) END, 0)) AS adjusted
FROM r
"""


def lifespan_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if: zero weekly sales outside the item's launch..retire span from the item
    master; items missing from the master keep their sales.

    The item master has one row per item; the join lets adaptive execution
    broadcast it when its measured size is small, and shuffle otherwise.
    """
    master = tables.item_master(spark, data_dir).select(
        F.col("item_code").alias("item_id"), "launch_date", "retire_date")
    df = _panel(spark, data_dir).join(master, "item_id", "left")
    w = F.col("week_end")
    outside = (w < F.col("launch_date")) | (F.col("retire_date").isNotNull() & (w > F.col("retire_date")))
    return df.select("item_id", "week_end", F.when(outside, F.lit(0.0)).otherwise(F.col("sales")).alias("masked"))


LIFESPAN_MASK_SQL = f"""WITH {SQL_PANEL_CTE}
SELECT p.item_id, p.week_end,
       CASE WHEN p.week_end < m.launch_date OR (m.retire_date IS NOT NULL AND p.week_end > m.retire_date)
            THEN 0.0 ELSE p.sales END AS masked
FROM panel p LEFT JOIN item_master m ON m.item_code = p.item_id
"""


def knn_impute(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per item training means ``f1`` (lag_1), ``f2`` (lag_52), ``f3`` (roll_mean_4);
    a missing feature is the mean of that feature over the ``k`` nearest complete items
    (Euclidean on the features the item has; ties by item_id)."""
    from weekcast.operators.impute import knn_fill

    means = item_means(spark, data_dir).select(
        "item_id", F.col("mean_lag_1").alias("f1"), F.col("mean_lag_52").alias("f2"),
        F.col("mean_roll_mean_4").alias("f3"))
    return knn_fill(means, "item_id", ["f1", "f2", "f3"], k)


KNN_IMPUTE_SQL = f"""WITH {SQL_ITEM_FEATURES_CTE},
x AS (SELECT item_id, avg(lag_1) AS f1, avg(lag_52) AS f2, avg(roll_mean_4) AS f3
      FROM f, b WHERE epoch_week <= train_end GROUP BY item_id),
c AS (SELECT * FROM x WHERE f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL),
inc AS (SELECT * FROM x WHERE f1 IS NULL OR f2 IS NULL OR f3 IS NULL),
d AS (SELECT inc.item_id, c.item_id AS nb, c.f1, c.f2, c.f3,
             coalesce((inc.f1 - c.f1) ^ 2, 0) + coalesce((inc.f2 - c.f2) ^ 2, 0) + coalesce((inc.f3 - c.f3) ^ 2, 0) AS dist
      FROM inc CROSS JOIN c),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY dist, nb) AS rn FROM d),
fill AS (SELECT item_id, avg(f1) AS f1, avg(f2) AS f2, avg(f3) AS f3 FROM r WHERE rn <= 5 GROUP BY item_id)
SELECT x.item_id, coalesce(x.f1, fill.f1) AS f1, coalesce(x.f2, fill.f2) AS f2, coalesce(x.f3, fill.f3) AS f3
FROM x LEFT JOIN fill USING (item_id)
"""
