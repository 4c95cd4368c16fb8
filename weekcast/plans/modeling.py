"""Modelling jobs: the full feature table, item clusterings, model training and
registry, model routing, and the recursive and additive forecasts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.models import clustering as cl
from weekcast.models import training as tr
from weekcast.models.additive import HOLIDAYS, holiday_calendar as calendar_of_years, holiday_weeks as weeks_of_calendar
from weekcast.models.additive import additive_forecast as additive_model
from weekcast.models import store as ms
from weekcast.models.catalog import CLUSTER_COLUMNS, CLUSTER_MODEL_FIELDS, FULL_FEATURES
from weekcast.models.feature_table import base_features
from weekcast.models.forecast import FORECASTS, item_histories
from weekcast.models.forecast import recursive_forecast as recursive_model
from weekcast.plans import common
from weekcast.plans.evaluation import item_contest, merged_forecasts
from weekcast.session import new_output_dir, shared_dir
from weekcast.sources import sinks

TRAIN_END = "_train_end"
#: Rows of one partition of a training table: small tables are fitted in one task a pass.
FIT_ROWS = 250_000


class Context:
    """Panel, scalar split bounds and the base feature table of one split flavour.

    ``flavour`` is ``"prediction"`` (train to floor(0.8 n)) or ``"tuning"``
    (train to floor(0.7 n)).  The panel is stored, since every step reads it.  The base features are the same for both; they are
    computed once, stored as Parquet and read with the columns each step needs.
    A context given ``shared`` reads the panel and features of that one.
    """

    def __init__(self, spark: SparkSession, data_dir: str, flavour: str = "prediction", shared: Context | None = None):
        self.spark = spark
        self.panel = shared.panel if shared else sinks.write_parquet(common.panel(spark, data_dir), new_output_dir(spark, "panel"))
        self.bounds = shared.bounds if shared else common.bounds_of(self.panel).first().asDict()
        self.lo, self.hi = self.bounds["lo"], self.bounds["hi"]
        self.train_end = self.bounds["train_end" if flavour == "prediction" else "tune_train_end"]
        self.test_start = self.train_end + 1
        self._base = shared.base if shared else None
        self._labels = None
        shared_dir(spark)

    @property
    def base(self) -> DataFrame:
        if self._base is None:
            table = base_features(self.panel, self.bounds["tune_train_end"])
            self._base = sinks.write_parquet(table, new_output_dir(self.spark, "base_features"))
        return self._base

    @property
    def features(self) -> DataFrame:
        """Base features with the split's end of training and its ``partition`` label (1 training, 2 test)."""
        part = F.when(F.col("epoch_week") <= self.train_end, 1).otherwise(2)
        return self.base.withColumns({"partition": part, TRAIN_END: F.lit(self.train_end)})

    def items(self, inputs: list[str]) -> DataFrame:
        """One row per item with the clustering inputs of the feature columns ``inputs``; other features aren't computed."""
        columns = ["item_id", "epoch_week", "sales", *inputs]
        train = base_features(self.panel, self.train_end).where(F.col("epoch_week") <= self.train_end).select(*columns)
        stored = sinks.write_parquet(train, new_output_dir(self.spark, "cluster_inputs"))
        return cl.item_inputs(stored.withColumn(TRAIN_END, F.lit(self.train_end)), TRAIN_END).checkpoint()

    def labels(self) -> DataFrame:
        if self._labels is None:
            # One row per item; checkpointed so later plans do not carry the clustering lineage.
            self._labels = cl.all_cluster_labels(self.features, TRAIN_END).checkpoint()
        return self._labels

    def with_clusters(self) -> DataFrame:
        return self.features.join(self.labels(), "item_id", "left")

    def training_rows(self) -> DataFrame:
        """The models' columns of the training weeks, stored in few partitions and a fixed order:
        every boosting round of every model reads them."""
        columns = ["item_id", "epoch_week", "sales", *FULL_FEATURES]
        rows = self.features.drop(*CLUSTER_COLUMNS).where(F.col("epoch_week") <= self.train_end)
        parts = 1 + rows.count() // FIT_ROWS
        rows = rows.join(self.labels(), "item_id", "left").select(*columns).repartition(parts, "item_id")
        return rows.sortWithinPartitions("item_id", "epoch_week").checkpoint()

    def saved_run(self, store: str) -> str:
        """The training run of ``store``; if it has none, the models are trained and saved first."""
        run = ms.complete_run(self.spark, store)
        if run is None:
            train = self.training_rows()
            ms.save_run(store, self.labels(), tr.train_all(train), dict(train.dtypes))
            run = ms.complete_run(self.spark, store)
        return run

    def per_week(self, labels: DataFrame, col: str) -> DataFrame:
        """Item labels joined to all of the item's panel weeks."""
        return self.panel.select("item_id", "week_end").join(labels, "item_id", "left").select(
            "item_id", "week_end", col)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole preprocessing job: the panel with calendar, lag, rolling, build, outlier,
    encoding, holiday and partition features and six item-cluster columns, for the
    tuning split and for the prediction split; written partitioned by ``split``."""
    tuning = Context(spark, data_dir, "tuning")
    prediction = Context(spark, data_dir, "prediction", tuning)
    parts = [c.with_clusters().drop(TRAIN_END).withColumn("split", F.lit(name))
             for name, c in (("tuning", tuning), ("prediction", prediction))]
    table = parts[0].unionByName(parts[1])
    return sinks.write_parquet(table, new_output_dir(spark, "feature_table"), partition_by=["split"])


def kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (5 clusters, best of 10 starts) of items on mean quantile bins of seven
    lag and rolling-mean features; label on every item week."""
    ctx = Context(spark, data_dir)
    lab = cl.kmeans_labels(ctx.items(cl.KMEANS_BINS), [f"bin_{c}" for c in cl.KMEANS_BINS], "cluster_kmeans_fs", 5, 10)
    return ctx.per_week(lab, "cluster_kmeans_fs")


def gmm_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian mixture (5 components) of items on mean quantile bins of lag and
    rolling-std features; label on every item week."""
    ctx = Context(spark, data_dir)
    lab = cl.gaussian_labels(ctx.items(cl.GAUSSIAN_BINS), [f"bin_{c}" for c in cl.GAUSSIAN_BINS], "cluster_gaussian_f", 5)
    return ctx.per_week(lab, "cluster_gaussian_f")


def hac_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward hierarchical clustering cut to 5 clusters (labels 1-5) of items on mean bins
    plus mean seasonal phase; label on every item week."""
    ctx = Context(spark, data_dir)
    cols = [f"bin_{c}" for c in cl.HAC_BINS] + ["mean_epoch_week_sin", "mean_epoch_week_cos"]
    lab = cl.ward_labels(ctx.items([*cl.HAC_BINS, "epoch_week_sin", "epoch_week_cos"]).select("item_id", *cols), cols, "cluster_hac_s", 5)
    return ctx.per_week(lab, "cluster_hac_s")


def seasonal_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (5) of items on their monthly training sales; label on every item week."""
    ctx = Context(spark, data_dir)
    mv = cl.month_vectors(ctx.panel.withColumn(TRAIN_END, F.lit(ctx.train_end)), TRAIN_END)
    lab = cl.kmeans_labels(mv, [c for c in mv.columns if c != "item_id"], "cluster_seasonal_fs", 5, 1)
    return ctx.per_week(lab, "cluster_seasonal_fs")


def trend_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (5) of items on standardised mean rolling means and stds after mean
    imputation; label on every item week."""
    ctx = Context(spark, data_dir)
    return ctx.per_week(cl.trend_labels(ctx.items(cl.TREND_RAW), "cluster_trend_f", 5, 10), "cluster_trend_f")


def _models_dir(spark: SparkSession) -> str:
    return new_output_dir(spark, "models")


def train_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the global boosted-tree regressor on all items' training weeks with its 17
    features and save it; returns the model's registry row with its features, training
    rows and training RMSE."""
    ctx = Context(spark, data_dir)
    # Stored already; a cached copy would push the fit's own data out of memory.
    train = ctx.training_rows()
    name, features, model = tr.train_one(train, "all")
    path = os.path.join(_models_dir(spark), name)
    model.write().overwrite().save(path)
    fit = model.transform(tr.prepared(train, features)).agg(
        F.count(F.lit(1)).alias("train_rows"), F.sqrt(F.avg(F.pow(tr.forecast_units(name) - F.col("sales"), 2))).alias("train_rmse"))
    return fit.select(F.lit(name).alias("name"), F.lit(path).alias("path"),
                      F.array(*[F.lit(f) for f in features]).alias("features"),
                      F.lit(len(features)).alias("n_features"), "train_rows", "train_rmse")


def train_by_cluster(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Train one regressor per value of each of the four cluster fields (each without its
    own field, with per-row weights) and the main model, and save them; returns one row
    per saved model with its feature count, row weight and training rows.

    Models that are saved already aren't trained again.
    """
    ctx = Context(spark, data_dir)
    run = ctx.saved_run(models_dir or ms.store_of_table(spark, data_dir))
    saved = ms.load_run(spark, run)
    weeks = ctx.train_end - ctx.lo + 1
    counts = saved.labels.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in CLUSTER_MODEL_FIELDS
    ] + [F.struct(F.lit("all").alias("field"), F.lit("all").alias("value"))])).alias("fv")).groupBy("fv.field", "fv.value").agg(
        (F.count("*") * weeks).alias("train_rows"))
    rows = [(n, tr.parse_model_name(n)["field"], tr.parse_model_name(n)["value"], len(f), tr.row_weight([x for x, _ in f]))
            for n, f in sorted(saved.features.items())]
    reg = spark.createDataFrame(rows, "name string, field string, value string, n_features int, row_weight double")
    return reg.join(F.broadcast(counts), ["field", "value"], "left").select(
        "name", "field", "value", "n_features", "row_weight", "train_rows")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain importance of each feature of the main model, sorted descending."""
    ctx = Context(spark, data_dir)
    _, features, model = tr.train_one(ctx.training_rows(), "all")
    return tr.importance_table(spark, features, model)


def model_registry(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Discover the saved main and cluster models (``prefix~field~value`` folders, any other name is
    rejected); they are trained and saved if there are none."""
    run = Context(spark, data_dir).saved_run(models_dir or ms.store_of_table(spark, data_dir))
    return tr.discover_models(spark, os.path.join(run, ms.REGRESSORS))


def model_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every prediction-slice row, the models that score it: the main model and,
    per cluster field, the model of the row's own value (when that value had training
    rows).  The model list is bounded by fields x clusters and is broadcast."""
    ctx = Context(spark, data_dir)
    rows = ctx.with_clusters().where(F.col("epoch_week") >= ctx.test_start - 53)
    # Labels are learned from training rows, so every item that has one also has such rows.
    groups = [("all", "all"), *tr.cluster_values(ctx.labels())]
    registry = spark.createDataFrame([(f, str(v), tr.model_name(f, v)) for f, v in groups], "field string, value string, model string")
    values = {"all": F.lit("all")} | {f: F.col(f).cast("string") for f in CLUSTER_MODEL_FIELDS}
    stacked = rows.select("item_id", "week_end", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), v.alias("value")) for f, v in values.items()
    ])).alias("fv")).select("item_id", "week_end", "fv.field", "fv.value")
    return stacked.join(F.broadcast(registry), ["field", "value"], "inner").select("item_id", "week_end", "field", "model")


def _tree_forecast(ctx: Context, store: str, weeks: int | None = None) -> DataFrame:
    """Forecasts of the weeks after training (all, or the first ``weeks``) by the models saved in ``store``."""
    models = ms.load_run(ctx.spark, ctx.saved_run(store))
    items = item_histories(ctx.features, models.labels, ctx.test_start)
    left = ctx.hi - ctx.train_end
    return recursive_model(items, models, left if weeks is None else min(left, weeks))


def recursive_forecast(spark: SparkSession, data_dir: str, horizon: int | None = None,
                       models_dir: str | None = None) -> DataFrame:
    """Forecast each item week by week over the prediction weeks, recomputing lags,
    rolling stats and builds from its own earlier predictions, scoring the main and
    cluster models and averaging; joined to the actual sales of those weeks.

    The models are those saved in ``models_dir`` (by default the store of the sale lines);
    they are trained and saved if there are none.
    """
    ctx = Context(spark, data_dir)
    fc = _tree_forecast(ctx, models_dir or ms.store_of_table(spark, data_dir), horizon)
    actual = ctx.panel.select("item_id", "epoch_week", F.col("sales").alias("actual_sales"))
    return fc.join(actual, ["item_id", "epoch_week"], "left")


def saved_model_forecast(spark: SparkSession, data_dir: str, models_dir: str | None = None,
                         horizon: int | None = None) -> DataFrame:
    """Forecast the prediction weeks (or the first ``horizon`` of them) with the saved models, one column for each, and store the table.

    An item whose label has no model gets no forecast of that kind.  The saved features are applied by name and type;
    a missing one is an error.
    """
    fc = _tree_forecast(Context(spark, data_dir), models_dir or ms.store_of_table(spark, data_dir), horizon)
    return sinks.write_parquet(fc.select("item_id", "week_end", "epoch_week", *FORECASTS), new_output_dir(spark, "forecast"))


def own_forecasts(ctx: Context, store: str, horizon: int | None = None) -> DataFrame:
    """This library's tree and additive forecasts of the prediction weeks in the columns of the forecast
    submissions, stored as a table that can be submitted."""
    end = ctx.hi if horizon is None else min(ctx.hi, ctx.train_end + horizon)
    trees = _tree_forecast(ctx, store, horizon).unpivot(["item_id", "week_end"], FORECASTS, "predictor", "value").where("value IS NOT NULL")
    additive = additive_model(ctx.panel, ctx.lo, ctx.train_end, ctx.test_start, end).select(
        "item_id", "week_end", F.lit("additive").alias("predictor"), F.col("yhat").cast("double").alias("value"))
    rows = trees.unionByName(additive).withColumn("run_at", F.current_timestamp().cast("timestamp_ntz"))
    key = F.xxhash64("item_id", "week_end", "predictor", "run_at")
    rows = rows.select(key.alias("sub_id"), F.col("item_id").alias("item_code"), "week_end", "predictor", "value", "run_at")
    return sinks.write_parquet(rows, new_output_dir(ctx.spark, "own_submissions"))


def own_forecast_contest(spark: SparkSession, data_dir: str, models_dir: str | None = None,
                         horizon: int | None = None) -> DataFrame:
    """From sale lines to the winner of each item: forecast the prediction weeks with the tree and additive
    models and compare them with last year's sales by mean absolute error.

    The forecasts are stored as submissions and the comparison reads that table, as it would those of
    another team; the merged table of sales and forecasts is stored too.
    """
    ctx = Context(spark, data_dir)
    submitted = own_forecasts(ctx, models_dir or ms.store_of_table(spark, data_dir), horizon)
    merged = sinks.write_parquet(merged_forecasts(ctx.panel, submitted), new_output_dir(spark, "own_merged"))
    return item_contest(merged)


def additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item trend + yearly seasonality + holiday-window forecast of the prediction
    weeks, fitted on the training weeks and rounded to whole units."""
    panel = common.panel(spark, data_dir)
    b = common.bounds_of(panel).first()
    return additive_model(panel, b["lo"], b["train_end"], b["test_start"], b["hi"])


def _panel_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.panel(spark, data_dir).select(F.year("week_end").alias("year")).distinct()


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public (US federal rules) and retail holidays of every panel year with their
    day windows: the holiday inputs of the additive model."""
    return calendar_of_years(_panel_years(spark, data_dir))


# Holidays of every panel year in SQL: ``hc(holiday, ds, lower_window, upper_window)``.
SQL_HOLIDAYS_CTE = common.SQL_PANEL_CTE + r""",
y AS (SELECT DISTINCT CAST(year(week_end) AS INTEGER) AS year FROM panel),
d AS (SELECT year, make_date(year, 1, 1) AS jan1, make_date(year, 2, 1) AS feb1, make_date(year, 5, 31) AS may31,
             make_date(year, 9, 1) AS sep1, make_date(year, 10, 1) AS oct1, make_date(year, 11, 1) AS nov1 FROM y),
t AS (SELECT *, nov1 + CAST((4 - dayofweek(nov1) + 7) % 7 + 21 AS INTEGER) AS tg FROM d),
hc AS (
    SELECT 'new_years_day' AS holiday, jan1 AS ds, 0 AS lower_window, 0 AS upper_window FROM t
    UNION ALL SELECT 'martin_luther_king_day', jan1 + CAST((1 - dayofweek(jan1) + 7) % 7 + 14 AS INTEGER), 0, 0 FROM t
    UNION ALL SELECT 'presidents_day', feb1 + CAST((1 - dayofweek(feb1) + 7) % 7 + 14 AS INTEGER), 0, 0 FROM t
    UNION ALL SELECT 'memorial_day', may31 - CAST((dayofweek(may31) - 1 + 7) % 7 AS INTEGER), 0, 0 FROM t
    UNION ALL SELECT 'juneteenth', make_date(year, 6, 19), 0, 0 FROM t
    UNION ALL SELECT 'independence_day', make_date(year, 7, 4), 0, 0 FROM t
    UNION ALL SELECT 'labor_day', sep1 + CAST((1 - dayofweek(sep1) + 7) % 7 AS INTEGER), 0, 0 FROM t
    UNION ALL SELECT 'columbus_day', oct1 + CAST((1 - dayofweek(oct1) + 7) % 7 + 7 AS INTEGER), 0, 0 FROM t
    UNION ALL SELECT 'veterans_day', make_date(year, 11, 11), 0, 0 FROM t
    UNION ALL SELECT 'thanksgiving', tg, 0, 0 FROM t
    UNION ALL SELECT 'christmas_day', make_date(year, 12, 25), 0, 0 FROM t
    UNION ALL SELECT 'black_friday', tg + 1, 0, 0 FROM t
    UNION ALL SELECT 'cyber_monday', tg + 4, 0, 0 FROM t
    UNION ALL SELECT 'peak_season', tg + 7, 0, CAST(date_diff('day', tg + 7, make_date(year, 12, 18)) AS INTEGER) FROM t
)"""

HOLIDAY_CALENDAR_SQL = f"WITH {SQL_HOLIDAYS_CTE}\nSELECT holiday, ds, lower_window, upper_window FROM hc"


def holiday_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel week, a 0/1 column per holiday whose day window falls in the week."""
    panel = common.panel(spark, data_dir)
    weeks = panel.select("week_end", "epoch_week").distinct()
    marks = weeks_of_calendar(calendar_of_years(panel.select(F.year("week_end").alias("year")).distinct()))
    return weeks.join(F.broadcast(marks), "epoch_week", "left").na.fill(0.0, [f"h_{n}" for n in HOLIDAYS]).select(
        "week_end", "epoch_week", *[f"h_{n}" for n in HOLIDAYS])


HOLIDAY_WEEKS_SQL = f"""WITH {SQL_HOLIDAYS_CTE},
days AS (SELECT holiday, unnest(generate_series(ds + lower_window, ds + upper_window, INTERVAL 1 DAY))::DATE AS day FROM hc),
marks AS (SELECT DISTINCT holiday, CAST(floor((date_diff('day', DATE '1970-01-04', day) + 6) / 7) AS BIGINT) AS epoch_week
          FROM days),
wk AS (SELECT DISTINCT week_end, epoch_week FROM panel)
SELECT week_end, epoch_week, {", ".join(f"CAST(count(*) FILTER (WHERE holiday = '{n}') > 0 AS DOUBLE) AS h_{n}" for n in HOLIDAYS)}
FROM wk LEFT JOIN marks USING (epoch_week) GROUP BY week_end, epoch_week
"""


__all__ = [
    "build_feature_table", "kmeans_cluster", "gmm_cluster", "hac_cluster", "seasonal_cluster", "trend_cluster",
    "train_main", "train_by_cluster", "feature_importance", "model_registry", "model_routing",
    "recursive_forecast", "saved_model_forecast", "additive_forecast", "own_forecasts", "own_forecast_contest", "CLUSTER_COLUMNS",
]
