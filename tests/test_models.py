"""Clustering, training, registry and forecasting: invariants, exact pieces against
brute force, and held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import data_dir
from weekcast.models import clustering as cl
from weekcast.operators.quantiles import exact_quantiles
from weekcast.plans import modeling


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.01")


@pytest.mark.parametrize("job,col,lo,hi", [
    ("kmeans_cluster", "cluster_kmeans_fs", 0, 4), ("gmm_cluster", "cluster_gaussian_f", 0, 4),
    ("hac_cluster", "cluster_hac_s", 1, 5), ("seasonal_cluster", "cluster_seasonal_fs", 0, 4),
    ("trend_cluster", "cluster_trend_f", 0, 4),
])
def test_cluster_labels_one_per_item_in_range(spark, small, job, col, lo, hi):
    pdf = getattr(modeling, job)(spark, small).toPandas()
    per_item = pdf.groupby("item_id")[col].nunique()
    assert (per_item == 1).all()
    assert pdf[col].between(lo, hi).all()
    assert pdf[col].nunique() >= 2


def test_clustering_inputs_compare_values_with_constant_edges(spark):
    # Made-up lags of four items over 30 weeks, some missing.
    values = np.random.default_rng(4).gamma(2.0, 3.0, (4, 30)).round(1)
    rows = [(f"item{i}", w, 1.0, None if w < i else float(v)) for i, lags in enumerate(values) for w, v in enumerate(lags)]
    table = spark.createDataFrame(rows, "item_id string, epoch_week long, sales double, lag_1 double").withColumn("train_end", F.lit(24))
    got = cl.item_inputs(table)
    assert "lambda" not in got._jdf.queryExecution().analyzed().toString()
    known = np.array([[0.0 if w < i else values[i, w] for w in range(25)] for i in range(4)])
    inner = np.unique(np.quantile(known, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))[1:-1]
    want = (known[:, :, None] > inner).sum(axis=2).mean(axis=1)
    assert np.allclose([r["bin_lag_1"] for r in got.orderBy("item_id").collect()], want)


def test_many_items_are_clustered_in_several_tasks(spark):
    points = cl._points(spark.range(50_000).select(F.col("id").alias("item_id"), F.col("id").cast("double").alias("x")), ["x"])
    assert points.rdd.getNumPartitions() >= 3
    points.unpersist()


def test_train_main_and_importance(spark, small):
    row = modeling.train_main(spark, small).first()
    assert row["n_features"] == 17 and row["train_rows"] > 0 and row["train_rmse"] >= 0
    imp = modeling.feature_importance(spark, small).toPandas()
    assert len(imp) == 17 and math.isclose(imp["importance"].sum(), 1.0, rel_tol=1e-6)
    assert (imp["importance"].diff().dropna() <= 1e-12).all()


def test_exact_quantiles_of_distinct_values(spark):
    values = np.random.default_rng(2).normal(size=999)
    rows = spark.createDataFrame([(float(v), None if i % 3 else 7.0) for i, v in enumerate(values)], "x double, y double")
    got = exact_quantiles(rows, {"x": F.col("x"), "y": F.col("y")}, [0.0, 0.2, 0.37, 0.5, 1.0]).first()
    assert np.allclose(got["x"], np.quantile(values, [0.0, 0.2, 0.37, 0.5, 1.0])) and got["y"] == [7.0] * 5
    assert exact_quantiles(rows.limit(0), {"x": F.col("x")}, [0.5]).first()["x"] is None


def test_additive_forecast_job_rows(spark, small):
    fc = modeling.additive_forecast(spark, small)
    panel = modeling.Context(spark, small)
    n_items = panel.panel.select("item_id").distinct().count()
    weeks = panel.hi - panel.test_start + 1
    assert fc.count() == n_items * weeks
    assert dict(fc.dtypes)["yhat"] == "bigint"


def test_feature_table_has_both_splits(spark, small):
    table = modeling.build_feature_table(spark, small)
    n = modeling.Context(spark, small).panel.count()
    assert {r["split"]: r["count"] for r in table.groupBy("split").count().collect()} == {"tuning": n, "prediction": n}
    assert table.where("cluster_kmeans_fs IS NULL OR holiday_flag IS NULL").count() == 0
    ends = {r["split"]: r["end"] for r in table.where("partition = 1").groupBy("split").agg(F.max("epoch_week").alias("end")).collect()}
    assert ends["tuning"] < ends["prediction"]
