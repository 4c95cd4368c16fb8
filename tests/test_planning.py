"""Forecasts of unsold weeks: their laws, and their quality on weeks that were held out."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import data_dir
from weekcast.models.starts import forecast_short_histories
from weekcast.plans import common


@pytest.fixture(scope="module")
def panel(spark):
    return common.panel(spark, data_dir("sf0.01")).checkpoint()


def test_short_histories_are_forecast_better_than_by_their_mean(spark):
    weekly = common.weekly(spark, data_dir("sf0.1"))
    lo, hi = weekly.agg(F.min("epoch_week"), F.max("epoch_week")).first()
    error = own = 0.0
    for origin in (hi - 26, hi - 52, hi - 78, hi - 104):
        known = weekly.where(F.col("epoch_week") <= origin)
        got = forecast_short_histories(known, lo, origin).join(
            weekly.select("item_id", "epoch_week", "sales"), ["item_id", "epoch_week"], "left").fillna(0.0, ["sales"]).toPandas()
        short = known.groupBy("item_id").count().where("count < 25").count()
        assert len(got) == 13 * short and not got.duplicated(["item_id", "week_end"]).any() and (got["forecast"] >= 0).all()
        error += (got["forecast"] - got["sales"]).abs().mean()
        own += (got["mean_sales"] - got["sales"]).abs().mean()
    assert error < own


def test_short_histories_of_odd_tables(spark):
    weekly = "item_id string, epoch_week long, sales double"
    assert forecast_short_histories(spark.createDataFrame([], weekly), 0, 0).count() == 0
    # A single item has no other to go by: it stays at its level.
    got = forecast_short_histories(spark.createDataFrame([("a", 2800, 4.0)], weekly), 2800, 2800).collect()
    assert len(got) == 13 and all(r.forecast == 4.0 and r.weeks_sold == 1 for r in got)
