"""Operators checked on small rows built here, including odd ones (nulls, ties, repeats)."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from weekcast.functions.calendar import epoch_week_of, holiday_flag, week_end_of, week_start_of_epoch
from weekcast.functions.choice import argmin_in_order, count_present, mean_of_present, normalized_code
from weekcast.functions.numeric import floor_log2
from weekcast.models.clustering import ward_merge
from weekcast.operators import features as ft
from weekcast.operators.fill import forward_fill
from weekcast.operators.forecasts import latest_per_key, merge_runs
from weekcast.operators.impute import knn_fill
from weekcast.operators.weekly import bounds_table, dense_panel, split_bounds, weekly_sales


def test_week_mapping(spark):
    days = [dt.date(1970, 1, 1), dt.date(1970, 1, 4), dt.date(1970, 1, 5), dt.date(2024, 6, 2), dt.date(2023, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", week_end_of("d").alias("we"), epoch_week_of("d").alias("e"))
    rows = {r["d"]: (r["we"], r["e"]) for r in df.collect()}
    assert rows[dt.date(1970, 1, 1)] == (dt.date(1970, 1, 4), 0)
    assert rows[dt.date(1970, 1, 4)] == (dt.date(1970, 1, 4), 0)
    assert rows[dt.date(1970, 1, 5)] == (dt.date(1970, 1, 11), 1)
    we, e = rows[dt.date(2024, 6, 2)]
    assert we == dt.date(2024, 6, 2) and we.weekday() == 6 and (we - dt.date(1970, 1, 4)).days == 7 * e
    start = spark.range(1).select(week_start_of_epoch(F.lit(1)).alias("s")).first()["s"]
    assert start == dt.date(1970, 1, 8)


def test_padding_and_case_of_codes_do_not_matter(spark):
    codes = ["SK1", " sk1 ", "SK1\u00a0", "\u2003Sk1\t", "\u00a0 SK1 \u00a0"]
    df = spark.createDataFrame([(c,) for c in [*codes, "S K1", None]], "c string")
    assert [r[0] for r in df.select(normalized_code("c")).collect()] == ["SK1"] * len(codes) + ["S K1", None]


def test_split_bounds_golden(spark):
    # A 209-week span 2675..2883 and its known tuning / prediction boundaries.
    span = spark.createDataFrame([(2675, 2883)], "lo bigint, hi bigint")
    got = {(r["section"], r["key"]): r["value"] for r in bounds_table(split_bounds(span)).collect()}
    assert len(got) == 14
    t, p = "TUNE_DATE_RANGES", "PREDICTION_DATE_RANGES"
    assert got[(t, "epoch_train_end")] == 2821 and got[(t, "epoch_val_start")] == 2822
    assert got[(t, "epoch_val_end")] == 2863 and got[(t, "epoch_test_start")] == 2864
    assert got[(t, "epoch_test_end")] == 2883 and got[(t, "epoch_52ago")] == 2811
    assert got[(p, "epoch_train_end")] == 2842 and got[(p, "epoch_test_start")] == 2843
    assert got[(p, "epoch_52ago")] == 2790 and got[(p, "epoch_val_start")] == 0


def test_dense_panel_zero_fills_and_drops_short_items(spark):
    lines = [(i, dt.date(2021, 1, 4) + dt.timedelta(days=7 * i), "A", 2.0) for i in range(30) if i != 5]
    lines += [(100 + i, dt.date(2021, 1, 4) + dt.timedelta(days=7 * i), "B", 1.0) for i in range(3)]
    lines += [(200, dt.date(2021, 1, 5), "A", 3.0)]  # a second line in A's first week adds up
    df = spark.createDataFrame(lines, "row_id bigint, sale_date date, item_id string, units double")
    panel = dense_panel(weekly_sales(df)).orderBy("epoch_week").toPandas()
    assert set(panel["item_id"]) == {"A"}
    assert len(panel) == 30
    assert panel["sales"].tolist()[:6] == [5.0, 2.0, 2.0, 2.0, 2.0, 0.0]


def test_lags_are_by_week_value_and_windows_stay_in_item(spark):
    rows = [("A", e, float(e)) for e in range(10)] + [("B", e, 100.0 + e) for e in range(10)]
    df = spark.createDataFrame(rows, "item_id string, epoch_week bigint, sales double")
    out = ft.add_rolling(ft.add_lags(df, (1, 4)), ["mean", "median", "std", "min", "max"], (4,)).toPandas()
    b0 = out[(out.item_id == "B") & (out.epoch_week == 0)].iloc[0]
    assert pd.isna(b0["lag_1"]) and pd.isna(b0["roll_mean_4"]) and pd.isna(b0["roll_std_4"])
    a6 = out[(out.item_id == "A") & (out.epoch_week == 6)].iloc[0]
    assert a6["lag_1"] == 5.0 and a6["lag_4"] == 2.0
    assert a6["roll_mean_4"] == 3.5 and a6["roll_median_4"] == 3.5
    assert a6["roll_min_4"] == 2.0 and a6["roll_max_4"] == 5.0
    assert math.isclose(a6["roll_std_4"], np.std([2, 3, 4, 5], ddof=1))


def test_quantile_bins_right_closed_and_constant(spark):
    vals = [0.0, 0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k int, x double")
    got = dict(ft.add_quantile_bin(df, "x", "b").select("k", "b").collect())
    edges = np.unique(np.quantile([v for v in vals if v is not None], np.linspace(0, 1, 6)))
    inner = edges[1:-1]
    for k, v in enumerate(vals):
        expected = None if v is None else int((inner < v).sum())
        assert got[k] == expected
    const = spark.createDataFrame([(i, 3.0) for i in range(5)], "k int, x double")
    assert {r["b"] for r in ft.add_quantile_bin(const, "x", "b").collect()} == {0}


def test_argmin_in_order_ties_and_nulls(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (None, 3.0, 3.0), (None, None, None)], "a double, b double, c double")
    pick = argmin_in_order([("a", F.col("a"), F.lit(None)), ("b", F.col("b"), F.lit(None)),
                            ("c", F.col("c"), F.lit(None))])
    assert [r["n"] for r in df.select(pick["name"].alias("n")).collect()] == ["a", "b", "a"]


def test_mean_of_present(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    got = df.select(mean_of_present(["a", "b", "c"]).alias("m"), count_present(["a", "b", "c"]).alias("n")).collect()
    assert (got[0]["m"], got[0]["n"]) == (2.0, 2) and (got[1]["m"], got[1]["n"]) == (None, 0)


def test_floor_log2_exact_at_powers(spark):
    xs = [1.0, 1.5, 2.0, 3.0, 4.0, 7.99, 8.0, 1023.0, 1024.0, 2.0 ** 40]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r["k"] for r in df.select(floor_log2("x").alias("k")).collect()]
    assert got == [int(math.floor(math.log2(x))) for x in xs]


def test_holiday_flag_rules(spark):
    cases = {dt.date(2023, 8, 6): 2, dt.date(2023, 11, 5): 3, dt.date(2023, 11, 12): 2, dt.date(2023, 12, 3): 3,
             dt.date(2023, 1, 1): 2, dt.date(2022, 9, 4): 0, dt.date(2024, 9, 1): 1, dt.date(2023, 10, 29): 0,
             dt.date(2021, 10, 31): 2, dt.date(2021, 7, 4): 1, dt.date(2023, 5, 28): 0}
    df = spark.createDataFrame([(d,) for d in cases], "d date")
    got = dict(df.select("d", holiday_flag("d").alias("f")).collect())
    assert got == cases


def _brute_knn(pdf, feats, k):
    comp = pdf.dropna(subset=feats)
    out = pdf.copy()
    for i, row in pdf.iterrows():
        if row[feats].notna().all():
            continue
        have = [f for f in feats if pd.notna(row[f])]
        d = ((comp[have] - row[have].astype(float)) ** 2).sum(axis=1)
        near = comp.assign(_d=d).sort_values(["_d", "key"]).head(k)
        for f in feats:
            if pd.isna(row[f]):
                out.at[i, f] = near[f].mean()
    return out


def test_knn_fill_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(60):
        v = rng.normal(size=3).round(1)
        if i % 7 == 0:
            v[i % 3] = np.nan
        if i == 14:
            v[0] = v[1] = np.nan
        rows.append((f"k{i:02d}", *[None if np.isnan(x) else float(x) for x in v]))
    df = spark.createDataFrame(rows, "key string, f1 double, f2 double, f3 double").repartition(5)
    want = _brute_knn(pd.DataFrame(rows, columns=["key", "f1", "f2", "f3"]), ["f1", "f2", "f3"], 5)
    want = want.sort_values("key").reset_index(drop=True)
    for blocks in [{"max_queries": 4}, {"max_queries": 3, "max_neighbours": 7}, {}]:
        got = knn_fill(df, "key", ["f1", "f2", "f3"], k=5, **blocks).toPandas()
        got = got.sort_values("key").reset_index(drop=True)
        for c in ["f1", "f2", "f3"]:
            assert np.allclose(got[c].astype(float), want[c].astype(float), equal_nan=True), blocks


def test_forward_fill_matches_pandas_over_many_partitions(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        div = "D0" if i < 300 else f"D{i % 3 + 1}"  # one division holds most rows
        price = None if rng.random() < 0.4 else float(rng.integers(1, 100))
        rows.append((i, div, dt.date(2021, 1, 1) + dt.timedelta(days=int(rng.integers(0, 50))), price))
    df = spark.createDataFrame(rows, "item_id bigint, division string, launch date, price double")
    got = forward_fill(df, "division", ["launch", "item_id"], "price", "filled", partitions=13).toPandas()
    pdf = pd.DataFrame(rows, columns=["item_id", "division", "launch", "price"]).sort_values(["division", "launch", "item_id"])
    pdf["filled"] = pdf.groupby("division")["price"].ffill()
    merged = got.merge(pdf[["item_id", "filled"]], on="item_id", suffixes=("", "_want"))
    assert len(merged) == 400
    assert np.allclose(merged["filled"].astype(float), merged["filled_want"].astype(float), equal_nan=True)


def _brute_ward(points, k):
    clusters = [[i] for i in range(len(points))]
    while len(clusters) > k:
        best = None
        for a in range(len(clusters)):
            for b in range(a + 1, len(clusters)):
                ca, cb = points[clusters[a]], points[clusters[b]]
                na, nb = len(ca), len(cb)
                cost = na * nb / (na + nb) * ((ca.mean(0) - cb.mean(0)) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, a, b)
        _, a, b = best
        clusters[a] = clusters[a] + clusters[b]
        del clusters[b]
    return sorted(sorted(c) for c in clusters)


def test_ward_merge_matches_brute_force():
    rng = np.random.default_rng(11)
    pts = np.vstack([rng.normal(c, 0.3, size=(6, 2)) for c in ([0, 0], [3, 0], [0, 3], [3, 3], [6, 6])])
    lab = ward_merge(pts, np.ones(len(pts)), 5)
    got = sorted(sorted(np.nonzero(lab == g)[0].tolist()) for g in set(lab))
    assert got == _brute_ward(pts, 5)


def test_forecast_runs_latest_wins_in_any_order(spark):
    t = dt.datetime
    a = [("X", dt.date(2024, 1, 7), "gbm_all", 1.0, t(2024, 1, 1)), ("X", dt.date(2024, 1, 7), "gbm_all", 5.0, t(2024, 1, 1)),
         ("X", dt.date(2024, 1, 7), "gbm_all", None, t(2024, 1, 1))]
    b = [("X", dt.date(2024, 1, 7), "gbm_all", 2.0, t(2024, 2, 1)), ("Y", dt.date(2024, 1, 7), "additive", 3.0, t(2024, 1, 1))]
    schema = "item_id string, week_end date, predictor string, value double, run_at timestamp_ntz"
    da, db = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    ab = sorted(tuple(r) for r in merge_runs(da, db).collect())
    ba = sorted(tuple(r) for r in merge_runs(db, da).collect())
    assert ab == ba and len(ab) == 2
    assert [r for r in ab if r[0] == "X"][0][3] == 2.0
    only_a = latest_per_key(da, ["item_id", "week_end", "predictor"]).collect()
    assert only_a[0]["value"] == 5.0


def test_attach_adds_one_row_to_every_row_without_a_join(spark):
    from weekcast.operators.weekly import attach

    df = spark.range(50).withColumn("g", F.col("id") % 3)
    one = df.agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.first(F.lit("x")).alias("tag"))
    out = attach(df, one)
    rows = out.collect()
    assert len(rows) == 50 and {(r["lo"], r["hi"], r["tag"]) for r in rows} == {(0, 49, "x")}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_imputation_and_standardisation_match_pandas(spark):
    from weekcast.operators.scaling import mean_imputed, standardized

    # Made-up item table: a column with nulls, a constant column and an all-null column.
    pdf = pd.DataFrame({"k": list("abcdef"), "x": [1.0, None, 4.0, 2.5, None, 7.0],
                        "c": [3.0] * 6, "n": [None] * 6})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "k string, x double, c double, n double")
    cols = ["x", "c", "n"]
    imputed = mean_imputed(df, cols).toPandas().sort_values("k").reset_index(drop=True)
    want = pdf.fillna({"x": pdf["x"].mean(), "c": pdf["c"].mean()})
    assert np.allclose(imputed["x"], want["x"]) and imputed["n"].isna().all()

    got = standardized(df, cols, impute=True).toPandas().sort_values("k").reset_index(drop=True)
    filled = want["x"]
    assert np.allclose(got["x"], (filled - filled.mean()) / filled.std(ddof=1))
    assert (got["c"] == 0.0).all() and (got["n"] == 0.0).all()

    raw = standardized(df, ["x"]).toPandas().sort_values("k").reset_index(drop=True)
    x = pdf["x"]
    expect = (x - x.mean()) / x.std(ddof=1)
    assert np.allclose(raw["x"].astype(float), expect, equal_nan=True)

    single = standardized(df.limit(1), ["x"]).collect()[0]
    assert single["x"] == 0.0


def test_exact_date_holiday_flag_rules(spark):
    from weekcast.functions.calendar import exact_date_holiday_flag

    cases = {dt.date(2023, 1, 1): 2, dt.date(2022, 12, 25): 3, dt.date(2023, 11, 23): 3, dt.date(2023, 11, 24): 3,
             dt.date(2023, 11, 27): 3, dt.date(2023, 12, 21): 3, dt.date(2023, 12, 22): 0, dt.date(2023, 9, 1): 1,
             dt.date(2023, 10, 31): 2, dt.date(2023, 5, 29): 0, dt.date(2023, 7, 4): 1, dt.date(2023, 3, 15): 0,
             dt.date(2024, 12, 25): 3, dt.date(2024, 11, 28): 3, dt.date(2024, 11, 21): 0}
    df = spark.createDataFrame([(d,) for d in cases], "d date")
    got = dict(df.select("d", exact_date_holiday_flag("d").alias("f")).collect())
    assert got == cases
