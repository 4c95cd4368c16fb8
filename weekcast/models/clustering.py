"""Item clustering.

Every clustering fits on one row per item (means of binned or raw features
over the training weeks) and the label is joined back to all of the item's
weeks.  The item inputs for all methods come from one aggregation over the
feature table; the quantile edges come from one global aggregation.

* k-means: Spark ML ``KMeans`` (k-means||), best training cost of several seeds.
* Gaussian mixture: Spark ML ``GaussianMixture``.
* Ward hierarchical clustering has no Spark ML estimator.  Items are first
  reduced by a distributed k-means to at most ``micro`` weighted centroids; the Ward merge of those centroids runs on the
  driver over a bounded ``micro x micro`` matrix, and the item -> cluster map
  goes back to the executors as a bounded broadcast table.
* Seasonal: k-means on the item x month training sales (Euclidean k-means on
  equal-length series), one seeded start.
* Trend: mean imputation, standardisation, k-means, best of several seeds.
* Volume: quantile bins of mean recent sales.

Labels are renumbered by the centroid order (sum of coordinates, ascending),
so they do not depend on the seed of a run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.calendar import week_start_of_epoch
from weekcast.operators import features as ft
from weekcast.operators.quantiles import exact_quantiles
from weekcast.operators.scaling import standardized

KMEANS_BINS = ["lag_1", "lag_4", "lag_13", "lag_52", "roll_mean_4", "roll_mean_13", "roll_mean_52"]
GAUSSIAN_BINS = ["lag_1", "lag_4", "lag_13", "roll_std_4", "roll_std_13", "roll_std_52"]
HAC_BINS = ["lag_1", "lag_4", "lag_13", "lag_52", "life_to_date"]
TREND_RAW = ["roll_mean_4", "roll_mean_13", "roll_mean_52", "roll_std_4", "roll_std_13", "roll_std_52"]
BINNED = sorted(set(KMEANS_BINS + GAUSSIAN_BINS + HAC_BINS))


#: Rows of one partition of the points: small tables are clustered in one task a pass.  A fit passes over the points
#: up to a hundred times, so larger tables need many tasks early.
POINT_ROWS = 20_000


def item_inputs(features: DataFrame, train_end_col: str = "train_end", q: int = 5) -> DataFrame:
    """One row per item with the clustering inputs of the columns that ``features`` has,
    over its rows with epoch <= train end.

    ``bin_<c>``: mean quantile bin of ``c`` (null as 0);
    ``mean_<c>``: mean of raw ``c``; ``volume``: mean sales of the 53 weeks
    ending at the end of training.
    """
    e, te = F.col("epoch_week"), F.col(train_end_col)
    train = features.where(e <= te)
    binned = [c for c in BINNED if c in features.columns]
    means = [c for c in TREND_RAW + ["epoch_week_sin", "epoch_week_cos"] if c in features.columns]
    filled = {f"_e_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in binned}
    # One row of edges: as constants they are compared directly, without a lambda over an array for every value.
    edges = exact_quantiles(train, filled, [i / q for i in range(q + 1)]).select(
        *[F.array_distinct(c).alias(c) for c in filled]).first() if binned else {}
    bins = {c: sum(((F.lit(edge) < filled[f"_e_{c}"]).cast("int") for edge in (edges[f"_e_{c}"] or [])[1:-1]), F.lit(0)) for c in binned}
    return train.groupBy("item_id").agg(
        *[F.avg(b).alias(f"bin_{c}") for c, b in bins.items()],
        *[F.avg(c).alias(f"mean_{c}") for c in means],
        F.avg(F.when(e >= te - 52, F.col("sales"))).alias("volume"),
    )


def _points(items: DataFrame, cols: list[str]) -> DataFrame:
    """``item_id, features``, cached in few partitions and a fixed order, so that a fit can be repeated."""
    filled = items.na.fill(0.0, subset=cols)
    rows = VectorAssembler(inputCols=cols, outputCol="features").transform(filled).select("item_id", "features")
    return rows.repartition(1 + items.count() // POINT_ROWS, "item_id").sortWithinPartitions("item_id").cache()


def _renumber(labels: DataFrame, centers: list, col: str, start: int = 0) -> DataFrame:
    """Relabel clusters in ascending order of the sum of their centroid coordinates."""
    order = sorted(range(len(centers)), key=lambda i: (float(np.sum(centers[i])), i))
    mapping = {old: new + start for new, old in enumerate(order)}
    expr = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return labels.withColumn(col, expr[F.col("prediction")].cast("int")).drop("prediction")


def best_kmeans(points: DataFrame, k: int, seeds: int = 10, max_iter: int = 50, workers: int = 10):
    """Fit k-means with ``seeds`` different seeds and keep the lowest training cost.

    The fits are independent; the driver submits them from a thread pool so
    their (small, item-level) jobs run side by side.  Ties in cost keep the
    lowest seed, so the result does not depend on completion order.
    """
    def fit(seed: int):
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(points)
        return model.summary.trainingCost, seed, model

    with ThreadPoolExecutor(max_workers=max(1, min(workers, seeds))) as pool:
        fits = list(pool.map(fit, range(seeds)))
    return min(fits, key=lambda f: (f[0], f[1]))[2]


def kmeans_labels(items: DataFrame, cols: list[str], out: str, k: int = 5, seeds: int = 10) -> DataFrame:
    pts = _points(items, cols)
    model = best_kmeans(pts, k, seeds)
    labels = _renumber(model.transform(pts).select("item_id", "prediction"), model.clusterCenters(), out)
    return labels


def gaussian_labels(items: DataFrame, cols: list[str], out: str, k: int = 5, seed: int = 42) -> DataFrame:
    pts = _points(items, cols)
    model = GaussianMixture(k=k, seed=seed, featuresCol="features").fit(pts)
    means = [g.mean.toArray() for g in model.gaussians]
    return _renumber(model.transform(pts).select("item_id", "prediction"), means, out)


def ward_merge(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Ward agglomeration of weighted points down to ``k`` clusters; labels 0..k-1.

    Lance-Williams update on the merge cost ``w_i w_j / (w_i + w_j) |c_i - c_j|^2``.
    Runs on at most a few hundred points.
    """
    m = len(points)
    if m <= k:
        return np.arange(m)
    w = weights.astype(float).copy()
    diff = points[:, None, :] - points[None, :, :]
    d = (diff ** 2).sum(-1) * (w[:, None] * w[None, :]) / (w[:, None] + w[None, :])
    np.fill_diagonal(d, np.inf)
    active = np.ones(m, dtype=bool)
    members = {i: [i] for i in range(m)}
    for _ in range(m - k):
        flat = np.where(active[:, None] & active[None, :], d, np.inf)
        i, j = np.unravel_index(np.argmin(flat), flat.shape)
        i, j = min(i, j), max(i, j)
        wi, wj = w[i], w[j]
        for o in np.nonzero(active)[0]:
            if o in (i, j):
                continue
            wo = w[o]
            d[i, o] = d[o, i] = ((wi + wo) * d[i, o] + (wj + wo) * d[j, o] - wo * d[i, j]) / (wi + wj + wo)
        w[i] = wi + wj
        active[j] = False
        d[j, :] = d[:, j] = np.inf
        members[i].extend(members.pop(j))
    labels = np.empty(m, dtype=int)
    for n, (_, idx) in enumerate(sorted(members.items())):
        labels[idx] = n
    return labels


def ward_labels(items: DataFrame, cols: list[str], out: str, k: int = 5, micro: int = 200,
                seed: int = 42) -> DataFrame:
    """Ward hierarchical clustering cut to ``k`` clusters, labels 1..k."""
    spark: SparkSession = items.sparkSession
    pts = _points(items, cols)
    km = KMeans(k=micro, seed=seed, maxIter=50, featuresCol="features").fit(pts)
    assigned = km.transform(pts).select("item_id", F.col("prediction").alias("micro"))
    counts = {r["micro"]: r["count"] for r in assigned.groupBy("micro").count().collect()}
    keys = sorted(counts)
    centers = np.array(km.clusterCenters())[keys]
    sizes = np.array([counts[u] for u in keys], dtype=float)
    lab = ward_merge(centers, sizes, k)
    group_center = {g: centers[lab == g].mean(axis=0).sum() for g in set(lab)}
    order = {g: r + 1 for r, g in enumerate(sorted(group_center, key=lambda g: (group_center[g], g)))}
    mapping = spark.createDataFrame([(int(u), int(order[g])) for u, g in zip(keys, lab)], f"micro int, {out} int")
    return assigned.join(F.broadcast(mapping), "micro").select("item_id", F.col(out).cast("int"))


def month_vectors(features: DataFrame, train_end_col: str = "train_end") -> DataFrame:
    """Item x month training sales as one vector per item (months of the Thursday week start).

    The month list is derived from the epoch span (at most 12 per year of the
    span), so the pivot has a fixed, bounded width.
    """
    e, te = F.col("epoch_week"), F.col(train_end_col)
    train = features.where(e <= te).select(
        "item_id", F.trunc(week_start_of_epoch("epoch_week"), "month").alias("month"), "sales")
    months = sorted(r["month"] for r in train.select("month").distinct().collect())
    wide = train.groupBy("item_id").pivot("month", months).agg(F.sum("sales")).na.fill(0.0)
    cols = [c for c in wide.columns if c != "item_id"]
    return wide.select("item_id", *[F.col(f"`{c}`").cast("double").alias(f"m{i}") for i, c in enumerate(cols)])


TREND_COLUMNS = [f"mean_{c}" for c in TREND_RAW]


def trend_inputs(items: DataFrame) -> DataFrame:
    """Per item trend inputs, mean-imputed and standardised: ``item_id`` and :data:`TREND_COLUMNS`."""
    return standardized(items.select("item_id", *TREND_COLUMNS), TREND_COLUMNS, impute=True)


def trend_labels(items: DataFrame, out: str, k: int = 5, seeds: int = 10) -> DataFrame:
    # One small row per item; checkpointed so the k-means iterations do not re-plan the statistics.
    scaled = trend_inputs(items).checkpoint()
    pts = _points(scaled, TREND_COLUMNS)
    model = best_kmeans(pts, k, seeds)
    return _renumber(model.transform(pts).select("item_id", "prediction"), model.clusterCenters(), out)


def volume_labels(items: DataFrame, out: str = "cluster_volume_fs", q: int = 5) -> DataFrame:
    return ft.add_quantile_bin(items.select("item_id", "volume"), "volume", out, q).select("item_id", out)


def all_cluster_labels(features: DataFrame, train_end_col: str = "train_end", k: int = 5,
                       seeds: int = 10) -> DataFrame:
    """Six cluster labels per item: k-means, Gaussian mixture, Ward, seasonal, trend, volume."""
    # One row per item, checkpointed: six clusterings plan on it.
    items = item_inputs(features, train_end_col).checkpoint()
    months = month_vectors(features, train_end_col).checkpoint()
    hac_cols = [f"bin_{c}" for c in HAC_BINS] + ["mean_epoch_week_sin", "mean_epoch_week_cos"]
    fits = [
        lambda: kmeans_labels(items, [f"bin_{c}" for c in KMEANS_BINS], "cluster_kmeans_fs", k, seeds),
        lambda: gaussian_labels(items, [f"bin_{c}" for c in GAUSSIAN_BINS], "cluster_gaussian_f", k),
        lambda: ward_labels(items.select("item_id", *hac_cols), hac_cols, "cluster_hac_s", k),
        lambda: kmeans_labels(months, [c for c in months.columns if c != "item_id"], "cluster_seasonal_fs", k, 1),
        lambda: trend_labels(items, "cluster_trend_f", k, seeds),
        lambda: volume_labels(items),
    ]
    # The clusterings don't depend on each other; their jobs on item rows run side by side.
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        found = list(pool.map(lambda fit: fit(), fits))
    out = items.select("item_id")
    for labels in found:
        out = out.join(labels, "item_id", "left")
    return out
